-- needs: price_history
-- Valid bars (open, close and adjusted close above zero) keyed by normalized ticker, with the
-- adjustment factor and adjusted open.
WITH keyed AS (
    SELECT nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                   '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS ticker,
           date, open, close, adj_close
    FROM price_history
    WHERE open > 0 AND close > 0 AND adj_close > 0
)
SELECT ticker, date, open, close, adj_close, adj_close / close AS adj_factor, open * (adj_close / close) AS adj_open
FROM keyed WHERE ticker IS NOT NULL
