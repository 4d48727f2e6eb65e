-- needs: cohort_holdings, price_history
-- Price bars of the tickers each cohort ever held, matched in join-key form.
WITH held AS (
    SELECT DISTINCT cohort_size,
           nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key
    FROM cohort_holdings WHERE ticker IS NOT NULL
)
SELECT h.cohort_size, p.date, p.ticker, p.adj_close, p.volume, p.open, p.high, p.low, p.close, p.year
FROM price_history p
JOIN held h ON h.key = nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(p.ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '')
