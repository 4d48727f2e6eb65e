-- needs: price_history, sanitize_fundamentals
-- Latest bar of every loaded ticker with the sanitised fundamentals of the same join-key ticker
-- (the latest fetched when several match); year of the 2026-03-31 snapshot date.
WITH latest AS (
    SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
),
fund AS (
    SELECT f.*, t.fetched_at,
           nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(f.ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key
    FROM sanitize_fundamentals f JOIN ticker_fundamentals t ON t.ticker = f.ticker
),
one_per_key AS (
    SELECT * FROM fund WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1
)
SELECT l.ticker, f.exchange_country, 2026 AS year, l.close AS adj_close, l.volume, l.open, l.high, l.low, l.close,
       f.previous_close, f.bid, f.ask, f.day_low, f.day_high, f.fifty_two_week_low, f.fifty_two_week_high,
       f.avg_volume, f.market_cap, f.beta, f.pe_ratio, f.eps, f.earnings_date, f.forward_dividend_yield,
       f.ex_dividend_date, f.one_year_target_est
FROM latest l
LEFT JOIN one_per_key f
  ON f.key = nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(l.ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                    '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '')
