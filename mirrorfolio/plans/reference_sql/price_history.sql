-- needs: dedupe_price_bars, normalize_tickers, ticker_universe
-- De-duplicated bars from 2013 to 2025 of tickers whose normalized form is a normalized universe
-- ticker; NaN and infinities as null; bars with all six values missing dropped; with the year.
WITH universe AS (
    SELECT DISTINCT nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                          '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key
    FROM ticker_universe
),
bars AS (
    SELECT b.date, b.ticker,
           CASE WHEN isfinite(b.adj_close) THEN b.adj_close END AS adj_close,
           CASE WHEN isfinite(b.volume) THEN b.volume END AS volume,
           CASE WHEN isfinite(b.open) THEN b.open END AS open,
           CASE WHEN isfinite(b.high) THEN b.high END AS high,
           CASE WHEN isfinite(b.low) THEN b.low END AS low,
           CASE WHEN isfinite(b.close) THEN b.close END AS close
    FROM dedupe_price_bars b
    JOIN normalize_tickers n ON n.raw_ticker = b.ticker
    JOIN universe u ON u.key = n.ticker
    WHERE b.date BETWEEN DATE '2013-01-01' AND DATE '2025-12-31'
)
SELECT *, CAST(year(date) AS INTEGER) AS year FROM bars
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND adj_close IS NULL AND volume IS NULL)
