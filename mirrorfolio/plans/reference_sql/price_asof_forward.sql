-- needs: filing_positions, adjusted_prices
-- For each held ticker and report period, the first valid bar on or after the period end (greater
-- adjusted open when two raw spellings share the date).
WITH probes AS (SELECT DISTINCT ticker_bt, periodofreport AS probe_date FROM filing_positions),
bars AS (
    SELECT ticker, date, adj_open, adj_close FROM adjusted_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY adj_open DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
),
firsts AS (
    SELECT p.ticker_bt, p.probe_date, min(b.date) AS bar_date
    FROM probes p LEFT JOIN bars b ON b.ticker = p.ticker_bt AND b.date >= p.probe_date
    GROUP BY ALL
)
SELECT f.ticker_bt, f.probe_date, f.bar_date, b.adj_open, b.adj_close
FROM firsts f LEFT JOIN bars b ON b.ticker = f.ticker_bt AND b.date = f.bar_date
