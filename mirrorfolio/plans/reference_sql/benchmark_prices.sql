-- Benchmark bars from 2013-01-01 to 2026-03-31, one per ticker and date (latest download, then greater
-- close), NaN as null, bars with all six values missing dropped.
WITH one AS (
    SELECT * FROM index_bars WHERE date BETWEEN DATE '2013-01-01' AND DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY ticker, date
                               ORDER BY fetched_at DESC, CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST) = 1
),
clean AS (
    SELECT date, ticker,
           CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close,
           CASE WHEN NOT isnan(volume) THEN volume END AS volume,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low,
           CASE WHEN NOT isnan(close) THEN close END AS close
    FROM one
)
SELECT * FROM clean
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND adj_close IS NULL AND volume IS NULL)
