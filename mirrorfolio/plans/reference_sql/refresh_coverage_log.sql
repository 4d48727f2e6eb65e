-- needs: price_coverage
-- The stored download log merged with a run's new profile rows: latest update per exact year and
-- ticker, a new row winning a tie, stored rows tied by attempts and then status.
WITH merged AS (
    SELECT year, ticker, status, attempts, rows, min_date, max_date, last_error, updated_at, 0 AS is_new
    FROM quote_coverage
    UNION ALL
    SELECT year, ticker, status, attempts, rows, min_date, max_date, last_error, updated_at, 1 AS is_new
    FROM price_coverage
)
SELECT year, ticker, status, attempts, rows, min_date, max_date, last_error, updated_at
FROM merged
QUALIFY row_number() OVER (
    PARTITION BY year, ticker
    ORDER BY updated_at DESC, is_new DESC, attempts DESC NULLS LAST,
             CASE status WHEN 'ok' THEN 0 WHEN 'nodata' THEN 1 WHEN 'retry' THEN 2 ELSE 3 END) = 1
