-- Current download status per year and ticker: latest update, then more attempts, then ok over
-- nodata over retry.
SELECT year, ticker, status, attempts, rows, min_date, max_date, last_error, updated_at
FROM quote_coverage
QUALIFY row_number() OVER (
    PARTITION BY year, ticker
    ORDER BY updated_at DESC, attempts DESC NULLS LAST,
             CASE status WHEN 'ok' THEN 0 WHEN 'nodata' THEN 1 WHEN 'retry' THEN 2 ELSE 3 END) = 1
