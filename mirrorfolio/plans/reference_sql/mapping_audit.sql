-- needs: clean_holdings, eligible_managers, mapped_holdings
-- Rows and managers per archive before and after the manager filter and null tickers after mapping,
-- with a TOTAL row summing every column.
WITH per_archive AS (
    SELECT h.source_file,
           count(*) AS rows_before,
           count(DISTINCT h.cik) AS managers_before,
           count(e.cik) AS rows_after,
           count(DISTINCT e.cik) AS managers_after
    FROM clean_holdings h LEFT JOIN eligible_managers e ON e.cik = h.cik
    GROUP BY h.source_file
),
nulls AS (
    SELECT source_file, count(*) AS null_tickers FROM mapped_holdings WHERE ticker IS NULL GROUP BY source_file
),
rows AS (
    SELECT a.*, coalesce(n.null_tickers, 0) AS null_tickers
    FROM per_archive a LEFT JOIN nulls n ON n.source_file = a.source_file
)
SELECT * FROM rows
UNION ALL
SELECT 'TOTAL', CAST(sum(rows_before) AS BIGINT), CAST(sum(managers_before) AS BIGINT), CAST(sum(rows_after) AS BIGINT),
       CAST(sum(managers_after) AS BIGINT), CAST(sum(null_tickers) AS BIGINT)
FROM rows
