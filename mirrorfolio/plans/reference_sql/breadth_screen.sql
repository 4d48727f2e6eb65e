-- needs: mapped_holdings
-- Mean distinct US common stocks per report and manager; kept below 400.
WITH per_report AS (
    SELECT source_file, cik, periodofreport, count(DISTINCT cusip) AS n
    FROM mapped_holdings WHERE exch_code = 'US'
    GROUP BY ALL
)
SELECT cik, avg(n) AS mean_breadth, count(DISTINCT periodofreport) AS n_quarters, avg(n) < 400 AS kept
FROM per_report GROUP BY cik
