-- needs: ticker_universe, price_history, upsert_coverage
-- Next download-log entry per universe ticker and year 2013..2025 profiled from the loaded bars
-- (tickers compared in join-key form), stamped 2026-01-05.
WITH grid AS (
    SELECT u.ticker, y.year,
           nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(u.ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key
    FROM ticker_universe u, (SELECT CAST(range AS INTEGER) AS year FROM range(2013, 2026)) y
),
bars AS (
    SELECT year, nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key,
           count(*) AS rows, min(date) AS min_date, max(date) AS max_date
    FROM price_history GROUP BY ALL
),
previous AS (
    SELECT year, nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key,
           arg_max(attempts, (updated_at, attempts)) AS attempts
    FROM upsert_coverage GROUP BY ALL
)
SELECT g.year, g.ticker,
       CASE WHEN coalesce(b.rows, 0) > 0 THEN 'ok' WHEN g.year = 2025 THEN 'retry' ELSE 'nodata' END AS status,
       CAST(coalesce(p.attempts, 0) + 1 AS INTEGER) AS attempts,
       CAST(coalesce(b.rows, 0) AS BIGINT) AS rows, b.min_date, b.max_date,
       CAST(NULL AS VARCHAR) AS last_error, TIMESTAMP '2026-01-05 00:00:00' AS updated_at
FROM grid g
LEFT JOIN bars b ON b.year = g.year AND b.key = g.key
LEFT JOIN previous p ON p.year = g.year AND p.key = g.key
