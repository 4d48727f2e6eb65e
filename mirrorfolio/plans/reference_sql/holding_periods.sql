-- needs: filing_positions, trading_calendar
-- Copy-trading periods per manager: from the first trading day after a filing to the next filing's,
-- the last ending on the last trading day up to 2026-03-31; empty periods dropped.
WITH candidates AS (
    SELECT cik, periodofreport, filing_date, filingmanager_name, count(DISTINCT ticker_bt) AS n_names
    FROM filing_positions GROUP BY ALL
),
started AS (
    SELECT c.*, (SELECT min(date) FROM trading_calendar t WHERE t.date > c.filing_date) AS start_day
    FROM candidates c
),
linked AS (
    SELECT *, lead(start_day) OVER (PARTITION BY cik ORDER BY filing_date, periodofreport, filingmanager_name) AS next_start
    FROM started WHERE start_day IS NOT NULL
)
SELECT cik, filingmanager_name, periodofreport AS source_periodofreport, filing_date AS source_filing_date,
       start_day AS holding_period_start,
       coalesce(next_start, (SELECT max(date) FROM trading_calendar WHERE date <= DATE '2026-03-31')) AS holding_period_end,
       next_start IS NULL AS is_terminal_period,
       CASE WHEN next_start IS NULL THEN 'backtest_end_date' ELSE 'next_rebalance_date' END AS holding_period_end_source,
       n_names
FROM linked
WHERE coalesce(next_start, (SELECT max(date) FROM trading_calendar WHERE date <= DATE '2026-03-31')) > start_day
