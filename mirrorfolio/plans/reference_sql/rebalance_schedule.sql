-- needs: quarterly_picks, price_history
-- Per scenario, each traded quarter's trade date (the earliest of its picks) with the next trade date as
-- exclusive end. Quarters that a later one trades before are left out; the latest quarter trading before
-- the start moves to the first bar day from the start on, earlier ones and those trading after the end
-- drop. Scenarios that cannot be scheduled (fewer than two quarters, no day from the start on) have no rows.
WITH quarters AS (
    SELECT scenario_id, periodofreport AS quarter, min(trade_date) AS td,
           list_sort(list(ticker)) AS tickers, CAST(count(*) AS INTEGER) AS n_names
    FROM quarterly_picks GROUP BY scenario_id, periodofreport
),
counted AS (SELECT scenario_id, count(*) AS n_quarters FROM quarters GROUP BY scenario_id),
info AS (
    SELECT q.*, s.start_date, s.end_date, c.n_quarters,
           max(CASE WHEN q.td < s.start_date THEN q.quarter END) OVER (PARTITION BY q.scenario_id) AS last_before
    FROM quarters q JOIN backtest_scenarios s ON s.scenario_id = q.scenario_id JOIN counted c ON c.scenario_id = q.scenario_id
    WHERE NOT EXISTS (SELECT 1 FROM quarters l WHERE l.scenario_id = q.scenario_id AND l.quarter > q.quarter AND l.td < q.td)
),
snapped AS (
    SELECT s.scenario_id, min(p.date) AS snapped
    FROM backtest_scenarios s
    JOIN (SELECT DISTINCT scenario_id, ticker FROM quarterly_picks) t ON t.scenario_id = s.scenario_id
    JOIN price_history p ON p.ticker = t.ticker AND p.date >= s.start_date
    GROUP BY s.scenario_id
),
kept AS (
    SELECT i.*, CASE WHEN i.td < i.start_date THEN n.snapped ELSE i.td END AS trade_date
    FROM info i LEFT JOIN snapped n ON n.scenario_id = i.scenario_id
    WHERE i.n_quarters >= 2 AND NOT (i.last_before IS NOT NULL AND n.snapped IS NULL)
      AND (i.td >= i.start_date OR i.quarter = i.last_before)
),
ends AS (
    SELECT *, first_value(trade_date) OVER (PARTITION BY scenario_id ORDER BY quarter DESC) AS last_td,
           max(quarter) OVER (PARTITION BY scenario_id) AS last_quarter
    FROM kept
),
clipped AS (
    SELECT *, coalesce(lead(trade_date) OVER (PARTITION BY scenario_id ORDER BY quarter),
                       CAST(end_date + INTERVAL 1 DAY AS DATE)) AS next_trade_date
    FROM ends WHERE trade_date <= end_date
)
SELECT scenario_id, quarter, trade_date, next_trade_date,
       CAST(trade_date AS VARCHAR) || ' to ' || CAST(next_trade_date AS VARCHAR) AS holding_period, tickers, n_names
FROM clipped
WHERE NOT (last_td = end_date AND quarter = last_quarter)
