-- needs: _value_series, strategy_backtest
-- Per scenario and series: Sharpe and Sortino (3.75% a year over 252 days), CAGR over distinct
-- quarters / 4 years, deepest drawdown, starting and ending capital and profit-to-drawdown.
WITH daily AS (
    SELECT *,
           value / nullif(lag(value) OVER w, 0) - 1 AS r,
           value / nullif(max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS dd
    FROM _value_series
    WINDOW w AS (PARTITION BY scenario_id, series ORDER BY date, seq)
),
stats AS (
    SELECT scenario_id, series, count(*) AS n, arg_max(value, (date, seq)) AS ending_capital, min(dd) AS mdd,
           avg(r) AS mean_r, stddev_samp(r) AS std_r,
           avg(CASE WHEN r < 0.0375 / 252 THEN pow(r - 0.0375 / 252, 2) END) AS down_sq
    FROM daily GROUP BY scenario_id, series HAVING count(*) >= 2
),
quarters AS (SELECT scenario_id, count(DISTINCT quarter) AS nq FROM strategy_backtest GROUP BY scenario_id),
sized AS (
    SELECT t.*, s.initial_capital, s.cost_rate,
           CASE WHEN t.series = 'portfolio' THEN s.initial_capital * (1 - s.cost_rate) ELSE s.initial_capital END AS starting_capital,
           CASE WHEN q.nq > 0 THEN q.nq / 4.0 ELSE greatest(t.n / 252.0, 1e-6) END AS years
    FROM stats t JOIN backtest_scenarios s ON s.scenario_id = t.scenario_id
    LEFT JOIN quarters q ON q.scenario_id = t.scenario_id
),
metrics AS (
    SELECT *,
           (pow(ending_capital / starting_capital, 1 / greatest(years, 1e-6)) - 1) * 100 AS cagr,
           mdd * 100 AS max_dd
    FROM sized
)
SELECT scenario_id, series,
       CASE WHEN std_r IS NULL OR std_r <> 0 THEN (mean_r - 0.0375 / 252) / std_r * sqrt(252) ELSE 0.0 END AS sharpe,
       CASE WHEN down_sq > 0 THEN (mean_r - 0.0375 / 252) / sqrt(down_sq) * sqrt(252) ELSE 0.0 END AS sortino,
       cagr, max_dd AS max_drawdown, starting_capital, ending_capital,
       CASE WHEN max_dd <> 0 THEN cagr / abs(max_dd) END AS profit_to_drawdown
FROM metrics
