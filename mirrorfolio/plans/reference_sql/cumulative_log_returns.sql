-- needs: strategy_backtest, rebase_benchmark
-- Running log return of the strategy and of the rebased benchmark, zero on the first day.
WITH joined AS (
    SELECT s.scenario_id, s.date, s.quarter, s.portfolio_value, r.benchmark_value
    FROM strategy_backtest s
    LEFT JOIN rebase_benchmark r ON r.scenario_id = s.scenario_id AND r.date = s.date
),
based AS (
    SELECT *,
           first_value(portfolio_value) OVER w AS first_value,
           first_value(benchmark_value IGNORE NULLS) OVER w AS first_bench
    FROM joined
    WINDOW w AS (PARTITION BY scenario_id ORDER BY date, quarter ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT scenario_id, date,
       CASE WHEN portfolio_value > 0 AND first_value > 0 THEN ln(portfolio_value / first_value) END AS portfolio_log,
       CASE WHEN benchmark_value > 0 AND first_bench > 0 THEN ln(benchmark_value / first_bench) END AS benchmark_log
FROM based
