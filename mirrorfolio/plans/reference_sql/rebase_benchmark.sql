-- needs: strategy_backtest, benchmark_prices
-- The benchmark price on each strategy date and its value rebased to the capital at the first priced
-- date.
WITH days AS (
    SELECT DISTINCT d.scenario_id, d.date, b.adj_close AS benchmark_price
    FROM strategy_backtest d LEFT JOIN benchmark_prices b ON b.date = d.date
)
SELECT d.scenario_id, d.date, d.benchmark_price,
       s.initial_capital * d.benchmark_price
           / first_value(d.benchmark_price IGNORE NULLS) OVER (PARTITION BY d.scenario_id ORDER BY d.date
                                                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           AS benchmark_value
FROM days d JOIN backtest_scenarios s ON s.scenario_id = d.scenario_id
