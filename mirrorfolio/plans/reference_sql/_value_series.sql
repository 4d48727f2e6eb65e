-- needs: strategy_backtest, rebase_benchmark
-- The strategy's value and the rebased benchmark's (priced days only) as two series in long form;
-- seq orders rows of one date.
SELECT scenario_id, 'portfolio' AS series, date, portfolio_value AS value, quarter AS seq FROM strategy_backtest
UNION ALL
SELECT scenario_id, 'benchmark', date, benchmark_value, CAST(NULL AS DATE) FROM rebase_benchmark
WHERE benchmark_value IS NOT NULL
