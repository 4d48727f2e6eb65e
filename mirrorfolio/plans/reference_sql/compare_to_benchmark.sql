-- needs: strategy_backtest, benchmark_returns
-- The strategy's daily values and returns beside the benchmark's on the same dates.
SELECT s.scenario_id, s.date, s.portfolio_value, s.daily_return, s.cum_return, s.quarter_return,
       b.spy_daily_return, b.spy_cum_return, b.spy_portfolio_value
FROM strategy_backtest s
LEFT JOIN benchmark_returns b ON b.scenario_id = s.scenario_id AND b.date = s.date
