-- needs: cohort_holdings, periods_with_lookback
-- Per scenario, period and exact ticker, the summed equity weight of the cohort's holdings.
SELECT s.scenario_id, h.periodofreport, h.ticker, sum(h.equity_weight) AS agg_weight
FROM backtest_scenarios s
JOIN periods_with_lookback w ON w.scenario_id = s.scenario_id
JOIN cohort_holdings h ON h.cohort_size = s.managers_m AND h.periodofreport = w.periodofreport
GROUP BY s.scenario_id, h.periodofreport, h.ticker
