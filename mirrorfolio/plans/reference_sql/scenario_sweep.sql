-- needs: rebalance_schedule, _ledger, strategy_backtest, rebalance_ledger, performance_scorecard
-- One row per scenario: ok with its run summary and scorecard figures, or failed with nulls.
WITH status AS (
    SELECT s.scenario_id,
           s.scenario_id IN (SELECT scenario_id FROM rebalance_schedule)
           AND s.scenario_id NOT IN (SELECT scenario_id FROM _ledger WHERE failed) AS ok
    FROM backtest_scenarios s
),
runs AS (
    SELECT scenario_id, count(*) AS n_days, sum(transaction_cost) AS total_cost,
           arg_max(portfolio_value, (date, quarter)) AS final_value, arg_max(cum_return, (date, quarter)) AS total_return
    FROM strategy_backtest GROUP BY scenario_id
),
quarters AS (SELECT scenario_id, count(*) AS n_quarters FROM rebalance_ledger GROUP BY scenario_id),
card AS (
    SELECT p.scenario_id, p.sharpe, p.cagr, p.max_drawdown, b.cagr AS benchmark_cagr
    FROM performance_scorecard p
    LEFT JOIN performance_scorecard b ON b.scenario_id = p.scenario_id AND b.series = 'benchmark'
    WHERE p.series = 'portfolio'
)
SELECT t.scenario_id, CASE WHEN t.ok THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN t.ok THEN r.n_days END AS n_days, CASE WHEN t.ok THEN q.n_quarters END AS n_quarters,
       CASE WHEN t.ok THEN r.total_cost END AS total_cost, CASE WHEN t.ok THEN r.final_value END AS final_value,
       CASE WHEN t.ok THEN r.total_return END AS total_return, CASE WHEN t.ok THEN c.sharpe END AS sharpe,
       CASE WHEN t.ok THEN c.cagr END AS cagr, CASE WHEN t.ok THEN c.max_drawdown END AS max_drawdown,
       CASE WHEN t.ok THEN c.benchmark_cagr END AS benchmark_cagr
FROM status t
LEFT JOIN runs r ON r.scenario_id = t.scenario_id
LEFT JOIN quarters q ON q.scenario_id = t.scenario_id
LEFT JOIN card c ON c.scenario_id = t.scenario_id
