-- needs: performance_scorecard
-- Each scorecard metric of the strategy beside the benchmark's, with higher, lower or equal.
WITH p AS (SELECT * FROM performance_scorecard WHERE series = 'portfolio'),
b AS (SELECT * FROM performance_scorecard WHERE series = 'benchmark'),
metrics AS (SELECT * FROM (VALUES ('sharpe'), ('sortino'), ('cagr'), ('max_drawdown'), ('starting_capital'),
                                  ('ending_capital'), ('profit_to_drawdown')) m(metric)),
pairs AS (
    SELECT p.scenario_id, m.metric,
           CASE m.metric WHEN 'sharpe' THEN p.sharpe WHEN 'sortino' THEN p.sortino WHEN 'cagr' THEN p.cagr
                WHEN 'max_drawdown' THEN p.max_drawdown WHEN 'starting_capital' THEN p.starting_capital
                WHEN 'ending_capital' THEN p.ending_capital ELSE p.profit_to_drawdown END AS portfolio,
           CASE m.metric WHEN 'sharpe' THEN b.sharpe WHEN 'sortino' THEN b.sortino WHEN 'cagr' THEN b.cagr
                WHEN 'max_drawdown' THEN b.max_drawdown WHEN 'starting_capital' THEN b.starting_capital
                WHEN 'ending_capital' THEN b.ending_capital ELSE b.profit_to_drawdown END AS benchmark
    FROM p JOIN b ON b.scenario_id = p.scenario_id, metrics m
)
SELECT scenario_id, metric, portfolio, benchmark,
       CASE WHEN portfolio IS NULL OR benchmark IS NULL THEN NULL
            WHEN portfolio > benchmark THEN 'higher' WHEN portfolio < benchmark THEN 'lower' ELSE 'equal' END AS comparison
FROM pairs
