-- needs: _members, forward_fill_prices
-- Per traded quarter of every schedulable scenario: turnover factor u, capital A_q after cost as a
-- running product, and whether the run fails (capital <= 0, or no open at all on a trade date).
WITH per_quarter AS (
    SELECT scenario_id, quarter, any_value(trade_date) AS trade_date, any_value(g) AS g,
           sum(abs(CASE WHEN in_curr THEN g / n_names ELSE 0.0 END - x)) AS u,
           CAST(count(*) FILTER (WHERE in_curr AND NOT coalesce(curr_open > 0, false)) AS INTEGER) AS n_unpriced
    FROM _members GROUP BY scenario_id, quarter
),
opens AS (SELECT DISTINCT scenario_id, date FROM forward_fill_prices WHERE adj_open IS NOT NULL),
capital AS (
    SELECT q.*, s.initial_capital, s.cost_rate,
           s.initial_capital * product(q.g - s.cost_rate * q.u) OVER w AS capital_after,
           o.date IS NOT NULL AS has_open
    FROM per_quarter q
    JOIN backtest_scenarios s ON s.scenario_id = q.scenario_id
    LEFT JOIN opens o ON o.scenario_id = q.scenario_id AND o.date = q.trade_date
    WINDOW w AS (PARTITION BY q.scenario_id ORDER BY q.quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *,
       coalesce(lag(capital_after) OVER (PARTITION BY scenario_id ORDER BY quarter), initial_capital) AS carried,
       bool_or(capital_after <= 0 OR NOT has_open) OVER (PARTITION BY scenario_id) AS failed
FROM capital
