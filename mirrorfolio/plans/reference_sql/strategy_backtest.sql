-- needs: daily_nav, rebalance_schedule, _ledger
-- Daily rows of each successful run with its returns, and the quarter's trading figures on the
-- quarter's first day; rows of one date are taken in quarter order.
WITH joined AS (
    SELECT n.scenario_id, n.date, n.quarter, r.trade_date, r.holding_period, r.tickers, n.portfolio_value,
           l.carried * l.u AS turnover, l.cost_rate * l.carried * l.u AS transaction_cost,
           l.cost_rate * l.u / nullif(l.g, 0) AS cost_drag, l.capital_after
    FROM daily_nav n
    JOIN rebalance_schedule r ON r.scenario_id = n.scenario_id AND r.quarter = n.quarter
    JOIN _ledger l ON l.scenario_id = n.scenario_id AND l.quarter = n.quarter
)
SELECT scenario_id, date, quarter, trade_date, holding_period, tickers, portfolio_value,
       coalesce(portfolio_value / nullif(lag(portfolio_value) OVER d, 0) - 1, 0.0) AS daily_return,
       portfolio_value / nullif(first_value(portfolio_value) OVER d, 0) - 1 AS cum_return,
       last_value(portfolio_value) OVER (PARTITION BY scenario_id, quarter ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           / nullif(capital_after, 0) - 1 AS quarter_return,
       CASE WHEN date = min(date) OVER (PARTITION BY scenario_id, quarter) THEN turnover ELSE 0.0 END AS turnover,
       CASE WHEN date = min(date) OVER (PARTITION BY scenario_id, quarter) THEN transaction_cost ELSE 0.0 END AS transaction_cost,
       CASE WHEN date = min(date) OVER (PARTITION BY scenario_id, quarter) THEN cost_drag ELSE 0.0 END AS cost_drag
FROM joined
WINDOW d AS (PARTITION BY scenario_id ORDER BY date, quarter)
