-- needs: rebalance_schedule, _members, _ledger, forward_fill_prices
-- Daily value of each successful run: shares bought at each trade date's adjusted open valued at the
-- forward-filled adjusted close on every grid date of the quarter's holding period.
WITH shares AS (
    SELECT m.scenario_id, m.quarter, m.ticker,
           CASE WHEN m.curr_open > 0 THEN l.capital_after / (m.n_names * m.curr_open) ELSE 0.0 END AS shares
    FROM _members m JOIN _ledger l ON l.scenario_id = m.scenario_id AND l.quarter = m.quarter
    WHERE m.in_curr AND NOT l.failed
),
days AS (
    SELECT DISTINCT r.scenario_id, r.quarter, f.date
    FROM rebalance_schedule r
    JOIN forward_fill_prices f ON f.scenario_id = r.scenario_id AND f.date >= r.trade_date AND f.date < r.next_trade_date
)
SELECT d.scenario_id, d.date, d.quarter, sum(s.shares * coalesce(f.filled_adj_close, 0.0)) AS portfolio_value
FROM days d
JOIN shares s ON s.scenario_id = d.scenario_id AND s.quarter = d.quarter
LEFT JOIN forward_fill_prices f ON f.scenario_id = d.scenario_id AND f.ticker = s.ticker AND f.date = d.date
GROUP BY d.scenario_id, d.date, d.quarter
