-- needs: _ledger
-- Per traded quarter of each successful run: capital before and after cost, turnover, cost, cost drag
-- and picks without a valid open.
SELECT scenario_id, quarter, trade_date, carried * g AS capital_before, carried * u AS turnover,
       cost_rate * carried * u AS transaction_cost, capital_after, cost_rate * u / nullif(g, 0) AS cost_drag, n_unpriced
FROM _ledger WHERE NOT failed
