-- needs: _members
-- Per rebalance and name, drifted weight x / g, equal-weight target and the trade between them.
SELECT scenario_id, quarter, ticker, x / nullif(g, 0) AS current_weight,
       CASE WHEN in_curr THEN 1.0 / n_names ELSE 0.0 END AS target_weight,
       abs(CASE WHEN in_curr THEN 1.0 / n_names ELSE 0.0 END - x / nullif(g, 0)) AS trade
FROM _members
