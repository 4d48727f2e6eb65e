-- needs: _members
-- Per rebalance, names leaving, entering or staying.
SELECT scenario_id, quarter, ticker,
       CASE WHEN in_prev AND in_curr THEN 'stay' WHEN in_curr THEN 'entry' ELSE 'exit' END AS change
FROM _members
