-- needs: _value_series
-- Daily drawdown of each series from its running peak and the series' deepest drawdown.
WITH dd AS (
    SELECT scenario_id, series, date, value,
           value / nullif(max(value) OVER (PARTITION BY scenario_id, series ORDER BY date, seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown
    FROM _value_series
)
SELECT *, min(drawdown) OVER (PARTITION BY scenario_id, series) AS max_drawdown FROM dd
