-- needs: strategy_backtest
-- Trade days, and period ends: first and last day and the last observed day of a quarter-end month.
SELECT scenario_id, date, coalesce(date = trade_date, false) AS is_trade_day,
       lag(date) OVER w IS NULL OR lead(date) OVER w IS NULL
       OR (month(date) IN (3, 6, 9, 12) AND date_trunc('month', lead(date) OVER w) <> date_trunc('month', date))
           AS is_period_end
FROM strategy_backtest
WINDOW w AS (PARTITION BY scenario_id ORDER BY date, quarter)
