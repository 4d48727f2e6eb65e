-- needs: strategy_backtest, quarterly_picks
-- Per scenario, the first ten names (alphabetical) held on the latest trade day, else on the latest
-- day of the quarter equal to the end date, else on the latest day; with each name's weight rank.
WITH chosen AS (
    SELECT s.*, row_number() OVER (
               PARTITION BY s.scenario_id
               ORDER BY CASE WHEN s.date = s.trade_date THEN 2 WHEN s.quarter = c.end_date THEN 1 ELSE 0 END DESC,
                        s.date DESC, s.quarter DESC) AS pick
    FROM strategy_backtest s JOIN backtest_scenarios c ON c.scenario_id = s.scenario_id
),
listed AS (
    SELECT scenario_id, trade_date, quarter, portfolio_value, transaction_cost,
           unnest(tickers[1:10]) AS ticker, unnest(range(1, len(tickers[1:10]) + 1)) AS position
    FROM chosen WHERE pick = 1
)
SELECT l.scenario_id, CAST(l.position AS INTEGER) AS position, l.ticker, q.rank, l.trade_date, l.quarter,
       l.portfolio_value, l.transaction_cost
FROM listed l
LEFT JOIN quarterly_picks q ON q.scenario_id = l.scenario_id AND q.periodofreport = l.quarter AND q.ticker = l.ticker
