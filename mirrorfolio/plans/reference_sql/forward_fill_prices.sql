-- needs: quarterly_picks, price_history
-- Per scenario, its picked tickers on every date where one of them has an adjusted close: that day's
-- mean adjusted open and the last mean adjusted close on or before it.
WITH tickers AS (SELECT DISTINCT scenario_id, ticker FROM quarterly_picks),
bars AS (
    SELECT t.scenario_id, p.ticker, p.date,
           avg(p.open * (p.adj_close / nullif(p.close, 0))) AS adj_open, avg(p.adj_close) AS adj_close
    FROM tickers t JOIN price_history p ON p.ticker = t.ticker
    GROUP BY t.scenario_id, p.ticker, p.date
),
dates AS (SELECT DISTINCT scenario_id, date FROM bars WHERE adj_close IS NOT NULL),
grid AS (SELECT t.scenario_id, t.ticker, d.date FROM tickers t JOIN dates d ON d.scenario_id = t.scenario_id)
SELECT g.scenario_id, g.ticker, g.date, b.adj_open,
       last_value(b.adj_close IGNORE NULLS) OVER (PARTITION BY g.scenario_id, g.ticker ORDER BY g.date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_adj_close
FROM grid g LEFT JOIN bars b ON b.scenario_id = g.scenario_id AND b.ticker = g.ticker AND b.date = g.date
