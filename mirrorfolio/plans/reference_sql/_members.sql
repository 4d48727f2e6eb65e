-- needs: rebalance_schedule, forward_fill_prices
-- Per traded quarter, every name held before or picked now with its adjusted opens on the previous
-- and current trade dates, its drifted weight x and the quarter's growth factor g.
WITH s AS (
    SELECT *, lag(tickers) OVER w AS prev_tickers, lag(n_names) OVER w AS prev_n, lag(trade_date) OVER w AS prev_td
    FROM rebalance_schedule WINDOW w AS (PARTITION BY scenario_id ORDER BY quarter)
),
names AS (
    SELECT s.*, unnest(list_distinct(list_concat(coalesce(s.prev_tickers, []), s.tickers))) AS ticker FROM s
),
m AS (
    SELECT n.scenario_id, n.quarter, n.trade_date, n.ticker, n.n_names, n.prev_n,
           list_contains(n.tickers, n.ticker) AS in_curr,
           coalesce(list_contains(n.prev_tickers, n.ticker), false) AS in_prev,
           c.adj_open AS curr_open, p.adj_open AS prev_open
    FROM names n
    LEFT JOIN forward_fill_prices c ON c.scenario_id = n.scenario_id AND c.ticker = n.ticker AND c.date = n.trade_date
    LEFT JOIN forward_fill_prices p ON p.scenario_id = n.scenario_id AND p.ticker = n.ticker AND p.date = n.prev_td
),
x AS (
    SELECT *,
           CASE WHEN in_prev AND prev_open > 0 AND curr_open > 0 THEN curr_open / (prev_n * prev_open) ELSE 0.0 END AS x,
           bool_or(in_prev AND coalesce(prev_open > 0, false)) OVER (PARTITION BY scenario_id, quarter) AS held
    FROM m
)
SELECT *, CASE WHEN held THEN sum(x) OVER (PARTITION BY scenario_id, quarter) ELSE 1.0 END AS g FROM x
