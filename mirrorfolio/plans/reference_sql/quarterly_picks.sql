-- needs: top_stocks_per_quarter, price_history
-- Each pick with the first bar of the same ticker on or after period end + 47 days: its date, adjusted
-- open and adjusted close.
WITH picks AS (
    SELECT *, CAST(periodofreport + INTERVAL 47 DAY AS DATE) AS candidate_date
    FROM top_stocks_per_quarter WHERE ticker IS NOT NULL
),
bars AS (
    SELECT ticker, date, open * (adj_close / nullif(close, 0)) AS adj_open, adj_close FROM price_history
)
SELECT p.scenario_id, p.periodofreport, p.candidate_date, b.date AS trade_date, p.ticker, p.rank, p.agg_weight,
       b.adj_open AS entry_price, b.adj_close
FROM picks p ASOF JOIN bars b ON b.ticker = p.ticker AND b.date >= p.candidate_date
