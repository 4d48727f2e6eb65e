-- needs: consensus_weights
-- The top stocks_n tickers per scenario and period by weight rounded to 12 places, then ticker.
WITH ranked AS (
    SELECT c.*, s.stocks_n,
           row_number() OVER (PARTITION BY c.scenario_id, c.periodofreport
                              ORDER BY round(c.agg_weight, 12) DESC NULLS LAST, c.ticker ASC NULLS LAST) AS rank
    FROM consensus_weights c JOIN backtest_scenarios s ON s.scenario_id = c.scenario_id
)
SELECT scenario_id, periodofreport, ticker, rank, agg_weight FROM ranked WHERE rank <= stocks_n
