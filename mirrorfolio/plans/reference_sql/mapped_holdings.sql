-- needs: clean_holdings, eligible_managers, security_map
-- Clean holdings of eligible managers joined on the exact CUSIP to common-stock listings, with each
-- line's share of the manager-period's mapped value.
WITH joined AS (
    SELECT h.*, m.ticker, m.security_type, m.name, m.exch_code
    FROM clean_holdings h
    JOIN eligible_managers e ON e.cik = h.cik
    JOIN security_map m ON m.cusip = h.cusip AND m.security_type = 'Common Stock'
),
totals AS (
    SELECT *, CAST(sum(value) OVER (PARTITION BY source_file, cik, periodofreport) AS BIGINT) AS equity_portfolio_total
    FROM joined
)
SELECT *, CAST(value AS DOUBLE) / nullif(equity_portfolio_total, 0) AS equity_weight FROM totals
