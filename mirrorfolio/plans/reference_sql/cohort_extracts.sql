-- needs: cohort_holdings, held_prices
-- Managers, holding rows, distinct tickers and price rows of each cohort's extracts.
SELECT s.cohort_size,
       (SELECT count(DISTINCT cik) FROM cohort_holdings h WHERE h.cohort_size = s.cohort_size) AS managers,
       (SELECT count(*) FROM cohort_holdings h WHERE h.cohort_size = s.cohort_size) AS holding_rows,
       (SELECT count(DISTINCT ticker) FROM cohort_holdings h WHERE h.cohort_size = s.cohort_size) AS tickers,
       (SELECT count(*) FROM held_prices p WHERE p.cohort_size = s.cohort_size) AS price_rows
FROM (VALUES (10), (20), (30)) s(cohort_size)
