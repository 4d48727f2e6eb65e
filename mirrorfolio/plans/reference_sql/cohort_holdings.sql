-- needs: screened_holdings, manager_cohorts
-- US-listed screened holdings of each cohort's managers, weights as they are.
SELECT c.cohort_size, h.cik, h.filingmanager_name, h.periodofreport, h.filing_date, h.tablevaluetotal, h.value,
       h.cusip, h.ticker, h.name, h.exch_code, h.equity_portfolio_total, h.equity_weight
FROM screened_holdings h JOIN manager_cohorts c ON c.cik = h.cik
WHERE h.exch_code = 'US'
