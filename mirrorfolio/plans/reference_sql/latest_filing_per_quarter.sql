-- needs: clean_holdings
-- One record per archive, manager and period: each field's non-null value of the latest filing date.
SELECT source_file, cik, periodofreport,
       arg_max(filingmanager_name, filing_date) FILTER (WHERE filingmanager_name IS NOT NULL) AS filingmanager_name,
       max(filing_date) AS filing_date,
       arg_max(tablevaluetotal, filing_date) FILTER (WHERE tablevaluetotal IS NOT NULL) AS tablevaluetotal
FROM clean_holdings
GROUP BY source_file, cik, periodofreport
