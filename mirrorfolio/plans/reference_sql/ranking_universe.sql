-- needs: screened_holdings
-- US common-stock holding lines of 13F-HR reports from 2013 on with a positive value, the manager
-- name defaulting to the CIK, and a normalized ticker.
SELECT cik, coalesce(filingmanager_name, cik) AS filingmanager_name, periodofreport, filing_date, cusip,
       nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
              '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS ticker_bt,
       value, exch_code
FROM screened_holdings
WHERE upper(submissiontype) IN ('13F-HR', '13F-HR/A') AND upper(trim(security_type)) = 'COMMON STOCK'
  AND cik IS NOT NULL AND periodofreport IS NOT NULL AND filing_date IS NOT NULL AND value IS NOT NULL
  AND value > 0 AND year(periodofreport) >= 2013 AND upper(trim(exch_code)) = 'US'
