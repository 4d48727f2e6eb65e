-- needs: clean_holdings
-- Distinct security ids of clean holdings, trimmed and upper-cased; ids starting with 000 are left out.
SELECT DISTINCT upper(regexp_replace(cusip, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS cusip
FROM clean_holdings
WHERE cusip IS NOT NULL AND NOT starts_with(cusip, '000')
  AND upper(regexp_replace(cusip, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) <> ''
