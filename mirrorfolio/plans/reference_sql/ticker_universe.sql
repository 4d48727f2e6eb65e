-- needs: security_map
-- Distinct trimmed, upper-cased tickers of common-stock listings in the security map.
SELECT DISTINCT upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ticker
FROM security_map
WHERE upper(trim(security_type)) = 'COMMON STOCK'
  AND ticker IS NOT NULL AND upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) <> ''
