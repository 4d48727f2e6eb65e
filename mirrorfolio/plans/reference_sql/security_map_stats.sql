-- needs: security_map
-- Ids in total, mapped, unmapped and distinct tickers of the security map.
SELECT count(*) AS n_cusips, count(ticker) AS n_mapped, count(*) - count(ticker) AS n_unmapped,
       count(DISTINCT ticker) AS n_tickers
FROM security_map
