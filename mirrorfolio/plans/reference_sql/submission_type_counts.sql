-- needs: screened_holdings
-- The 20 most frequent upper-cased submission types of screened holdings.
SELECT upper(submissiontype) AS submissiontype, count(*) AS n
FROM screened_holdings GROUP BY 1
ORDER BY n DESC, submissiontype ASC NULLS LAST LIMIT 20
