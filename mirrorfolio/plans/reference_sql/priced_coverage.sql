-- needs: period_returns
-- Holding periods with the share of names priced and whether the priced weight reaches 0.80.
SELECT cik, source_periodofreport, source_filing_date, filingmanager_name, n_candidate_names, n_priced_names,
       priced_weight, n_priced_names / nullif(n_candidate_names, 0) AS coverage_names,
       coalesce(priced_weight >= 0.80, false) AS passes
FROM period_returns
