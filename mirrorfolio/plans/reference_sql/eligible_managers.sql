-- needs: manager_activity_stats
-- Managers with at least five years of reports, still reporting on the cutoff, mean assets of at
-- least $100M and at least 80% of the dataset's quarters filed.
SELECT cik FROM manager_activity_stats
WHERE years >= 5 AND last_period >= DATE '2024-03-31' AND mean_aum >= 100000000 AND filing_pct >= 0.80
