-- needs: manager_activity_stats
-- Managers in total and passing each eligibility rule and all of them.
SELECT count(*) AS n_managers,
       count(*) FILTER (WHERE years >= 5) AS n_years,
       count(*) FILTER (WHERE last_period >= DATE '2024-03-31') AS n_recent,
       count(*) FILTER (WHERE mean_aum >= 100000000) AS n_aum,
       count(*) FILTER (WHERE filing_pct >= 0.80) AS n_regular,
       count(*) FILTER (WHERE years >= 5 AND last_period >= DATE '2024-03-31' AND mean_aum >= 100000000
                        AND filing_pct >= 0.80) AS n_eligible
FROM manager_activity_stats
