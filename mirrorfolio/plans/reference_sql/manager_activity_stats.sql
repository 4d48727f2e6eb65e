-- needs: latest_filing_per_quarter
-- Reporting span, report count, mean reported assets and share of dataset quarters filed per manager,
-- over reports for periods up to the 2024-03-31 cutoff.
WITH cut AS (
    SELECT * FROM latest_filing_per_quarter WHERE periodofreport <= DATE '2024-03-31'
),
per_manager AS (
    SELECT cik, min(periodofreport) AS first_period, max(periodofreport) AS last_period,
           count(*) AS n_reports, avg(tablevaluetotal) AS mean_aum
    FROM cut GROUP BY cik
),
periods AS (SELECT DISTINCT periodofreport FROM cut)
SELECT m.cik, m.first_period, m.last_period, m.n_reports, m.mean_aum,
       (m.last_period - m.first_period) / 365.0 AS years,
       count(p.periodofreport) AS dataset_periods,
       m.n_reports / count(p.periodofreport) AS filing_pct
FROM per_manager m
JOIN periods p ON p.periodofreport BETWEEN m.first_period AND m.last_period
GROUP BY m.cik, m.first_period, m.last_period, m.n_reports, m.mean_aum
