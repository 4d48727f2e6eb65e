-- needs: parse_submissions
-- One filing per archive, manager and period: the latest filed within 45 days, else the earliest
-- (filing date with nulls last, then accession number); timely when its delay is 0..90 days.
WITH candidates AS (
    SELECT *,
           count(*) OVER w AS n_candidates,
           row_number() OVER (
               PARTITION BY source_file, cik, periodofreport
               ORDER BY CASE WHEN filing_delay_days <= 45 THEN 0 ELSE 1 END,
                        CASE WHEN filing_delay_days <= 45 THEN filing_date END DESC,
                        CASE WHEN filing_delay_days <= 45 THEN accession_number END DESC,
                        filing_date ASC NULLS LAST,
                        accession_number ASC) AS pick
    FROM parse_submissions
    WHERE cik IS NOT NULL AND periodofreport IS NOT NULL
    WINDOW w AS (PARTITION BY source_file, cik, periodofreport)
)
SELECT source_file, cik, periodofreport, accession_number, submissiontype, filing_date,
       filing_delay_days AS delay_days, n_candidates,
       coalesce(filing_delay_days BETWEEN 0 AND 90, false) AS timely
FROM candidates
WHERE pick = 1
