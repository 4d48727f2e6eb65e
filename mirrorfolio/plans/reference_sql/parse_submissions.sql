-- Holdings-report submissions (type exactly 13F-HR or 13F-HR/A) with day-MON-year dates parsed
-- (anything else is null) and the delay in days from period end to filing.
WITH typed AS (
    SELECT accession_number, cik, submissiontype, source_file,
           CASE WHEN regexp_full_match(filing_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                THEN CAST(try_strptime(filing_date, '%d-%b-%Y') AS DATE) END AS filing_date,
           CASE WHEN regexp_full_match(periodofreport, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                THEN CAST(try_strptime(periodofreport, '%d-%b-%Y') AS DATE) END AS periodofreport
    FROM filing_submissions
    WHERE submissiontype IN ('13F-HR', '13F-HR/A')
)
SELECT accession_number, cik, submissiontype, filing_date, periodofreport,
       CAST(filing_date - periodofreport AS INTEGER) AS filing_delay_days, source_file
FROM typed
