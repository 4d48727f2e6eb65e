-- needs: chosen_filings
-- Lines of the chosen timely filing: sole-discretion common shares without options and with a real
-- CUSIP; values before 2023-01-03 rescaled from thousands to dollars; weight in the reported total.
WITH headers AS (
    SELECT c.accession_number, c.source_file, c.cik, c.periodofreport, c.filing_date, c.submissiontype,
           v.filingmanager_name, s.isconfidentialomitted, s.tableentrytotal,
           CASE WHEN c.filing_date < DATE '2023-01-03' THEN s.tablevaluetotal * 1000.0
                ELSE s.tablevaluetotal END AS tablevaluetotal,
           c.filing_date < DATE '2023-01-03' AS in_thousands
    FROM chosen_filings c
    LEFT JOIN filing_covers v ON v.accession_number = c.accession_number
    LEFT JOIN filing_summaries s ON s.accession_number = c.accession_number
    WHERE c.timely
),
lines AS (
    SELECT h.source_file, h.cik, h.filingmanager_name, h.submissiontype, h.isconfidentialomitted,
           l.nameofissuer, l.cusip, h.periodofreport, h.filing_date, h.tableentrytotal,
           CASE WHEN h.in_thousands THEN l.value * 1000 ELSE l.value END AS value,
           l.sshprnamt, h.tablevaluetotal
    FROM filing_lines l
    JOIN headers h ON h.accession_number = l.accession_number
    WHERE l.sshprnamttype = 'SH' AND l.putcall IS NULL AND l.titleofclass = 'COM'
      AND l.investmentdiscretion = 'SOLE' AND l.cusip IS NOT NULL AND l.cusip <> '000000000'
)
SELECT source_file, cik, filingmanager_name, submissiontype, isconfidentialomitted, nameofissuer, cusip,
       periodofreport, filing_date, tableentrytotal, CAST(value AS BIGINT) AS value, sshprnamt, tablevaluetotal,
       CAST(value AS DOUBLE) / nullif(tablevaluetotal, 0) AS weight
FROM lines
