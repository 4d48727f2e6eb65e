-- needs: screened_holdings
-- Rows, distinct tickers and value of the ranking universe before its exchange test, overall and on
-- US listings, with the US shares.
WITH standard AS (
    SELECT nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS ticker_bt,
           value, coalesce(upper(trim(exch_code)) = 'US', false) AS us
    FROM screened_holdings
    WHERE upper(submissiontype) IN ('13F-HR', '13F-HR/A') AND upper(trim(security_type)) = 'COMMON STOCK'
      AND cik IS NOT NULL AND periodofreport IS NOT NULL AND filing_date IS NOT NULL AND value IS NOT NULL
      AND value > 0 AND year(periodofreport) >= 2013
),
totals AS (
    SELECT count(*) AS rows_after_standard_filters,
           count(DISTINCT ticker_bt) AS unique_tickers_after_standard_filters,
           CAST(sum(value) AS DOUBLE) AS total_value_after_standard_filters,
           count(*) FILTER (WHERE us) AS rows_us_exchange,
           count(DISTINCT ticker_bt) FILTER (WHERE us) AS unique_us_tickers,
           CAST(coalesce(sum(value) FILTER (WHERE us), 0) AS DOUBLE) AS total_us_value
    FROM standard
)
SELECT *, rows_us_exchange / nullif(rows_after_standard_filters, 0) AS us_row_share,
       CASE WHEN total_value_after_standard_filters > 0 THEN total_us_value / total_value_after_standard_filters END AS us_value_share
FROM totals
