-- needs: ranking_universe
-- Summed value per filing and ticker and its weight in the filing's whole US common-stock value.
WITH totals AS (
    SELECT *, sum(value) OVER (PARTITION BY cik, periodofreport, filing_date) AS filing_total
    FROM ranking_universe
)
SELECT cik, filingmanager_name, periodofreport, filing_date, ticker_bt, CAST(sum(value) AS BIGINT) AS value,
       CAST(any_value(filing_total) AS BIGINT) AS us_common_stock_value_total,
       sum(value) / any_value(filing_total) AS weight
FROM totals WHERE ticker_bt IS NOT NULL
GROUP BY cik, periodofreport, filing_date, filingmanager_name, ticker_bt
