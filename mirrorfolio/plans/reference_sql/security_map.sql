-- needs: distinct_cusips
-- Each listed CUSIP resolved to one listing of its landed mapping response: the first on a US
-- exchange (US, UN, UA, UW, UR, UP), unless there is none or its ticker is null, then the first.
WITH listings AS (
    SELECT r.cusip, u.pos, u.item ->> 'ticker' AS ticker, u.item ->> 'securityType' AS security_type,
           u.item ->> 'name' AS name, u.item ->> 'exchCode' AS exch_code
    FROM security_listings r,
         LATERAL (SELECT unnest(CAST(json_extract(r.response, '$.data') AS JSON[])) AS item,
                         generate_subscripts(CAST(json_extract(r.response, '$.data') AS JSON[]), 1) AS pos) u
),
first_any AS (
    SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY cusip ORDER BY pos) = 1
),
first_us AS (
    SELECT * FROM listings WHERE exch_code IN ('US', 'UN', 'UA', 'UW', 'UR', 'UP')
    QUALIFY row_number() OVER (PARTITION BY cusip ORDER BY pos) = 1
),
chosen AS (
    SELECT a.cusip,
           CASE WHEN u.cusip IS NOT NULL AND u.ticker IS NOT NULL THEN u.ticker ELSE a.ticker END AS ticker,
           CASE WHEN u.cusip IS NOT NULL AND u.ticker IS NOT NULL THEN u.security_type ELSE a.security_type END AS security_type,
           CASE WHEN u.cusip IS NOT NULL AND u.ticker IS NOT NULL THEN u.name ELSE a.name END AS name,
           CASE WHEN u.cusip IS NOT NULL AND u.ticker IS NOT NULL THEN u.exch_code ELSE a.exch_code END AS exch_code
    FROM first_any a LEFT JOIN first_us u ON u.cusip = a.cusip
)
SELECT d.cusip, c.ticker, c.security_type, c.name, c.exch_code
FROM distinct_cusips d LEFT JOIN chosen c ON c.cusip = d.cusip
