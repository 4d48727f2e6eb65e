-- needs: ticker_universe, upsert_coverage
-- Universe ticker-years 2013..2025 not settled in the current log (ok, nodata, or retry after five
-- attempts), with the first such year on every row.
WITH grid AS (
    SELECT u.ticker, y.year,
           nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(u.ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key
    FROM ticker_universe u, (SELECT CAST(range AS INTEGER) AS year FROM range(2013, 2026)) y
),
settled AS (
    SELECT year, nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                  '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS key
    FROM upsert_coverage
    WHERE status IN ('ok', 'nodata') OR (status = 'retry' AND attempts >= 5)
),
gaps AS (
    SELECT g.year, g.ticker FROM grid g ANTI JOIN settled s ON s.year = g.year AND s.key = g.key
)
SELECT year, ticker, CAST(min(year) OVER () AS INTEGER) AS first_gap_year FROM gaps
