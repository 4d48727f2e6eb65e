-- needs: upsert_coverage
-- Year by status counts of the current download log, zero-filled.
SELECT year, count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'nodata') AS nodata,
       count(*) FILTER (WHERE status = 'retry') AS retry
FROM upsert_coverage GROUP BY year
