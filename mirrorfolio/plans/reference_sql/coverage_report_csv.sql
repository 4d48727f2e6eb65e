-- needs: upsert_coverage
-- The merged download log after a CSV round trip: the same rows and types as the merge itself.
SELECT year, ticker, status, attempts, rows, min_date, max_date, last_error, updated_at
FROM upsert_coverage
