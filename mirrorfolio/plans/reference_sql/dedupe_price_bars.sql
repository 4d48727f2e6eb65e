-- One quote bar per ticker and date: latest download, then greater close, then greater open
-- (null and NaN lowest).
SELECT ticker, date, open, high, low, close, adj_close, volume, fetched_at
FROM quote_bars
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY fetched_at DESC,
             CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
             CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST) = 1
