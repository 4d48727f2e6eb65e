-- needs: holding_periods, filing_positions, adjusted_prices
-- Weighted return of each holding period's positions from the first valid adjusted open on or after
-- its start to the first on or after its end, renormalised over the priced weight.
WITH bars AS (
    SELECT ticker, date, open, adj_open FROM adjusted_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY adj_open DESC, adj_close DESC, open DESC) = 1
),
held AS (
    SELECT h.cik, h.filingmanager_name, h.source_periodofreport, h.source_filing_date,
           h.holding_period_start, h.holding_period_end, f.ticker_bt, f.weight
    FROM holding_periods h
    JOIN filing_positions f ON f.cik = h.cik AND f.periodofreport = h.source_periodofreport
                           AND f.filing_date = h.source_filing_date AND f.filingmanager_name = h.filingmanager_name
),
entered AS (
    SELECT h.*, e.adj_open AS entry, e.open AS entry_open
    FROM held h ASOF LEFT JOIN bars e ON e.ticker = h.ticker_bt AND e.date >= h.holding_period_start
),
exited AS (
    SELECT h.*, x.adj_open AS exit
    FROM entered h ASOF LEFT JOIN bars x ON x.ticker = h.ticker_bt AND x.date >= h.holding_period_end
),
flagged AS (
    SELECT *, coalesce(entry > 0 AND exit > 0 AND entry_open > 0, false) AS priced FROM exited
),
sums AS (
    SELECT cik, filingmanager_name, source_periodofreport, source_filing_date,
           count(*) AS n_candidate_names, count(*) FILTER (WHERE priced) AS n_priced_names,
           coalesce(sum(weight) FILTER (WHERE priced), 0.0) AS priced_weight,
           sum(weight * (exit / entry - 1)) FILTER (WHERE priced) AS wr
    FROM flagged GROUP BY ALL
)
SELECT h.cik, h.filingmanager_name, h.holding_period_start, h.holding_period_end, h.holding_period_end_source,
       h.source_periodofreport, h.source_filing_date, h.is_terminal_period,
       coalesce(s.n_candidate_names, 0) AS n_candidate_names, coalesce(s.n_priced_names, 0) AS n_priced_names,
       coalesce(s.priced_weight, 0.0) AS priced_weight,
       CASE WHEN s.n_priced_names > 0 THEN s.wr / nullif(s.priced_weight, 0) END AS period_return
FROM holding_periods h
LEFT JOIN sums s ON s.cik = h.cik AND s.filingmanager_name = h.filingmanager_name
                AND s.source_periodofreport = h.source_periodofreport AND s.source_filing_date = h.source_filing_date
