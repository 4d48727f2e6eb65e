-- needs: period_returns
-- Compounded wealth per manager and period and its drawdown from the running peak (the peak starts at
-- the first wealth).
WITH wealth AS (
    SELECT cik, holding_period_start, source_periodofreport, period_return,
           product(1 + period_return) OVER (PARTITION BY cik ORDER BY holding_period_start, source_periodofreport
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM period_returns WHERE period_return IS NOT NULL
),
peaks AS (
    SELECT *, max(wealth) OVER (PARTITION BY cik ORDER BY holding_period_start, source_periodofreport
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM wealth
)
SELECT *, wealth / peak - 1 AS drawdown FROM peaks
