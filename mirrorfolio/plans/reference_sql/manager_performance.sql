-- needs: period_returns, drawdown_from_returns
-- Compounded, annualised and risk-adjusted performance of each manager's period returns.
WITH base AS (
    SELECT cik,
           arg_min(filingmanager_name, (holding_period_start, source_periodofreport)) AS filingmanager_name,
           count(period_return) AS n_periods,
           min(holding_period_start) AS start_date, max(holding_period_end) AS end_date,
           max(source_periodofreport) AS last_periodofreport, max(source_filing_date) AS last_filing_date,
           product(1 + period_return) - 1 AS cumulative_return,
           avg(period_return) AS mean_period_return,
           stddev_samp(period_return) AS std_period_return,
           avg(priced_weight) AS avg_priced_weight,
           avg(CASE WHEN period_return > 0 THEN 1.0 WHEN period_return IS NOT NULL THEN 0.0 END) AS positive_period_rate
    FROM period_returns GROUP BY cik
),
sized AS (
    SELECT b.*, greatest((b.end_date - b.start_date) / 365.25, 1e-9) AS years, d.max_drawdown
    FROM base b
    LEFT JOIN (SELECT cik, min(drawdown) AS max_drawdown FROM drawdown_from_returns GROUP BY cik) d ON d.cik = b.cik
    WHERE b.n_periods > 0
),
rated AS (
    SELECT *, CASE WHEN cumulative_return > -1 THEN pow(1 + cumulative_return, 1 / years) - 1 ELSE -1.0 END AS cagr
    FROM sized
)
SELECT cik, filingmanager_name, n_periods, start_date, end_date, last_periodofreport, last_filing_date,
       cumulative_return, cagr AS "CAGR", mean_period_return, std_period_return, avg_priced_weight,
       std_period_return * sqrt(n_periods / years) AS annualized_volatility,
       CASE WHEN std_period_return > 0 THEN mean_period_return / std_period_return * sqrt(n_periods / years) END
           AS annualized_sharpe_zero_rf,
       max_drawdown,
       CASE WHEN max_drawdown < 0 THEN cagr / abs(max_drawdown) END AS calmar_ratio,
       positive_period_rate
FROM rated
