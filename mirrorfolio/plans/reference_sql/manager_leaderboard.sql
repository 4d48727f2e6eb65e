-- needs: manager_performance
-- Managers with at least four valid periods ranked by Sharpe, CAGR and cumulative return (nulls last),
-- then CIK.
SELECT row_number() OVER (ORDER BY annualized_sharpe_zero_rf DESC NULLS LAST, "CAGR" DESC NULLS LAST,
                                   cumulative_return DESC NULLS LAST, cik ASC) AS rank,
       cik, filingmanager_name, n_periods, "CAGR", cumulative_return, annualized_sharpe_zero_rf, max_drawdown,
       calmar_ratio, positive_period_rate
FROM manager_performance WHERE n_periods >= 4
