-- needs: holdings_at_date, security_snapshot
-- Each held name with nineteen snapshot fields, matched on the trimmed upper-cased ticker (the
-- smallest snapshot ticker when several match).
WITH snap AS (
    SELECT *, upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS key FROM security_snapshot
    QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) ORDER BY ticker) = 1
)
SELECT h.scenario_id, h.position, h.ticker, s.exchange_country, s.previous_close, s.open, s.bid, s.ask, s.day_low,
       s.day_high, s.fifty_two_week_low, s.fifty_two_week_high, s.volume, s.avg_volume, s.market_cap, s.beta,
       s.pe_ratio, s.eps, s.earnings_date, s.forward_dividend_yield, s.ex_dividend_date, s.one_year_target_est
FROM holdings_at_date h
LEFT JOIN snap s ON s.key = upper(regexp_replace(h.ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
