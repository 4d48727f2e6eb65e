-- Typed fundamentals per ticker: JSON numbers or texts holding a finite decimal number become doubles;
-- absent keys, null, NaN, infinities and other text become null.
WITH bag AS (
    SELECT ticker, payload::JSON AS j FROM ticker_fundamentals
)
SELECT ticker,
       j ->> 'country' AS exchange_country,
       CASE WHEN isfinite(try_cast(j ->> 'previousClose' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'previousClose'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'previousClose' AS DOUBLE) END AS previous_close,
       CASE WHEN isfinite(try_cast(j ->> 'bid' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'bid'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'bid' AS DOUBLE) END AS bid,
       CASE WHEN isfinite(try_cast(j ->> 'ask' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'ask'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'ask' AS DOUBLE) END AS ask,
       CASE WHEN isfinite(try_cast(j ->> 'dayLow' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'dayLow'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'dayLow' AS DOUBLE) END AS day_low,
       CASE WHEN isfinite(try_cast(j ->> 'dayHigh' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'dayHigh'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'dayHigh' AS DOUBLE) END AS day_high,
       CASE WHEN isfinite(try_cast(j ->> 'fiftyTwoWeekLow' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'fiftyTwoWeekLow'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'fiftyTwoWeekLow' AS DOUBLE) END AS fifty_two_week_low,
       CASE WHEN isfinite(try_cast(j ->> 'fiftyTwoWeekHigh' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'fiftyTwoWeekHigh'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'fiftyTwoWeekHigh' AS DOUBLE) END AS fifty_two_week_high,
       CASE WHEN isfinite(try_cast(j ->> 'averageVolume' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'averageVolume'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'averageVolume' AS DOUBLE) END AS avg_volume,
       CASE WHEN isfinite(try_cast(j ->> 'marketCap' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'marketCap'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'marketCap' AS DOUBLE) END AS market_cap,
       CASE WHEN isfinite(try_cast(j ->> 'beta' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'beta'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'beta' AS DOUBLE) END AS beta,
       CASE WHEN isfinite(try_cast(j ->> 'trailingPE' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'trailingPE'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'trailingPE' AS DOUBLE) END AS pe_ratio,
       CASE WHEN isfinite(try_cast(j ->> 'trailingEps' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'trailingEps'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'trailingEps' AS DOUBLE) END AS eps,
       CASE WHEN isfinite(try_cast(j ->> 'earningsTimestamp' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'earningsTimestamp'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'earningsTimestamp' AS DOUBLE) END AS earnings_date,
       CASE WHEN isfinite(try_cast(j ->> 'dividendYield' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'dividendYield'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'dividendYield' AS DOUBLE) END AS forward_dividend_yield,
       CASE WHEN isfinite(try_cast(j ->> 'exDividendDate' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'exDividendDate'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'exDividendDate' AS DOUBLE) END AS ex_dividend_date,
       CASE WHEN isfinite(try_cast(j ->> 'targetMeanPrice' AS DOUBLE)) AND regexp_full_match(trim(j ->> 'targetMeanPrice'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(j ->> 'targetMeanPrice' AS DOUBLE) END AS one_year_target_est
FROM bag
