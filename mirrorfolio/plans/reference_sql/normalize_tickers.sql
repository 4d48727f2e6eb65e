-- Join-key form of every raw ticker spelling in quotes, fundamentals and the download log: white space
-- removed, upper case, / . _ as -, runs of - collapsed, outer - removed, empty as null.
WITH raw AS (
    SELECT ticker FROM quote_bars UNION SELECT ticker FROM ticker_fundamentals UNION SELECT ticker FROM quote_coverage
)
SELECT ticker AS raw_ticker,
       nullif(regexp_replace(regexp_replace(translate(upper(regexp_replace(ticker, '[\s\pZ\x{85}\x{0B}]', '', 'g')),
                                                      '/._', '---'), '-+', '-', 'g'), '^-|-$', '', 'g'), '') AS ticker
FROM raw WHERE ticker IS NOT NULL
