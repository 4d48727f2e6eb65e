-- needs: ranking_universe, trading_calendar
-- For each filing date: the first trading day strictly after it, the first on or after it and the
-- last on or before it.
WITH probes AS (SELECT DISTINCT filing_date AS probe_date FROM ranking_universe WHERE filing_date IS NOT NULL)
SELECT p.probe_date,
       (SELECT min(date) FROM trading_calendar c WHERE c.date > p.probe_date) AS next_after,
       (SELECT min(date) FROM trading_calendar c WHERE c.date >= p.probe_date) AS on_or_after,
       (SELECT max(date) FROM trading_calendar c WHERE c.date <= p.probe_date) AS on_or_before
FROM probes p
