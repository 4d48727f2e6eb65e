"""mirrorfolio: copy-trading analytics over institutional holdings reports on Spark.

The package turns quarterly institutional holdings reports (Form 13F bulk archives),
identifier-mapping responses and daily quotes into:

* clean, amendment-resolved holdings and a screened manager universe,
* a leaderboard of managers ranked by the risk-adjusted return of their disclosed portfolios,
* consensus top-N portfolios of the best managers, valued daily net of trading costs,
* a comparison with a benchmark and a performance scorecard.

Layout
------
``functions``   column expressions (ticker normalisation, date parsing, number sanitising, display text)
``sources``     readers of the landed tables, the zip archives and stage files; writers of stage tables
``operators``   ``DataFrame -> DataFrame`` building blocks, grouped by domain
``plans``       whole jobs that read a table folder, compose operators and return or write results
"""

__all__ = ["session"]
