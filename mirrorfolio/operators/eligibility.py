"""Manager eligibility: long, regular and large reporting histories that still report at the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIVITY_CUTOFF = dt.date(2024, 3, 31)
MIN_YEARS = 5.0
MIN_MEAN_AUM = 100_000_000.0
MIN_FILING_PCT = 0.80


def manager_activity_stats(latest: DataFrame, cutoff: dt.date | Column = ACTIVITY_CUTOFF, within: tuple[str, ...] = ()) -> DataFrame:
    """Per manager: reporting span, report count, mean reported assets and share of quarters filed.

    Columns named in ``within`` split the input into inputs of their own.

    ``dataset_periods`` counts the distinct report periods of the whole (cut) input inside the
    manager's span. The distinct periods form a small table bounded by the number of report dates
    (quarter ends), so they are numbered once and the count becomes an index difference instead of
    a per-manager range join.
    """
    cut = latest.where(F.col("periodofreport") <= F.lit(cutoff))
    periods = cut.select(*within, "periodofreport").distinct()
    numbered = periods.withColumn("period_index", F.row_number().over(Window.partitionBy(*within).orderBy("periodofreport")))
    stats = cut.groupBy(*within, "cik").agg(
        F.min("periodofreport").alias("first_period"),
        F.max("periodofreport").alias("last_period"),
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("tablevaluetotal").alias("mean_aum"),
    )
    first = F.broadcast(numbered.select(*within, F.col("periodofreport").alias("first_period"), F.col("period_index").alias("first_index")))
    last = F.broadcast(numbered.select(*within, F.col("periodofreport").alias("last_period"), F.col("period_index").alias("last_index")))
    return (
        stats.join(first, [*within, "first_period"]).join(last, [*within, "last_period"])
        .select(
            *within, "cik", "first_period", "last_period", "n_reports", "mean_aum",
            (F.datediff("last_period", "first_period") / 365.0).alias("years"),
            (F.col("last_index") - F.col("first_index") + 1).cast("bigint").alias("dataset_periods"),
        )
        .withColumn("filing_pct", F.col("n_reports") / F.col("dataset_periods"))
    )


def eligibility_rules(cutoff: dt.date | Column = ACTIVITY_CUTOFF, min_years: float = MIN_YEARS,
                      min_mean_aum: float = MIN_MEAN_AUM, min_filing_pct: float = MIN_FILING_PCT) -> dict:
    """The four rules as boolean columns; a null value fails its rule."""
    return {
        "years": F.coalesce(F.col("years") >= min_years, F.lit(False)),
        "recent": F.coalesce(F.col("last_period") >= F.lit(cutoff), F.lit(False)),
        "aum": F.coalesce(F.col("mean_aum") >= min_mean_aum, F.lit(False)),
        "regular": F.coalesce(F.col("filing_pct") >= min_filing_pct, F.lit(False)),
    }


def eligible_managers(stats: DataFrame, within: tuple[str, ...] = (), **rules) -> DataFrame:
    """Managers passing every rule (all bounds inclusive)."""
    r = eligibility_rules(**rules)
    return stats.where(r["years"] & r["recent"] & r["aum"] & r["regular"]).select(*within, "cik")


def eligibility_funnel(stats: DataFrame, **rules) -> DataFrame:
    """One row: managers in total, passing each rule, and passing all of them."""
    r = eligibility_rules(**rules)
    return stats.agg(
        F.count(F.lit(1)).alias("n_managers"),
        F.count_if(r["years"]).alias("n_years"),
        F.count_if(r["recent"]).alias("n_recent"),
        F.count_if(r["aum"]).alias("n_aum"),
        F.count_if(r["regular"]).alias("n_regular"),
        F.count_if(r["years"] & r["recent"] & r["aum"] & r["regular"]).alias("n_eligible"),
    )
