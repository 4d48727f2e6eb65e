"""Holdings over time: what managers changed between reports, and who owns each stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper


def reported_positions(clean: DataFrame) -> DataFrame:
    """Positions of each manager's reports beside those of the manager's previous report.

    A manager's period that stands in several archives counts once, from the latest filing (then
    the greatest archive name). One row per report and CUSIP held then or in the previous report,
    with shares and value of both (0 where absent), ``now`` and ``before`` for whether it was held,
    and ``previous_period``, null for a first report.
    """
    latest = clean.groupBy("cik", "periodofreport").agg(F.max(F.struct("filing_date", "source_file")).alias("latest"))
    by_period = Window.partitionBy("cik").orderBy("periodofreport")  # a manager's quarters
    reports = latest.select(
        "cik", "periodofreport", F.col("latest.source_file").alias("source_file"),
        F.lag("periodofreport").over(by_period).alias("previous_period"), F.lead("periodofreport").over(by_period).alias("next_period"),
    )
    held = (
        clean.select("cik", "periodofreport", "source_file", clean_upper("cusip").alias("cusip"), "sshprnamt", "value")
        .where(F.col("cusip").isNotNull())
        .join(reports, ["cik", "periodofreport", "source_file"])
        .groupBy("cik", "periodofreport", "next_period", "cusip")
        .agg(F.sum(F.coalesce("sshprnamt", F.lit(0))).alias("shares"), F.sum(F.coalesce("value", F.lit(0))).alias("value"))
    )
    none = F.lit(0).cast("bigint")
    now = held.select("cik", "periodofreport", "cusip", "shares", "value", none.alias("previous_shares"), none.alias("previous_value"), F.lit(True).alias("now"))
    before = held.where(F.col("next_period").isNotNull()).select("cik", F.col("next_period"), "cusip", none, none, "shares", "value", F.lit(False))
    totals = [F.sum(c).alias(c) for c in ("shares", "value", "previous_shares", "previous_value")]
    return (
        now.union(before).groupBy("cik", "periodofreport", "cusip")
        .agg(*totals, F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
        .join(reports.select("cik", "periodofreport", "previous_period"), ["cik", "periodofreport"])
    )


def position_changes(positions: DataFrame, smap: DataFrame) -> DataFrame:
    """What every manager bought, sold and kept since its previous report; first reports are left out.

    ``change`` is new, exit, increase, decrease or unchanged, by shares as reported (no splits).
    """
    change = (
        F.when(~F.col("before"), "new").when(~F.col("now"), "exit")
        .when(F.col("shares") > F.col("previous_shares"), "increase").when(F.col("shares") < F.col("previous_shares"), "decrease").otherwise("unchanged")
    )
    return (
        positions.where(F.col("previous_period").isNotNull()).join(smap.select("cusip", "ticker"), "cusip", "left")
        .select("cik", "periodofreport", "previous_period", "cusip", "ticker", "previous_shares", "shares", "previous_value", "value", change.alias("change"))
    )


def stock_ownership(positions: DataFrame, smap: DataFrame) -> DataFrame:
    """Per period and US common stock: managers holding it, their shares and value, and how many
    came in or left since their previous reports. A first report counts as holding, not as entering."""
    stocks = smap.where((F.col("security_type") == "Common Stock") & (F.col("exch_code") == "US") & F.col("ticker").isNotNull()).select("cusip", "ticker")
    per_manager = positions.join(stocks, "cusip").groupBy("periodofreport", "ticker", "cik").agg(
        F.sum("shares").alias("shares"), F.sum("value").alias("value"), F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
        F.first("previous_period").isNotNull().alias("reported_before"),
    )
    return per_manager.groupBy("periodofreport", "ticker").agg(
        F.count_if("now").alias("n_managers"), F.sum("shares").alias("shares"), F.sum("value").alias("value"),
        F.count_if(F.col("now") & ~F.col("before") & F.col("reported_before")).alias("n_entered"),
        F.count_if(~F.col("now") & F.col("before")).alias("n_left"),
    )
