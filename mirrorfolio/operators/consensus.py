"""Consensus picks: the stocks a cohort of top managers holds most, per report period and scenario.

Scenarios (strategy settings: date range, capital, cohort size M, picks N, cost rate) are a small
settings table. Work that depends only on the cohort size (consensus weights) is done once per
size and joined to the scenarios afterwards, so a sweep does not multiply the holdings scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.operators.temporal import asof_forward

REPORTING_LAG_DAYS = 47
LOOKBACK_PERIODS = 2
RANK_DECIMALS = 12


def scenario_cohorts(leaderboard: DataFrame, scenarios: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(cohort_size, rank, cik), and the columns named in ``within``, for every cohort size the scenarios ask for (top-M of the leaderboard)."""
    sizes = scenarios.select(F.col("managers_m").alias("cohort_size")).distinct()
    ranks = sizes.select("cohort_size", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("cohort_size").cast("bigint"))).alias("rank"))
    return ranks.join(leaderboard.select(*within, "rank", "cik"), "rank").select(*within, "cohort_size", "rank", "cik")


def periods_with_lookback(scenarios: DataFrame, holdings: DataFrame, lookback: int = LOOKBACK_PERIODS) -> DataFrame:
    """Report periods each scenario uses: those in its range plus the ``lookback`` latest before it."""
    periods = holdings.select("cohort_size", "periodofreport").distinct()
    s = scenarios.select("scenario_id", F.col("managers_m").alias("cohort_size"), "start_date", "end_date")
    candidates = periods.join(s, "cohort_size")
    before = Window.partitionBy("scenario_id").orderBy(F.desc("periodofreport"))
    cutoff = (
        candidates.where(F.col("periodofreport") < F.col("start_date"))
        .withColumn("_n", F.row_number().over(before))
        .where(F.col("_n") <= lookback)
        .groupBy("scenario_id").agg(F.min("periodofreport").alias("_from"))
    )
    return (
        candidates.join(cutoff, "scenario_id", "left")
        .where((F.col("periodofreport") >= F.coalesce("_from", "start_date")) & (F.col("periodofreport") <= F.col("end_date")))
        .select("scenario_id", "periodofreport")
    )


def consensus_weights(scenarios: DataFrame, holdings: DataFrame, periods: DataFrame) -> DataFrame:
    """Per scenario, period and exact ticker: the summed equity weight across the cohort's managers.

    Null tickers form one group. Sums are taken once per cohort size, then joined to scenarios.
    """
    per_size = holdings.groupBy("cohort_size", "periodofreport", "ticker").agg(F.sum("equity_weight").alias("agg_weight"))
    wanted = periods.join(scenarios.select("scenario_id", F.col("managers_m").alias("cohort_size")), "scenario_id")
    return wanted.join(per_size, ["cohort_size", "periodofreport"]).select("scenario_id", "periodofreport", "ticker", "agg_weight")


def top_stocks_per_quarter(scenarios: DataFrame, weights: DataFrame, decimals: int = RANK_DECIMALS) -> DataFrame:
    """Top-N tickers per scenario and period by weight (rounded), then ticker; null sorts last.

    Weights are many short rows, so the periods are dealt out to all cores instead of being packed
    into tasks by size.
    """
    weights = weights.repartition(weights.sparkSession.sparkContext.defaultParallelism, "scenario_id", "periodofreport")
    order = Window.partitionBy("scenario_id", "periodofreport").orderBy(
        F.desc_nulls_last(F.round("agg_weight", decimals)), F.asc_nulls_last("ticker"))
    n = scenarios.select("scenario_id", "stocks_n")
    return (
        weights.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .join(n, "scenario_id")
        .where(F.col("rank") <= F.col("stocks_n"))
        .select("scenario_id", "periodofreport", "ticker", "rank", "agg_weight")
    )


def adjusted_open(open_: str = "open", adj_close: str = "adj_close", close: str = "close"):
    """open * adj_close / close, null when the close is zero or null."""
    return F.col(open_) * F.try_divide(F.col(adj_close), F.when(F.col(close) != 0, F.col(close)))


def quarterly_picks(top: DataFrame, history: DataFrame, lag_days: int = REPORTING_LAG_DAYS) -> DataFrame:
    """Each pick with the first bar on or after period end + lag: trade date, adjusted open and close.

    Tickers match the bars by exact text; picks without a later bar (or with a null ticker) drop.
    """
    picks = top.where(F.col("ticker").isNotNull()).withColumn(
        "candidate_date", F.date_add("periodofreport", lag_days))
    bars = history.select(
        "ticker", F.col("date").alias("trade_date"),
        adjusted_open().alias("entry_price"), "adj_close")
    first_bar = asof_forward(picks, bars, "ticker", "candidate_date", "trade_date", ["entry_price", "adj_close"])
    return (
        picks.join(first_bar, ["ticker", "candidate_date"])
        .where(F.col("trade_date").isNotNull())
        .select("scenario_id", "periodofreport", "candidate_date", "trade_date", "ticker", "rank", "agg_weight",
                "entry_price", "adj_close")
    )
