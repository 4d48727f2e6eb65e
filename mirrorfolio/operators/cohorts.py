"""Cohorts of top-ranked managers and the holdings and prices a strategy run reads for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import normalize_ticker
from mirrorfolio.operators.prices import PRICE_COLUMNS

COHORT_SIZES = (10, 20, 30)
COHORT_HOLDING_COLUMNS = ["cik", "filingmanager_name", "periodofreport", "filing_date", "tablevaluetotal", "value",
                          "cusip", "ticker", "name", "exch_code", "equity_portfolio_total", "equity_weight"]


def manager_cohorts(leaderboard: DataFrame, sizes=COHORT_SIZES) -> DataFrame:
    """Nested top-k cohorts of the leaderboard, one row per (cohort_size, manager).

    Each manager is expanded to the cohort sizes its rank falls within, so no join is needed.
    The cohort comes from the full-history ranking and therefore looks ahead in time.
    """
    size_list = F.array(*[F.lit(int(s)) for s in sizes])
    return leaderboard.where(F.col("rank") <= max(sizes)).select(
        F.explode(F.filter(size_list, lambda s: F.col("rank") <= s)).alias("cohort_size"), "rank", "cik")


def cohort_holdings(screened: DataFrame, cohorts: DataFrame) -> DataFrame:
    """US-listed screened holdings of each cohort's managers (weights are not renormalised).

    The cohort table holds at most the sum of the cohort sizes (a few dozen rows), so it is broadcast.
    """
    members = F.broadcast(cohorts.select("cohort_size", "cik"))
    return (
        screened.where(F.col("exch_code") == "US")
        .join(members, "cik")
        .select("cohort_size", *COHORT_HOLDING_COLUMNS)
    )


def held_tickers(holdings: DataFrame) -> DataFrame:
    """Distinct join keys of the non-null tickers each cohort ever held."""
    return (
        holdings.where(F.col("ticker").isNotNull())
        .select("cohort_size", normalize_ticker("ticker").alias("_key"))
        .where(F.col("_key").isNotNull())
        .distinct()
    )


def held_prices(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Price history rows of the tickers each cohort ever held, tagged with the cohort size."""
    keyed = history.withColumn("_key", normalize_ticker("ticker"))
    return keyed.join(held_tickers(holdings), "_key").select("cohort_size", *PRICE_COLUMNS, "year")


def cohort_extract_sizes(holdings: DataFrame, prices: DataFrame, sizes=COHORT_SIZES) -> DataFrame:
    """Per cohort size: managers, holding rows, distinct tickers and price rows of its extracts."""
    h = holdings.groupBy("cohort_size").agg(
        F.countDistinct("cik").alias("managers"),
        F.count(F.lit(1)).alias("holding_rows"),
        F.countDistinct("ticker").alias("tickers"),
    )
    p = prices.groupBy("cohort_size").agg(F.count(F.lit(1)).alias("price_rows"))
    spark = holdings.sparkSession
    all_sizes = spark.createDataFrame([(int(s),) for s in sizes], "cohort_size int")
    return all_sizes.join(h, "cohort_size", "left").join(p, "cohort_size", "left").select(
        "cohort_size",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("managers", "holding_rows", "tickers", "price_rows")],
    )
