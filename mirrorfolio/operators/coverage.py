"""The quote download log: current status per year and ticker, the next log entries computed from
the loaded bars, a year-by-status summary, and the ticker-years still to load.

The log is append-only; the current row of a (year, ticker) is the latest update. Merges are
aggregations of one ordered struct per row, so they combine map-side however many reruns a
ticker-year has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfolio.functions.columns import normalize_ticker

COVERAGE_COLUMNS = ["year", "ticker", "status", "attempts", "rows", "min_date", "max_date", "last_error", "updated_at"]
# The log's schema, used to read it back from CSV reports written by earlier runs.
COVERAGE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("ticker", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("attempts", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("min_date", T.DateType()),
    T.StructField("max_date", T.DateType()), T.StructField("last_error", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
FIRST_YEAR = 2013
CURRENT_YEAR = 2025
MAX_ATTEMPTS = 5
STATUSES = ("ok", "nodata", "retry")


def _status_rank():
    """On equal stamps and attempts: ok over nodata over retry."""
    return F.when(F.col("status") == "ok", 3).when(F.col("status") == "nodata", 2).when(F.col("status") == "retry", 1).otherwise(0)


def _latest_per_key(log: DataFrame, priority=None) -> DataFrame:
    extra = [priority.alias("_priority")] if priority is not None else []
    ordered = F.struct(
        F.col("updated_at").alias("_stamp"), *extra,
        F.col("attempts").alias("_attempts"), _status_rank().alias("_status"),
        *[F.col(c) for c in COVERAGE_COLUMNS if c not in ("year", "ticker")],
    )
    return (
        log.groupBy("year", "ticker").agg(F.max(ordered).alias("_row"))
        .select("year", "ticker", *[F.col(f"_row.{c}").alias(c) for c in COVERAGE_COLUMNS if c not in ("year", "ticker")])
    )


def upsert_coverage(log: DataFrame) -> DataFrame:
    """Current row per exact (year, ticker): latest ``updated_at``, then more attempts, then status."""
    return _latest_per_key(log.select(*COVERAGE_COLUMNS))


NOTHING_YET = "no_price_data_yet_for_live_year"
NOTHING_AT_ALL = "no_price_data_for_full_year"


def load_outcomes(attempts: DataFrame, current_year: int = CURRENT_YEAR, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Status of every ticker-year, replayed from its download attempts, failed ones included.

    ``attempts`` has year, ticker, updated_at, turn (orders attempts of one instant), found (whether the
    attempt brought data) and error (null if it did not fail). Data settles a ticker-year as ok. Finding
    nothing settles a past year as nodata; the current year may still fill, so it stays at retry.
    Failures stay at retry until the last allowed attempt, which gives a past year up as nodata. What
    follows a settled status or the last allowed attempt is ignored.

    Returns the status, the attempts counted, and the error and stamp of the last one. Tickers are
    compared in join-key form. Only the first ``max_attempts`` of a ticker-year are ever sorted on.
    """
    past = F.col("year") != current_year
    order = Window.partitionBy("year", "ticker").orderBy("updated_at", "turn")
    nothing = ~F.col("found") & F.col("error").isNull()
    settled = F.col("found") | (nothing & past) | (F.col("nth") == max_attempts)
    counted = (
        attempts.withColumn("ticker", normalize_ticker("ticker")).where(F.col("ticker").isNotNull())
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= max_attempts)
        .groupBy("year", "ticker")
        .agg(F.coalesce(F.min(F.when(settled, F.struct("nth", "found", "error", "updated_at"))), F.max(F.struct("nth", "found", "error", "updated_at"))).alias("last"))
        .select("year", "ticker", "last.*")
    )
    status = F.when(F.col("found"), "ok").when(past & (nothing | (F.col("nth") == max_attempts)), "nodata").otherwise("retry")
    reason = F.when(F.col("found"), None).when(nothing, F.when(past, NOTHING_AT_ALL).otherwise(NOTHING_YET)).otherwise(F.col("error"))
    return counted.select("year", "ticker", status.alias("status"), F.col("nth").alias("attempts"), reason.alias("last_error"), "updated_at")


def _grid(universe: DataFrame, current_year: int, first_year: int = FIRST_YEAR) -> DataFrame:
    """Universe tickers times the years to cover, generated per ticker (no join)."""
    return universe.select("ticker", F.explode(F.sequence(F.lit(first_year), F.lit(current_year))).alias("year")) \
        .withColumn("_key", normalize_ticker("ticker"))


def price_coverage(universe: DataFrame, history: DataFrame, current: DataFrame,
                   current_year: int = CURRENT_YEAR, stamp: dt.datetime = dt.datetime(2026, 1, 5)) -> DataFrame:
    """Next log entry per universe ticker and year, profiled from the loaded bars."""
    return log_entries(_grid(universe, current_year), history, current, current_year, stamp)


def log_entries(requested: DataFrame, history: DataFrame, current: DataFrame,
                current_year: int = CURRENT_YEAR, stamp: dt.datetime = dt.datetime(2026, 1, 5)) -> DataFrame:
    """Next log entry per requested (ticker, year), profiled from the loaded bars.

    ``status`` is ok with bars, else retry for the current year and nodata for past years;
    ``attempts`` continues the current log row of the same normalised ticker.
    """
    bars = history.groupBy(F.col("year"), normalize_ticker("ticker").alias("_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    previous = current.groupBy(F.col("year"), normalize_ticker("ticker").alias("_key")).agg(
        F.max_by("attempts", F.struct("updated_at", "attempts")).alias("_prev_attempts"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = F.when(rows > 0, "ok").when(F.col("year") == current_year, "retry").otherwise("nodata")
    return (
        requested.select("ticker", "year", normalize_ticker("ticker").alias("_key"))
        .join(bars, ["year", "_key"], "left")
        .join(previous, ["year", "_key"], "left")
        .select(
            F.col("year").cast("int").alias("year"), "ticker", status.alias("status"),
            (F.coalesce("_prev_attempts", F.lit(0)) + 1).cast("int").alias("attempts"),
            rows.alias("rows"), "min_date", "max_date",
            F.lit(None).cast("string").alias("last_error"),
            F.lit(stamp).cast("timestamp").alias("updated_at"),
        )
    )


def coverage_status_pivot(current: DataFrame) -> DataFrame:
    """Year by status counts of the current log, zero-filled; other statuses are not counted."""
    return current.groupBy("year").agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])


def price_gaps(universe: DataFrame, current: DataFrame, current_year: int = CURRENT_YEAR,
               max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Universe ticker-years not settled yet, with the first year to resume from on every row.

    Settled means ok, nodata, or retry after ``max_attempts`` attempts. Extra log tickers outside
    the universe do not keep a year open.
    """
    settled = current.where(
        F.col("status").isin("ok", "nodata") | ((F.col("status") == "retry") & (F.col("attempts") >= max_attempts))
    ).select("year", normalize_ticker("ticker").alias("_key"))
    gaps = _grid(universe, current_year).join(settled, ["year", "_key"], "left_anti").select(
        F.col("year").cast("int").alias("year"), "ticker")
    first_gap = gaps.agg(F.min("year")).scalar()
    return gaps.withColumn("first_gap_year", first_gap.cast("int"))


def refresh_coverage_log(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored log plus a run's new rows, latest update winning per exact (year, ticker).

    On equal stamps a new row wins over a stored one; among stored rows the upsert rule applies.
    """
    merged = log.select(*COVERAGE_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        new_rows.select(*COVERAGE_COLUMNS).withColumn("_new", F.lit(1)))
    return _latest_per_key(merged, F.col("_new"))
