"""Time lookups Spark has no join for: snapping dates to the trading calendar and as-of joins.

* ``snap_to_trading_day`` expands the calendar into one row per calendar day (bounded by the
  date span, a few thousand rows), resolves the three lookups with running windows over that
  small table, and then answers any number of probes with a broadcast equi-join on the date.
* ``asof_forward`` finds, per key, the first bar on or after each probe date. Probes and bars
  are unioned, ordered by date descending with bars ahead of probes on equal dates, and each
  probe takes the last bar seen so far. The bar travels as one struct, so all its fields come
  from the same row. Partitions are per key, and a key holds a bar per day and ticker spelling plus its
  distinct probes, so no partition grows with the number of holdings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_lookup(calendar: DataFrame, probe_dates: DataFrame) -> DataFrame:
    """Per calendar day of the span of calendar and probes: last trading day on or before it,
    first on or after it, and the index of the first trading day strictly after it."""
    dates = calendar.select("date").unionByName(probe_dates.select("date"))
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("date"))
    cal = calendar.select("date", "day_index", F.col("date").alias("_cal_date"))
    joined = days.join(F.broadcast(cal), "date", "left")
    up = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = joined.select(
        "date",
        F.last("_cal_date", ignorenulls=True).over(up).alias("on_or_before"),
        F.last("_cal_date", ignorenulls=True).over(down).alias("on_or_after"),
        F.last("day_index", ignorenulls=True).over(down).alias("_after_index"),
    )
    return looked.withColumn("strict_after_index", F.lead("_after_index").over(Window.orderBy("date"))).drop("_after_index")


def snap_to_trading_day(probes: DataFrame, calendar: DataFrame, n: int = 1) -> DataFrame:
    """For each probe date: the n-th trading day strictly after it, the first on or after it and the
    last on or before it (each null when none exists)."""
    probe_dates = probes.select(F.col(probes.columns[0]).alias("date")).where(F.col("date").isNotNull()).distinct()
    lookup = calendar_lookup(calendar, probe_dates)
    by_index = calendar.select(F.col("day_index").alias("_idx"), F.col("date").alias("next_after"))
    return (
        probe_dates.join(F.broadcast(lookup), "date", "left")
        .join(F.broadcast(by_index), F.col("strict_after_index") + (n - 1) == F.col("_idx"), "left")
        .select(F.col("date").alias("probe_date"), "next_after", "on_or_after", "on_or_before")
    )


def _probed_bars(bars: DataFrame, probes: DataFrame) -> DataFrame:
    """Bars of the keys that are probed at all, before they are shuffled for the per-key window.

    A strategy probes only its picked tickers, a small part of a price history that covers every
    listed ticker.
    """
    return bars.join(probes.select("_key").distinct(), "_key", "left_semi")


def asof_forward(probes: DataFrame, bars: DataFrame, key: str, probe_date: str, bar_date: str,
                 fields: list[str]) -> DataFrame:
    """For each distinct (key, probe_date), the bar of the same key with the smallest date on or after it.

    Of several bars of one key and date the greatest by ``fields``, in their order, counts. The result
    has the probe columns, the matched ``bar_date`` and ``fields``, all null when no bar follows the probe.
    """
    p = probes.select(F.col(key).alias("_key"), F.col(probe_date).alias("_date")).where(
        F.col("_key").isNotNull() & F.col("_date").isNotNull()).distinct()
    b = _probed_bars(bars.select(F.col(key).alias("_key"), F.col(bar_date).alias("_date"),
                                 F.struct(F.col(bar_date).alias(bar_date), *fields).alias("_bar")), p)
    rows = p.select("_key", "_date", F.lit(0).alias("_is_bar"), F.lit(None).cast(b.schema["_bar"].dataType).alias("_bar")) \
        .unionByName(b.select("_key", "_date", F.lit(1).alias("_is_bar"), "_bar"))
    w = (Window.partitionBy("_key").orderBy(F.col("_date").desc(), F.col("_is_bar").desc(), "_bar")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn("_found", F.last("_bar", ignorenulls=True).over(w))
        .where(F.col("_is_bar") == 0)
        .select(F.col("_key").alias(key), F.col("_date").alias(probe_date),
                *[F.col(f"_found.{c}").alias(c) for c in [bar_date, *fields]])
    )


def asof_backward(probes: DataFrame, bars: DataFrame, key: str, probe_date: str, bar_date: str,
                  value: str) -> DataFrame:
    """For each distinct (key, probe_date), the latest non-null ``value`` of the same key on or before it.

    The mirror image of ``asof_forward`` (an unlimited forward fill evaluated at the probe dates).
    """
    p = probes.select(F.col(key).alias("_key"), F.col(probe_date).alias("_date")).where(
        F.col("_key").isNotNull() & F.col("_date").isNotNull()).distinct()
    b = _probed_bars(bars.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(bar_date).alias("_date"),
                                                                 F.col(value).alias("_v")), p)
    rows = p.select("_key", "_date", F.lit(0).alias("_is_bar"), F.lit(None).cast(b.schema["_v"].dataType).alias("_v")) \
        .unionByName(b.select("_key", "_date", F.lit(1).alias("_is_bar"), "_v"))
    w = (Window.partitionBy("_key").orderBy(F.col("_date").asc(), F.col("_is_bar").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn("_filled", F.last("_v", ignorenulls=True).over(w))
        .where(F.col("_is_bar") == 0)
        .select(F.col("_key").alias(key), F.col("_date").alias(probe_date), F.col("_filled").alias(value))
    )
