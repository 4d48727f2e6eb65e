"""Daily price tables: de-duplicated bars, the consolidated price history, the benchmark series,
adjusted prices for return calculations and the trading calendar.

A (ticker, date) holds at most one bar after de-duplication, so every per-ticker partition of
the price tables is bounded by the number of trading days; that bound is what makes per-ticker
windows safe however skewed the holdings are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper, finite_or_null, normalize_ticker

BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
PRICE_COLUMNS = ["date", "ticker", "adj_close", "volume", "open", "high", "low", "close"]
HISTORY_START = dt.date(2013, 1, 1)
HISTORY_END = dt.date(2025, 12, 31)
BENCHMARK_END = dt.date(2026, 3, 31)


def _order_key(c: str):
    """Sort key where null and NaN rank lowest."""
    x = F.col(c)
    return F.struct((x.isNotNull() & ~F.isnan(x)).alias("known"), F.when(~F.isnan(x), x).alias("v"))


def ticker_universe(smap: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct stripped, upper-cased tickers of common-stock listings in the security map.

    ``limit`` keeps the first tickers in order, for a trial load.
    """
    common = F.upper(F.trim(F.col("security_type"))) == "COMMON STOCK"
    tickers = smap.where(common).select(clean_upper("ticker").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    return tickers if limit is None else tickers.orderBy("ticker").limit(limit)


def plain_tickers(universe: DataFrame) -> DataFrame:
    """The tickers of one to five letters and nothing else, which quote sources know without mapping."""
    return universe.where(F.col("ticker").rlike("^[A-Z]{1,5}$"))


def latest_bar_per_day(bars: DataFrame, tie_breaks: tuple[str, ...] = ("close", "open")) -> DataFrame:
    """One bar per exact (ticker, date): the last downloaded, ties to the greater close, then open.

    Few bars repeat, so they are shuffled as they are and sorted once, not on both sides.
    """
    others = [c for c in bars.columns if c not in ("ticker", "date")]
    ordered = F.struct(
        F.col("fetched_at").alias("_fetched"),
        *[_order_key(c).alias(f"_k_{c}") for c in tie_breaks],
        *[F.col(c) for c in others],
    )
    return (
        bars.repartition("ticker", "date").groupBy("ticker", "date")
        .agg(F.max(ordered).alias("_bar"))
        .select("ticker", "date", *[F.col(f"_bar.{c}").alias(c) for c in others])
    )


def dedupe_price_bars(quote_bars: DataFrame) -> DataFrame:
    """One quote bar per ticker and date, keeping the most recently downloaded version."""
    cols = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"]
    return latest_bar_per_day(quote_bars.select(*cols)).select(*cols)


def _sanitized_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with no value at all (null or NaN), then turn NaN and infinities into null."""
    some_value = F.lit(False)
    for c in BAR_VALUES:
        some_value = some_value | (F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    return bars.where(some_value).withColumns({c: finite_or_null(c) for c in BAR_VALUES})


def price_history(deduped: DataFrame, universe: DataFrame,
                  start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> DataFrame:
    """Consolidated daily bars of the ticker universe with one schema and a ``year`` column.

    Tickers match the universe after join-key normalisation; the bar keeps its own spelling.
    """
    keys = universe.select(normalize_ticker("ticker").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    in_range = deduped.where(F.col("date").between(F.lit(start), F.lit(end)))
    return (
        _sanitized_bars(in_range)
        .join(keys, normalize_ticker("ticker") == F.col("_key"), "left_semi")
        .select(*PRICE_COLUMNS, F.year("date").alias("year"))
    )


def refresh_price_year(prior: DataFrame, fresh: DataFrame, year: int) -> DataFrame:
    """The price table after replacing one year: other years from ``prior``, year ``year`` from ``fresh``.

    A year with no fresh rows becomes empty rather than keeping its old rows, so running the
    refresh twice gives the same table.
    """
    return prior.where(F.col("year") != year).unionByName(fresh.where(F.col("year") == year))


def benchmark_prices(index_bars: DataFrame, start: dt.date = HISTORY_START, end: dt.date = BENCHMARK_END) -> DataFrame:
    """De-duplicated daily bars of the benchmark fund over a fixed range (latest download, then greater close)."""
    in_range = index_bars.where(F.col("date").between(F.lit(start), F.lit(end)))
    return _sanitized_bars(latest_bar_per_day(in_range, ("close",))).select(*PRICE_COLUMNS)


def adjusted_prices(history: DataFrame) -> DataFrame:
    """Valid bars (open, close, adjusted close all > 0) keyed by normalised ticker, with adjusted open."""
    valid = (F.col("open") > 0) & (F.col("close") > 0) & (F.col("adj_close") > 0)
    return (
        history.where(valid)
        .select(normalize_ticker("ticker").alias("ticker"), "date", "open", "close", "adj_close")
        .where(F.col("ticker").isNotNull())
        .withColumn("adj_factor", F.col("adj_close") / F.col("close"))
        .withColumn("adj_open", F.col("open") * F.col("adj_factor"))
    )


def trading_calendar(adjusted: DataFrame) -> DataFrame:
    """Sorted distinct dates with a valid price, numbered from 1 without gaps.

    The distinct dates are bounded by the number of calendar days in the price range (a few
    thousand), so numbering them in one ordered window is cheap at any data size.
    """
    return (
        adjusted.select("date").distinct()
        .withColumn("day_index", F.row_number().over(Window.orderBy("date")).cast("bigint"))
    )


def normalize_tickers(*ticker_columns: DataFrame) -> DataFrame:
    """Every distinct raw ticker spelling of the given one-column tables with its join-key form."""
    raw = None
    for df in ticker_columns:
        one = df.select(F.col(df.columns[0]).alias("raw_ticker"))
        raw = one if raw is None else raw.unionByName(one)
    return raw.where(F.col("raw_ticker").isNotNull()).distinct().select("raw_ticker", normalize_ticker("raw_ticker").alias("ticker"))
