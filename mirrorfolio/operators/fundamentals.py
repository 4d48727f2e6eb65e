"""Fundamentals and the per-ticker snapshot: latest bar plus sanitized fundamentals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import decimal_number, finite_or_null, normalize_ticker

# Landed fundamentals keys and the snapshot column each one becomes, in output order.
FUNDAMENTAL_FIELDS = [
    ("previousClose", "previous_close"),
    ("bid", "bid"),
    ("ask", "ask"),
    ("dayLow", "day_low"),
    ("dayHigh", "day_high"),
    ("fiftyTwoWeekLow", "fifty_two_week_low"),
    ("fiftyTwoWeekHigh", "fifty_two_week_high"),
    ("averageVolume", "avg_volume"),
    ("marketCap", "market_cap"),
    ("beta", "beta"),
    ("trailingPE", "pe_ratio"),
    ("trailingEps", "eps"),
    ("earningsTimestamp", "earnings_date"),
    ("dividendYield", "forward_dividend_yield"),
    ("exDividendDate", "ex_dividend_date"),
    ("targetMeanPrice", "one_year_target_est"),
]
FUNDAMENTAL_COLUMNS = [name for _, name in FUNDAMENTAL_FIELDS]
SNAPSHOT_AS_OF = dt.date(2026, 3, 31)


def sanitize_fundamentals(fundamentals: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One typed row per landed record: country text and sixteen finite numbers (junk as null).

    The payload is read as a map of raw JSON texts, so numbers and numeric text parse alike and
    absent keys, nulls, NaN, infinities and any other text become null.
    """
    bag = F.from_json(F.col("payload"), "map<string,string>")
    numbers = [finite_or_null(decimal_number(F.try_element_at(bag, F.lit(key)))).alias(name)
               for key, name in FUNDAMENTAL_FIELDS]
    stamp = ["fetched_at"] if keep_fetched_at else []
    return fundamentals.select(
        "ticker",
        F.try_element_at(bag, F.lit("country")).alias("exchange_country"),
        *numbers,
        *stamp,
    )


def security_snapshot(history: DataFrame, fundamentals: DataFrame, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Latest bar of every loaded ticker with its fundamentals (matched by normalised ticker)."""
    bar = F.struct("open", "high", "low", "close", "volume")
    latest = history.groupBy("ticker").agg(F.max_by(bar, "date").alias("_bar"))
    sanitized = sanitize_fundamentals(fundamentals, keep_fetched_at=True)
    fund_cols = ["exchange_country", *FUNDAMENTAL_COLUMNS]
    per_key = (
        sanitized.groupBy(normalize_ticker("ticker").alias("_key"))
        .agg(F.max_by(F.struct(*fund_cols), "fetched_at").alias("_f"))
    )
    return (
        latest.join(per_key, normalize_ticker(latest["ticker"]) == per_key["_key"], "left")
        .select(
            "ticker",
            F.col("_f.exchange_country").alias("exchange_country"),
            F.lit(as_of.year).alias("year"),
            F.col("_bar.close").alias("adj_close"),
            F.col("_bar.volume").alias("volume"),
            F.col("_bar.open").alias("open"),
            F.col("_bar.high").alias("high"),
            F.col("_bar.low").alias("low"),
            F.col("_bar.close").alias("close"),
            *[F.col(f"_f.{c}").alias(c) for c in FUNDAMENTAL_COLUMNS],
        )
    )
