"""Display text of fact-sheet fields, as built-in Spark expressions.

Decimals round the exact binary value half to even (0.125 gives 0.12), which is what
``format_number`` does; its thousands separators are removed where plain numbers are wanted.
Null gives ``N/A``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import col_of

NOT_AVAILABLE = "N/A"


def _or_na(value: Column, text: Column) -> Column:
    return F.when(value.isNull(), F.lit(NOT_AVAILABLE)).otherwise(text)


def two_decimals(c) -> Column:
    """Plain number with two decimals (no thousands separators)."""
    x = col_of(c)
    return _or_na(x, F.regexp_replace(F.format_number(x, 2), ",", ""))


def whole_with_commas(x: Column) -> Column:
    return F.format_number(x, 0)


def _scaled(x: Column, unit: float, suffix: str) -> Column:
    return F.concat(F.regexp_replace(F.format_number(x / unit, 2), ",", ""), F.lit(suffix))


def market_cap_text(c) -> Column:
    """T, B or M with two decimals by absolute size, else a whole number with comma thousands."""
    x = col_of(c)
    a = F.abs(x)
    text = (
        F.when(a >= 1e12, _scaled(x, 1e12, "T"))
        .when(a >= 1e9, _scaled(x, 1e9, "B"))
        .when(a >= 1e6, _scaled(x, 1e6, "M"))
        .otherwise(whole_with_commas(x))
    )
    return _or_na(x, text)


def volume_text(c) -> Column:
    """B, M or K with two decimals by absolute size, else a whole number with comma thousands."""
    x = col_of(c)
    a = F.abs(x)
    text = (
        F.when(a >= 1e9, _scaled(x, 1e9, "B"))
        .when(a >= 1e6, _scaled(x, 1e6, "M"))
        .when(a >= 1e3, _scaled(x, 1e3, "K"))
        .otherwise(whole_with_commas(x))
    )
    return _or_na(x, text)


def percent_text(c) -> Column:
    """A yield as a percentage: values above 1 are already percent, others are fractions."""
    x = col_of(c)
    pct = F.when(x > 1, x).otherwise(x * 100)
    return _or_na(x, F.concat(F.regexp_replace(F.format_number(pct, 2), ",", ""), F.lit("%")))


def epoch_date_text(c) -> Column:
    """Epoch seconds as YYYY-MM-DD (UTC); unknown (year 1971 or earlier) gives N/A."""
    x = col_of(c)
    in_range = F.abs(x) < 9.2e12  # what a timestamp can hold
    ts = F.timestamp_seconds(F.when(in_range, x))
    text = F.when(in_range & (F.year(ts) > 1971), F.date_format(ts, "yyyy-MM-dd"))
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def plain_text(c) -> Column:
    x = col_of(c)
    return F.coalesce(x.cast("string"), F.lit(NOT_AVAILABLE))
