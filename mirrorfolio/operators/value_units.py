"""Filings that report their values in the wrong unit: found from prices, and restated in dollars.

Since the unit change in 2023 values are due in dollars, before that in thousands, but managers
mix them up. A line's value divided by its shares is a price, so each common-share line with a
known market price votes for the factor that brings it nearer to that price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper, normalize_ticker
from mirrorfolio.operators.filings import UNIT_CHANGE_DATE
from mirrorfolio.operators.temporal import asof_backward

THOUSANDS = 1000
LEAST_VOTES = 3
PRICE_AGE_DAYS = 10


def period_end_prices(parsed: DataFrame, lines: DataFrame, smap: DataFrame, history: DataFrame, max_age_days: int = PRICE_AGE_DAYS) -> DataFrame:
    """Price of each cusip at the end of each period in which it is reported: the latest close of its
    ticker at most ``max_age_days`` old.

    Tickers are compared in join-key form; of several spellings with a bar on one day the greatest close counts.
    """
    mapped = smap.select("cusip", normalize_ticker("ticker").alias("ticker")).where(F.col("ticker").isNotNull())
    closes = (
        history.where(F.col("close") > 0).groupBy(normalize_ticker("ticker").alias("ticker"), "date").agg(F.max("close").alias("close"))
        .select("ticker", "date", F.struct("date", "close").alias("bar"))
    )
    held = (
        lines.select("accession_number", clean_upper("cusip").alias("cusip")).join(parsed.select("accession_number", "periodofreport"), "accession_number")
        .select("cusip", "periodofreport").distinct().join(mapped, "cusip")
    )
    last = asof_backward(held, closes, "ticker", "periodofreport", "date", "bar")
    fresh = last.where(F.datediff("periodofreport", F.col("bar.date")) <= max_age_days)
    return held.join(fresh, ["ticker", "periodofreport"]).select("cusip", "periodofreport", F.col("bar.close").alias("price"))


def value_units(parsed: DataFrame, lines: DataFrame, prices: DataFrame, unit_change_date: dt.date = UNIT_CHANGE_DATE,
                least_votes: int = LEAST_VOTES) -> DataFrame:
    """The unit of each filing with lines: ``factor`` turns its values into dollars.

    ``status`` is confirmed or repaired where the votes agree with the due unit or not, inferred where
    the filing has no valid date and so no due unit, and unchecked, with the due unit, where fewer than
    ``least_votes`` lines vote or the votes are tied. value_usd sums all lines, nulls as 0.
    """
    due = F.when(F.col("filing_date") < F.lit(unit_change_date), THOUSANDS).when(F.col("filing_date").isNotNull(), 1)
    filings = parsed.select("accession_number", "periodofreport", due.cast("int").alias("expected_factor"))
    votes = (F.col("value") > 0) & (F.col("sshprnamt") > 0) & (F.col("sshprnamttype") == "SH") & F.col("putcall").isNull() & F.col("price").isNotNull()
    # As ratios, the price is nearer to the value in thousands below the geometric mean of both.
    in_thousands = F.col("value") / F.col("sshprnamt") * F.sqrt(F.lit(float(THOUSANDS))) < F.col("price")
    counted = (
        lines.select("accession_number", clean_upper("cusip").alias("cusip"), "value", "sshprnamt", "sshprnamttype", "putcall")
        .join(filings, "accession_number").join(prices, ["cusip", "periodofreport"], "left")
        .groupBy("accession_number", "expected_factor")
        .agg(F.count_if(votes).alias("n_votes"), F.count_if(votes & in_thousands).alias("n_thousands"), F.sum(F.coalesce("value", F.lit(0))).alias("total"))
    )
    sure = (F.col("n_votes") >= least_votes) & (F.col("n_thousands") * 2 != F.col("n_votes"))
    voted = F.when(F.col("n_thousands") * 2 > F.col("n_votes"), THOUSANDS).otherwise(1)
    factor = F.when(sure, voted).otherwise(F.col("expected_factor")).cast("int")
    status = (
        F.when(~sure, "unchecked").when(F.col("expected_factor").isNull(), "inferred")
        .when(F.col("expected_factor") == voted, "confirmed").otherwise("repaired")
    )
    return counted.select("accession_number", "expected_factor", factor.alias("factor"), "n_votes", status.alias("status"), (factor * F.col("total")).alias("value_usd"))


def lines_in_dollars(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Holding lines of the judged filings with ``value`` in dollars; null where the unit is unknown."""
    return lines.join(units.select("accession_number", "factor"), "accession_number").withColumn("value", F.col("value") * F.col("factor")).drop("factor")
