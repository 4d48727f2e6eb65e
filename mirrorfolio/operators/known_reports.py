"""What each holdings report said on any day, with amendments taking effect once they were filed.

On every day a manager's report for a period is the filing that the cleaning rule chooses among
those filed by then: the latest one filed within the amendment window, or else the earliest. That
choice changes only on days with a timely filing, so the history of a report is one interval for
each of those days. Archives do not matter here: a report is followed across all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper
from mirrorfolio.operators.filings import AMENDMENT_WINDOW_DAYS, MAX_FILING_DELAY_DAYS, UNIT_CHANGE_DATE, common_share_lines


def report_versions(parsed: DataFrame, amendment_window_days: int = AMENDMENT_WINDOW_DAYS) -> DataFrame:
    """The filings that are the choice on some day, each with ``known_from`` and ``known_to`` (exclusive).

    Filings of one day are aggregated first, so the ordered window holds one row for each day on
    which the manager filed for the period. A last version has no ``known_to``. Filings without a
    manager, a period or a valid date are never known.
    """
    days = (
        parsed.where(F.col("cik").isNotNull() & F.col("periodofreport").isNotNull() & F.col("filing_date").isNotNull())
        .groupBy("cik", "periodofreport", "filing_date", "filing_delay_days")
        .agg(F.max("accession_number").alias("latest"), F.min("accession_number").alias("earliest"))
    )
    timely = F.col("filing_delay_days") <= amendment_window_days
    order = Window.partitionBy("cik", "periodofreport").orderBy("filing_date")
    # Late filings follow all timely ones, so the first day of a report is late only if every day is.
    return (
        days.withColumn("nth", F.row_number().over(order))
        .where(timely | (F.col("nth") == 1))
        .select(
            F.when(timely, F.col("latest")).otherwise(F.col("earliest")).alias("accession_number"), "cik", "periodofreport",
            "filing_delay_days", F.col("filing_date").alias("known_from"), F.lead("filing_date").over(order).alias("known_to"),
        )
    )


def holdings_as_known(versions: DataFrame, lines: DataFrame, max_delay_days: int = MAX_FILING_DELAY_DAYS,
                      unit_change_date: dt.date = UNIT_CHANGE_DATE) -> DataFrame:
    """Positions of every version: shares and dollar value per cusip of its clean common-share lines.

    A version without such lines, or filed too early or too late to count, has no rows, but it still
    ends the version before it.
    """
    dollars = F.col("value") * F.when(F.col("known_from") < F.lit(unit_change_date), 1000).otherwise(1)
    counted = versions.where(F.col("filing_delay_days").between(0, max_delay_days)).drop("filing_delay_days")
    return (
        common_share_lines(lines).select("accession_number", clean_upper("cusip").alias("cusip"), "sshprnamt", "value")
        .where(F.col("cusip").isNotNull())
        .join(counted, "accession_number")
        .groupBy(*counted.columns, "cusip")
        .agg(F.sum(F.coalesce("sshprnamt", F.lit(0))).alias("shares"), F.sum(F.coalesce(dollars, F.lit(0))).alias("value"))
    )


def known_on(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """The rows of a history (``known_from``, ``known_to``) that held on each of ``days``, as column ``day``.

    The days are tested inside each row, so no join is needed whatever the number of intervals.
    """
    asked = F.array(*[F.lit(day) for day in sorted(set(days))]).cast("array<date>")
    held = F.filter(asked, lambda day: (day >= F.col("known_from")) & (F.col("known_to").isNull() | (day < F.col("known_to"))))
    return history.select(F.explode(held).alias("day"), *history.columns)
