"""Filing cleaning: typed submissions, amendment resolution and clean holding lines.

A manager may file a report for a quarter several times (amendments, late refilings), and one
quarterly archive can hold several of them. Within each archive the job keeps one filing per
manager and period: the latest one filed within 45 days of the period end, or else the earliest.
Amendments replace the whole filing; a manager-period kept in two archives stays twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import parse_report_date, safe_divide

HOLDINGS_REPORT_TYPES = ("13F-HR", "13F-HR/A")
AMENDMENT_WINDOW_DAYS = 45
MAX_FILING_DELAY_DAYS = 90
# Filings dated before this day report values in thousands of dollars, later ones in dollars.
UNIT_CHANGE_DATE = dt.date(2023, 1, 3)

CLEAN_HOLDINGS_COLUMNS = [
    "source_file", "cik", "filingmanager_name", "submissiontype", "isconfidentialomitted",
    "nameofissuer", "cusip", "periodofreport", "filing_date", "tableentrytotal", "value",
    "sshprnamt", "tablevaluetotal", "weight",
]


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Holdings-report submissions (type exactly 13F-HR or 13F-HR/A) with parsed dates and delay."""
    filing_date = parse_report_date("filing_date")
    period = parse_report_date("periodofreport")
    return (
        submissions.where(F.col("submissiontype").isin(*HOLDINGS_REPORT_TYPES))
        .select(
            "accession_number",
            "cik",
            "submissiontype",
            filing_date.alias("filing_date"),
            period.alias("periodofreport"),
            F.datediff(filing_date, period).alias("filing_delay_days"),
            "source_file",
        )
    )


def chosen_filings(parsed: DataFrame,
                   amendment_window_days: int = AMENDMENT_WINDOW_DAYS,
                   max_delay_days: int = MAX_FILING_DELAY_DAYS) -> DataFrame:
    """One filing per (source_file, cik, periodofreport): the latest timely one, else the earliest.

    Filings are ordered by filing date (nulls last) then accession number. The choice is an
    aggregation rather than a window, so a manager-period with very many filings is combined
    map-side instead of landing whole in one task.
    """
    delay = F.col("filing_delay_days")
    filing = F.struct(
        F.col("filing_date").isNull().alias("no_date"),
        "filing_date",
        "accession_number",
        "submissiontype",
        delay.alias("delay_days"),
    )
    groups = (
        parsed.where(F.col("cik").isNotNull() & F.col("periodofreport").isNotNull())
        .groupBy("source_file", "cik", "periodofreport")
        .agg(
            F.max(F.when(delay <= amendment_window_days, filing)).alias("latest_timely"),
            F.min(filing).alias("earliest"),
            F.count(F.lit(1)).alias("n_candidates"),
        )
    )
    chosen = F.coalesce("latest_timely", "earliest")
    return groups.select(
        "source_file",
        "cik",
        "periodofreport",
        chosen["accession_number"].alias("accession_number"),
        chosen["submissiontype"].alias("submissiontype"),
        chosen["filing_date"].alias("filing_date"),
        chosen["delay_days"].alias("delay_days"),
        "n_candidates",
        F.coalesce(chosen["delay_days"].between(0, max_delay_days), F.lit(False)).alias("timely"),
    )


def common_share_lines(lines: DataFrame) -> DataFrame:
    """Lines of sole-discretion common shares with a usable CUSIP (exact text comparisons).

    Plain column predicates, so the Parquet scan receives them as pushed filters.
    """
    return lines.where(
        (F.col("sshprnamttype") == "SH")
        & F.col("putcall").isNull()
        & (F.col("titleofclass") == "COM")
        & (F.col("investmentdiscretion") == "SOLE")
        & F.col("cusip").isNotNull()
        & (F.col("cusip") != "000000000")
    )


def clean_holdings(submissions: DataFrame, covers: DataFrame, summaries: DataFrame, lines: DataFrame,
                   unit_change_date: dt.date = UNIT_CHANGE_DATE) -> DataFrame:
    """Clean holding lines of the chosen, timely filing of each archive, manager and period.

    Values of filings dated before the unit change are rescaled from thousands to dollars, and
    ``weight`` is the line's share of the reported portfolio total. Repeated lines stay repeated.
    """
    chosen = chosen_filings(parse_submissions(submissions)).where("timely")
    headers = (
        chosen.select("accession_number", "source_file", "cik", "periodofreport", "filing_date", "submissiontype")
        .join(covers.select("accession_number", "filingmanager_name"), "accession_number", "left")
        .join(summaries.select("accession_number", "isconfidentialomitted", "tablevaluetotal", "tableentrytotal"),
              "accession_number", "left")
    )
    kept = common_share_lines(lines).select("accession_number", "nameofissuer", "cusip", "value", "sshprnamt")
    joined = kept.join(headers, "accession_number", "inner")
    in_thousands = F.col("filing_date") < F.lit(unit_change_date)
    value = F.when(in_thousands, F.col("value") * 1000).otherwise(F.col("value"))
    total = F.when(in_thousands, F.col("tablevaluetotal") * 1000.0).otherwise(F.col("tablevaluetotal"))
    return (
        joined.withColumns({"value": value, "tablevaluetotal": total})
        .withColumn("weight", safe_divide(F.col("value").cast("double"), "tablevaluetotal"))
        .select(*CLEAN_HOLDINGS_COLUMNS)
    )


def judged_lines(submissions: DataFrame, lines: DataFrame) -> DataFrame:
    """Every raw holding line with its archive and the first cleaning rule it fails (``kept`` if none).

    A line without a submission has no archive.
    """
    parsed = parse_submissions(submissions)
    chosen = chosen_filings(parsed).select("accession_number", "timely")
    filings = (
        submissions.select("accession_number", "source_file", "submissiontype", "cik")
        .join(parsed.select("accession_number", "periodofreport"), "accession_number", "left")
        .join(chosen, "accession_number", "left")
        .withColumn("known", F.lit(True))
    )
    fails = lambda test: ~F.coalesce(test, F.lit(False))
    reason = (
        F.when(F.col("known").isNull(), "no_submission")
        .when(fails(F.col("submissiontype").isin(*HOLDINGS_REPORT_TYPES)), "wrong_type")
        .when(F.col("cik").isNull() | F.col("periodofreport").isNull(), "no_key")
        .when(F.col("timely").isNull(), "superseded")
        .when(~F.col("timely"), "untimely")
        .when(fails(F.col("sshprnamttype") == "SH"), "not_shares")
        .when(F.col("putcall").isNotNull(), "option")
        .when(fails(F.col("titleofclass") == "COM"), "not_common")
        .when(fails(F.col("investmentdiscretion") == "SOLE"), "not_sole")
        .when(fails(F.col("cusip") != "000000000"), "no_cusip")
        .otherwise("kept")
    )
    return lines.join(filings, "accession_number", "left").select(*lines.columns, "source_file", reason.alias("reason"))


def cleaning_audit(judged: DataFrame) -> DataFrame:
    """Lines and filings per archive and reason; the lines of all rows add up to the raw lines."""
    return judged.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("accession_number").alias("n_filings"))


def latest_filing_per_quarter(clean: DataFrame) -> DataFrame:
    """One record per archive, manager and period: each field's last non-null value by filing date."""
    def last_known(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("filing_date"))).alias(c)

    return clean.groupBy("source_file", "cik", "periodofreport").agg(
        last_known("filingmanager_name"), last_known("filing_date"), last_known("tablevaluetotal")
    )
