"""A ranking universe from the full disclosed portfolios, for report tables that are not screened.

No manager list, breadth screen, title or discretion test applies here. What the tables do not
record cannot be tested either: a share-type test that no row passes would empty the universe, so
such a test holds only if the data supports it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper, normalize_ticker
from mirrorfolio.operators.filings import UNIT_CHANGE_DATE
from mirrorfolio.operators.ranking import FIRST_RANKING_YEAR
from mirrorfolio.operators.securities import COMMON_STOCK, resolve_listing


def where_supported(rows: DataFrame, test: Column) -> DataFrame:
    """The rows that pass ``test``, or all rows if none does.

    Whether any row passes is a one-row aggregate inside the plan, so nothing is decided before the job
    runs. ``rows`` is read twice and should be a stored stage.
    """
    passes = F.coalesce(test, F.lit(False))
    supported = rows.agg(F.coalesce(F.bool_or(passes), F.lit(False))).scalar()
    return rows.where(passes | ~supported)


def disclosed_stock_lines(chosen: DataFrame, covers: DataFrame, lines: DataFrame, listings: DataFrame,
                          unit_change_date: dt.date = UNIT_CHANGE_DATE) -> DataFrame:
    """All lines of the chosen timely filings that are common stock by their listing, values in dollars."""
    filings = (
        chosen.where("timely").select("accession_number", "cik", "periodofreport", "filing_date")
        .join(covers.select("accession_number", "filingmanager_name"), "accession_number", "left")
    )
    listed = listings.select(F.col("cusip").alias("listed_cusip"), resolve_listing().alias("listing"))
    stocks = listed.where(clean_upper("listing.securityType") == COMMON_STOCK.upper()).select(
        "listed_cusip", normalize_ticker("listing.ticker").alias("ticker_bt"), clean_upper("listing.exchCode").alias("exchange"))
    dollars = F.col("value") * F.when(F.col("filing_date") < F.lit(unit_change_date), 1000).otherwise(1)
    return (
        lines.select("accession_number", "cusip", "value", "sshprnamttype", "putcall")
        .join(filings, "accession_number").join(stocks, clean_upper("cusip") == F.col("listed_cusip"))
        .select("cik", F.coalesce("filingmanager_name", "cik").alias("filingmanager_name"), "periodofreport", "filing_date", "cusip", "ticker_bt",
                dollars.alias("value"), "exchange", "sshprnamttype", "putcall")
    )


def conditional_universe(stock_lines: DataFrame) -> DataFrame:
    """US stock positions without options, of shares only if the tables tell shares from other amounts.

    Repeated lines and lines without a ticker stay. Texts are compared without case and surrounding space.
    """
    return (
        where_supported(stock_lines, clean_upper("sshprnamttype") == "SH")
        .where(clean_upper("putcall").isNull() & (F.col("value") > 0) & (F.year("periodofreport") >= FIRST_RANKING_YEAR) & (F.col("exchange") == "US"))
        .select("cik", "filingmanager_name", "periodofreport", "filing_date", "cusip", "ticker_bt", "value")
    )
