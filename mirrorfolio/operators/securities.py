"""Security mapping and the manager screens that follow it.

CUSIPs of clean holdings are resolved to one ticker listing each from the landed
identifier-mapping responses; clean holdings of eligible managers are then joined to
common-stock tickers and weighted within the mapped portfolio, and managers holding too
many distinct US stocks per report (index-like portfolios) are screened out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper, safe_divide

# Exchange codes preferred, in response order, when a CUSIP lists on several venues:
# the US composite and the main US venues.
PREFERRED_EXCHANGES = ("US", "UN", "UA", "UW", "UR", "UP")
COMMON_STOCK = "Common Stock"
BREADTH_LIMIT = 400

LISTING_RESPONSE_SCHEMA = (
    "struct<data: array<struct<ticker: string, securityType: string, name: string, exchCode: string>>,"
    " warning: string, error: string>"
)


def distinct_cusips(clean: DataFrame) -> DataFrame:
    """Distinct CUSIPs to map: raw text not starting with 000, then stripped and upper-cased."""
    return (
        clean.where(F.col("cusip").isNotNull() & ~F.col("cusip").startswith("000"))
        .select(clean_upper("cusip").alias("cusip"))
        .where(F.col("cusip").isNotNull())
        .distinct()
    )


def resolve_listing(response: str = "response", preferred=PREFERRED_EXCHANGES):
    """The chosen listing struct of a mapping response (null when nothing was found).

    The first listing on a preferred exchange wins; if there is none, or its ticker is null,
    the first listing of the response is taken.
    """
    data = F.from_json(F.col(response), LISTING_RESPONSE_SCHEMA)["data"]
    codes = F.array(*[F.lit(c) for c in preferred])
    first_preferred = F.get(F.filter(data, lambda x: F.array_contains(codes, x["exchCode"])), 0)
    return F.when(first_preferred.isNull() | first_preferred["ticker"].isNull(), F.get(data, 0)).otherwise(first_preferred)


def security_map(cusips: DataFrame, listings: DataFrame, preferred=PREFERRED_EXCHANGES) -> DataFrame:
    """One row per CUSIP with ticker, security type, name and exchange code of its chosen listing."""
    responses = listings.select("cusip", resolve_listing("response", preferred).alias("listing"))
    return cusips.join(responses, "cusip", "left").select(
        "cusip",
        F.col("listing.ticker").alias("ticker"),
        F.col("listing.securityType").alias("security_type"),
        F.col("listing.name").alias("name"),
        F.col("listing.exchCode").alias("exch_code"),
    )


def security_map_stats(smap: DataFrame) -> DataFrame:
    """One row: CUSIPs in total, mapped, unmapped and distinct tickers (case sensitive)."""
    return smap.agg(
        F.count(F.lit(1)).alias("n_cusips"),
        F.count("ticker").alias("n_mapped"),
        (F.count(F.lit(1)) - F.count("ticker")).alias("n_unmapped"),
        F.countDistinct("ticker").alias("n_tickers"),
    )


def add_group_total(df: DataFrame, keys: list[str], value: str, total_name: str) -> DataFrame:
    """Attach ``sum(value)`` per group as a column.

    Written as an aggregation joined back on the group keys rather than as a window: the sum is
    combined map-side, and adaptive execution can split a hot group in the join, where a window
    would have to hold the whole group in one task.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(total_name))
    return df.join(totals, keys, "left")


def mapped_holdings(clean: DataFrame, eligible: DataFrame | None, smap: DataFrame) -> DataFrame:
    """Clean holdings of eligible managers (of all, if None) joined to common-stock tickers, weighted per filing.

    Holdings join on the raw CUSIP (lower-case or padded ones drop out); null tickers survive.
    ``equity_weight`` is the line's share of the manager-period's mapped common stock on any exchange.
    """
    common = smap.where(F.col("security_type") == COMMON_STOCK)
    kept = clean if eligible is None else clean.join(eligible, "cik", "left_semi")
    joined = kept.join(common, "cusip", "inner")
    keys = ["source_file", "cik", "periodofreport"]
    with_total = add_group_total(joined, keys, "value", "equity_portfolio_total")
    return with_total.select(
        "source_file", "cik", "filingmanager_name", "submissiontype", "isconfidentialomitted",
        "nameofissuer", "cusip", "periodofreport", "filing_date", "tableentrytotal", "value",
        "sshprnamt", "tablevaluetotal", "weight", "ticker", "security_type", "name", "exch_code",
        "equity_portfolio_total",
        safe_divide(F.col("value").cast("double"), "equity_portfolio_total").alias("equity_weight"),
    )


def mapping_audit(clean: DataFrame, eligible: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per archive: rows and managers before and after the manager filter, null tickers after mapping.

    A TOTAL row sums every column over the archives; distinct counts are summed too.
    """
    before = clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_before"), F.countDistinct("cik").alias("managers_before"))
    after = clean.join(eligible, "cik", "left_semi").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_after"), F.countDistinct("cik").alias("managers_after"))
    nulls = mapped.groupBy("source_file").agg(F.count_if(F.col("ticker").isNull()).alias("null_tickers"))
    per_file = (
        before.join(after, "source_file", "left").join(nulls, "source_file", "left")
        .select("source_file", "rows_before", "managers_before",
                F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                F.coalesce("managers_after", F.lit(0)).alias("managers_after"),
                F.coalesce("null_tickers", F.lit(0)).alias("null_tickers"))
    )
    total = per_file.agg(
        F.lit("TOTAL").alias("source_file"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("rows_before", "managers_before", "rows_after", "managers_after", "null_tickers")],
    )
    return per_file.unionByName(total)


def report_breadth(mapped: DataFrame, *also: str) -> DataFrame:
    """Distinct US stocks of each report, with the columns ``also`` that all lines of a report share."""
    return (
        mapped.where(F.col("exch_code") == "US")
        .groupBy("source_file", "cik", "periodofreport", *also)
        .agg(F.countDistinct("cusip").alias("breadth"))
    )


def breadth_screen(mapped: DataFrame, threshold: float = BREADTH_LIMIT) -> DataFrame:
    """Per manager: mean distinct US stocks per report, quarters reported, and whether it passes."""
    return mean_breadth(report_breadth(mapped), threshold)


def mean_breadth(reports: DataFrame, threshold: float = BREADTH_LIMIT, within: tuple[str, ...] = ()) -> DataFrame:
    """The breadth screen over the reports of ``report_breadth``; columns named in ``within`` split them."""
    return (
        reports.groupBy(*within, "cik")
        .agg(F.avg("breadth").alias("mean_breadth"), F.countDistinct("periodofreport").alias("n_quarters"))
        .withColumn("kept", F.col("mean_breadth") < threshold)
    )


def screened_holdings(mapped: DataFrame, breadth: DataFrame) -> DataFrame:
    """Mapped holdings, unchanged, of managers that pass the breadth screen."""
    return mapped.join(breadth.where("kept").select("cik"), "cik", "left_semi").select(*mapped.columns)
