"""Readers of stage files written by earlier jobs, conformed to the schema the next job needs.

Later jobs often start from files an earlier job (or another tool) wrote: per-archive holdings,
year-partitioned price batches, cohort extracts. Their columns can differ in case, spelling
and physical type from batch to batch. ``conform_columns`` resolves each wanted column to the
first spelling present (case ignored), casts it, and raises only for required columns; the scans
below apply it to folders read recursively (no partition inference, so folder names such as
``source_file=...`` never turn into columns).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfolio.sources.sinks import PRICE_SCHEMA


@dataclass(frozen=True)
class Wanted:
    """A column to conform: its name and type, other accepted spellings, and what to do if absent."""

    name: str
    type: str
    aliases: tuple[str, ...] = ()
    required: bool = False
    default_from: str | None = None  # an earlier wanted column whose value fills this one when absent
    default_value: str | None = None  # a literal that fills this column when absent


# The ten typed columns of a holdings extract (the strategy's input).
HOLDING_COLUMNS = (
    Wanted("cik", "string", required=True),
    Wanted("filingmanager_name", "string", default_from="cik"),
    Wanted("periodofreport", "date", required=True),
    Wanted("filing_date", "date", required=True),
    Wanted("tablevaluetotal", "double"),
    Wanted("value", "bigint", required=True),
    Wanted("cusip", "string"),
    Wanted("ticker", "string", ("mapped_ticker",), required=True),
    Wanted("equity_portfolio_total", "bigint"),
    Wanted("equity_weight", "double"),
)

# Screened holdings as the manager ranking reads them. A file without a submission type is taken
# to hold reports only, so the report-type filter keeps all of its rows.
SCREENED_COLUMNS = (
    Wanted("source_file", "string"),
    Wanted("cik", "string", required=True),
    Wanted("filingmanager_name", "string", default_from="cik"),
    Wanted("submissiontype", "string", default_value="13F-HR"),
    Wanted("nameofissuer", "string"),
    Wanted("cusip", "string"),
    Wanted("periodofreport", "date", required=True),
    Wanted("filing_date", "date", required=True),
    Wanted("value", "bigint", required=True),
    Wanted("tablevaluetotal", "double"),
    Wanted("ticker", "string", ("mapped_ticker",), required=True),
    Wanted("security_type", "string", ("securityType",), required=True),
    Wanted("name", "string"),
    Wanted("exch_code", "string", ("exchCode", "EXCH code"), required=True),
    Wanted("equity_portfolio_total", "bigint"),
    Wanted("equity_weight", "double"),
)

PRICE_COLUMNS = tuple(
    Wanted(f.name, f.dataType.simpleString(), required=f.name in ("date", "ticker")) for f in PRICE_SCHEMA.fields
)


def conform_columns(df: DataFrame, wanted: tuple[Wanted, ...]) -> DataFrame:
    """One ``select`` that names, orders and types the wanted columns.

    Each column takes the first of its spellings found in ``df`` (case ignored). A missing
    required column raises ``KeyError``; a missing optional one is filled from its default or
    is a typed null. Values that do not convert become null.
    """
    by_upper = {c.upper(): c for c in df.columns}
    exprs = {}
    for w in wanted:
        found = next((by_upper[a.upper()] for a in (w.name, *w.aliases) if a.upper() in by_upper), None)
        if found is not None:
            exprs[w.name] = F.expr(f"try_cast(`{found}` AS {w.type})")
        elif w.required:
            raise KeyError(f"none of the columns {[w.name, *w.aliases]} found among {df.columns}")
        elif w.default_from is not None:
            exprs[w.name] = exprs[w.default_from].cast(w.type)
        else:
            exprs[w.name] = F.lit(w.default_value).cast(w.type)
    return df.select(*[e.alias(n) for n, e in exprs.items()])


def scan_stage(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file, folder or glob, read recursively and without partition inference."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of per-file or per-batch tables, aligned by column name (absent columns null)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_holdings(spark: SparkSession, path: str) -> DataFrame:
    """A holdings extract with its ten typed columns."""
    return conform_columns(scan_stage(spark, path), HOLDING_COLUMNS)


def scan_screened_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Screened holdings written by the mapping stage, typed for the manager ranking."""
    return conform_columns(scan_stage(spark, path), SCREENED_COLUMNS)


def scan_price_history(spark: SparkSession, path: str) -> DataFrame:
    """A price dataset with the fixed price schema; the year comes from the date when absent."""
    df = conform_columns(scan_stage(spark, path), PRICE_COLUMNS)
    return df.withColumn("year", F.coalesce("year", F.year("date")))


def scan_prices(spark: SparkSession, path: str) -> DataFrame:
    """Typed bars with the adjusted open ``open * adj_close / close`` (null when close is 0 or null).

    No validity filter: bars with bad prices stay, for the caller to filter.
    """
    bars = scan_price_history(spark, path)
    return bars.select("date", "ticker", "adj_close", "open",
                       (F.col("open") * F.try_divide("adj_close", "close")).alias("adj_open"))


def compact_prices(spark: SparkSession, batch_paths: list[str], path: str) -> DataFrame:
    """Merge price batches of differing physical schemas into one table with the fixed schema.

    Each batch is scanned on its own and cast to the price schema before the union, so a column
    stored as integers in one batch and doubles in another does not break the read. The result
    is range-partitioned and sorted on (ticker, date), written, and read back.
    """
    typed = union_batches([scan_price_history(spark, p) for p in batch_paths])
    ordered = typed.repartitionByRange("ticker", "date").sortWithinPartitions("ticker", "date")
    ordered.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.parquet(path)
