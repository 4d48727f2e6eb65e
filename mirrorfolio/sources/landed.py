"""Readers of the landed input tables.

A table folder holds one Parquet dataset per table (``<folder>/<name>.parquet``): the four report
tables of the bulk archives, the identifier-mapping responses, quote bars, benchmark bars,
fundamentals, the quote download log and the strategy settings. Ids stay text (leading zeros
matter), so every column is read with its stored type and nothing is inferred.

Scans are lazy: the operators select what they need, so Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_TABLES = ("filing_submissions", "filing_covers", "filing_summaries", "filing_lines")
INPUT_TABLES = REPORT_TABLES + (
    "security_listings",
    "quote_bars",
    "index_bars",
    "ticker_fundamentals",
    "quote_coverage",
    "backtest_scenarios",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; a folder of part files or a single file both work.

    Download stamps written without a time zone are read as UTC instants (session time zone UTC).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz}) if ntz else df


class Tables:
    """Attribute access to the landed tables of one folder: ``Tables(spark, path).quote_bars``.

    ``overrides`` supplies some tables from elsewhere, for example the four report tables read
    straight from the bulk archives (``mirrorfolio.sources.archives.archive_tables``).
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)
