"""Writers of stage tables and reports.

* Stage tables are Parquet. Tables rewritten per archive or per year are partitioned by that
  column, so a rerun replaces only its own partitions.
* Ordered extracts are range-partitioned on their sort keys and sorted within partitions, which
  gives a globally ordered set of files without funnelling the data through one task; a single
  file is only produced for tables with a fixed small size (the benchmark series).
* Reports are CSV with a header; array columns are written as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorfolio.operators.prices import PRICE_COLUMNS

PRICE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it read back.

    The read uses the written schema, so a stage with no rows (no part files) reads back empty.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_per_archive(df: DataFrame, path: str) -> DataFrame:
    """One partition folder per source archive; an archive with no rows writes nothing.

    Rows are range-partitioned on the archive and then a hash of the whole row, so one large
    archive (or one very large manager in it) is spread evenly over many tasks and files instead of
    landing in a single task, while each task still writes to few folders. The hash is
    deterministic, so a retried task produces the same split.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = df.repartitionByRange("source_file", spread).sortWithinPartitions("source_file")
    return write_table(ordered, path, ["source_file"])


def write_by_year(df: DataFrame, path: str, mode: str = "fresh") -> None:
    """Price bars under ``year=YYYY`` partitions, sorted by ticker and date within each file.

    ``fresh`` replaces every year; ``update`` replaces only the years present in ``df``.
    """
    # Range partitioning on (year, ticker) splits each year over many tasks; the files of a year
    # then cover consecutive ticker ranges, each sorted by ticker and date.
    ordered = df.repartitionByRange("year", "ticker").sortWithinPartitions("year", "ticker", "date")
    replaced = "static" if mode == "fresh" else "dynamic"
    ordered.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("year").parquet(path)


def consolidate_prices(spark: SparkSession, parts_path: str, path: str) -> DataFrame:
    """Merge the year partitions into one table with the fixed price schema."""
    parts = spark.read.schema(PRICE_SCHEMA).parquet(parts_path)  # without any bars there are no files to infer it from
    typed = parts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_SCHEMA.fields])
    typed.repartitionByRange("ticker", "date").sortWithinPartitions("ticker", "date").write.mode("overwrite").parquet(path)
    return spark.read.schema(PRICE_SCHEMA).parquet(path)


def overwrite_year(spark: SparkSession, fresh: DataFrame, prices_path: str, year: int) -> DataFrame:
    """Replace the ``year`` partition of a year-partitioned price table and leave the others.

    Only that partition's folder is written, so a year without fresh rows becomes empty instead of
    keeping its old rows, and running the refresh twice is idempotent.
    """
    ordered = fresh.select(*[c for c in PRICE_COLUMNS if c != "year"]).repartitionByRange("ticker", "date").sortWithinPartitions("ticker", "date")
    ordered.write.mode("overwrite").parquet(f"{prices_path.rstrip('/')}/year={int(year)}")
    return spark.read.schema(PRICE_SCHEMA).parquet(prices_path)


def write_sorted_extract(df: DataFrame, path: str, keys: list[str], single_file: bool = False) -> DataFrame:
    """An ordered extract: range-partitioned and sorted on ``keys`` (one file only when asked)."""
    ordered = df.coalesce(1).sortWithinPartitions(*keys) if single_file else df.orderBy(*keys)
    return write_table(ordered, path)


# Timestamps in CSV reports keep microseconds and the offset, so a report reads back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Quotes inside a field are doubled, and white space is kept; the same holds for writing and reading.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A CSV report with a header; arrays and structs become JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
            else F.col(f.name) for f in df.schema.fields]
    writer = (df.select(*cols).write.mode("overwrite").options(**CSV_TEXT)
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV report read back with the given schema, matching header names without case.

    Columns of ``schema`` that the files lack (a report written by an older run) come back as
    typed nulls; extra columns in the files are ignored. Values are read as text and cast on the
    JVM side, so a malformed value becomes null instead of failing the read.
    """
    raw = spark.read.options(**CSV_TEXT).option("multiLine", True).csv(path)
    present = {c.strip().lower(): c for c in raw.columns}
    out = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.col(f"`{source}`").alias(field.name))
        else:
            out.append(F.expr(f"try_cast(`{source}` AS {field.dataType.simpleString()})").alias(field.name))
    return raw.select(*out)
