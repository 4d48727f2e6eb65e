"""What every manager holds now, kept up to date as quarterly archives arrive.

A stream of archive files drives the job. Each micro-batch reads only the archives that are new to
the stream's checkpoint, reduces them to the latest report of each manager and merges those into
the table of current holdings. The merge takes the greater report, so neither the order of the
archives nor the number of batches matters, and a batch that runs again after a failure changes
nothing.

Every batch writes the table as a new version, ``<out_dir>/holdings/version=<batch>``, from the
version before it. A version is one report per manager, so its size follows the number of managers
and not the length of the history.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper
from mirrorfolio.operators.filings import clean_holdings
from mirrorfolio.session import apply_settings, short_stage
from mirrorfolio.sources.archives import archive_tables
from mirrorfolio.sources.landed import REPORT_TABLES

REPORT = ["periodofreport", "filing_date", "source_file"]  # in the order in which reports supersede each other
HOLDINGS_SCHEMA = "cik string, cusip string, periodofreport date, source_file string, filing_date date, shares bigint, value bigint"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def latest_positions(clean: DataFrame) -> DataFrame:
    """Positions of each manager's latest report among clean holding lines.

    Lines without a usable cusip are summed in a row without one: it keeps a report that holds
    nothing else in its place as the latest.
    """
    latest = clean.groupBy("cik").agg(F.max(F.struct(*REPORT)).alias("latest")).select("cik", "latest.*")
    return (
        clean.withColumn("cusip", clean_upper("cusip")).join(latest, ["cik", *REPORT], "left_semi")
        .groupBy("cik", "cusip", *REPORT)
        .agg(F.sum(F.coalesce("sshprnamt", F.lit(0))).alias("shares"), F.sum(F.coalesce("value", F.lit(0))).alias("value"))
        .select("cik", "cusip", "periodofreport", "source_file", "filing_date", "shares", "value")
    )


def merge_positions(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """The later report of each manager from either side; one that is on both sides is taken from ``arrived``."""
    both = held.withColumn("fresh", F.lit(False)).unionByName(arrived.withColumn("fresh", F.lit(True)))
    winner = both.groupBy("cik").agg(F.max(F.struct(*REPORT, "fresh")).alias("latest")).select("cik", "latest.*")
    return both.join(winner, ["cik", *REPORT, "fresh"], "left_semi").select(*held.columns)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written versions in ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(re.search(r"version=(\d+)/_SUCCESS$", str(f.getPath()))[1]) for f in found)


def read_versions(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The table as the last batch left it, or the last batch ahead of number ``before``; empty if there was none."""
    folder = f"{out_dir.rstrip('/')}/holdings"
    done = [v for v in _versions(spark, folder) if before is None or v < before]
    if not done:
        return spark.createDataFrame([], HOLDINGS_SCHEMA)
    return spark.read.schema(HOLDINGS_SCHEMA).parquet(f"{folder}/version={done[-1]}")


def current_holdings(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per manager and cusip of the manager's latest report so far."""
    return read_versions(spark, out_dir).where(F.col("cusip").isNotNull())


def follow_archives(spark: SparkSession, landing: str, out_dir: str, archives_per_batch: int | None = None) -> DataFrame:
    """Bring the current holdings in ``out_dir`` up to date with the archives under ``landing``.

    Processes all archives that no earlier run with this ``out_dir`` has processed, then stops and
    returns the table. An archive must arrive whole (written elsewhere, then moved in). The same
    archive delivered again in another folder replaces its own rows with equal ones. Older versions
    of the table stay until someone removes them.
    """
    apply_settings(spark)
    out = out_dir.rstrip("/")

    def advance(arrivals: DataFrame, batch: int) -> None:
        # One path per archive name; the list is as short as the number of new files. The work runs in the
        # caller's session, which has adaptive execution, unlike that of the stream.
        paths = {posixpath.basename(r.path): r.path for r in arrivals.select("path").sort("path").collect()}
        if paths:
            tables = archive_tables(spark, sorted(paths.values()))
            clean = clean_holdings(*[tables[name] for name in REPORT_TABLES]).select("cik", "cusip", *REPORT, "sshprnamt", "value")
            with short_stage(clean) as lines, short_stage(latest_positions(lines)) as arrived:  # each archive is read once
                merge_positions(read_versions(spark, out, before=batch), arrived).write.mode("overwrite").parquet(f"{out}/holdings/version={batch}")

    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
             .option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true"))
    if archives_per_batch:
        files = files.option("maxFilesPerTrigger", archives_per_batch)
    run = (files.load(landing).select("path").writeStream.foreachBatch(advance)
           .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    run.awaitTermination()
    return current_holdings(spark, out)
