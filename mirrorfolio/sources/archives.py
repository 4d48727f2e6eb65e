"""Reader of the quarterly bulk archives: zip files holding the four tab-separated report tables.

Each quarterly archive (``2019q3_form13f.zip``) carries one member per report table, at any
folder depth inside the zip. The scan keeps ids as text (leading zeros matter), reads only the
columns the landed tables use, and types them the way the landed Parquet tables are typed, so
the rest of the pipeline runs unchanged on archives or on landed tables.

How it runs on a cluster:

* The archive list comes from the ``binaryFile`` source with only the ``path`` column selected,
  so Spark lists the files and never loads their bytes into a row.
* A zip file cannot be split, so each archive is one task. The task opens the archive through
  the Arrow file-system layer (local, HDFS, S3 and other URIs), finds the member and streams it
  in Arrow record batches of bounded size. Neither the archive nor a whole member is held in
  memory at once.
* Casting and the ``source_file`` tag are plain Spark expressions after the Python step.
"""

from __future__ import annotations

import io
import os
import posixpath
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The member file of each report table inside an archive.
MEMBER_FILES = {
    "filing_submissions": "SUBMISSION.tsv",
    "filing_covers": "COVERPAGE.tsv",
    "filing_summaries": "SUMMARYPAGE.tsv",
    "filing_lines": "INFOTABLE.tsv",
}

# Columns read from each member (header names compare without case) and their landed types.
REPORT_COLUMNS = {
    "filing_submissions": [("accession_number", "string"), ("cik", "string"), ("submissiontype", "string"),
                           ("filing_date", "string"), ("periodofreport", "string")],
    "filing_covers": [("accession_number", "string"), ("filingmanager_name", "string"),
                      ("reportcalendarorquarter", "string")],
    "filing_summaries": [("accession_number", "string"), ("isconfidentialomitted", "string"),
                         ("tablevaluetotal", "double"), ("tableentrytotal", "bigint")],
    "filing_lines": [("accession_number", "string"), ("nameofissuer", "string"), ("titleofclass", "string"),
                     ("cusip", "string"), ("value", "bigint"), ("sshprnamt", "bigint"), ("sshprnamttype", "string"),
                     ("putcall", "string"), ("investmentdiscretion", "string"), ("othermanager", "string")],
}

# Bytes of TSV per Arrow batch handed back to Spark; bounds a task's memory whatever the member size.
BATCH_BYTES = 8 << 20


def list_archives(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Paths of every ``*.zip`` under ``root`` (recursively), one row each, without reading them.

    ``root`` is a folder, an archive or a list of these, here and in the scans below.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )


def resolve_uri(uri: str):
    """The Arrow file system and inner path of a URI as Spark writes it (``file:/x`` included)."""
    from pyarrow import fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _open_archive(path: str):
    """A seekable binary file for an archive URI, through the Arrow file-system layer."""
    filesystem, inner = resolve_uri(path)
    return filesystem.open_input_file(inner)


def _member_batches(path: str, member: str, wanted: list[str]):
    """Arrow record batches of one member: the ``wanted`` columns as text, absent ones null."""
    import pyarrow as pa
    from pyarrow import csv as pacsv

    with _open_archive(path) as raw, zipfile.ZipFile(raw) as archive:
        infos = [i for i in archive.infolist() if not i.is_dir() and posixpath.basename(i.filename) == member]
        for info in infos:
            with archive.open(info) as fh:
                header = io.TextIOWrapper(fh, encoding="utf-8", newline="").readline().rstrip("\r\n").split("\t")
            by_lower = {name.strip().lower(): name for name in header}
            present = [by_lower[c] for c in wanted if c in by_lower]
            with archive.open(info) as fh:
                reader = pacsv.open_csv(
                    fh,
                    read_options=pacsv.ReadOptions(block_size=BATCH_BYTES, use_threads=False),  # else it reads far ahead
                    parse_options=pacsv.ParseOptions(delimiter="\t", quote_char='"', double_quote=True,
                                                     newlines_in_values=True),
                    convert_options=pacsv.ConvertOptions(
                        include_columns=present,
                        column_types={name: pa.string() for name in header},
                        strings_can_be_null=True,
                        null_values=[""],
                        quoted_strings_can_be_null=True,
                    ),
                )
                for batch in reader:
                    cols = {c.lower(): batch.column(c) for c in present}
                    arrays = [cols.get(c, pa.nulls(batch.num_rows, pa.string())) for c in wanted]
                    yield pa.RecordBatch.from_arrays(arrays, names=wanted)


def _scan_member(member: str, wanted: list[str]):
    """The ``mapInArrow`` function: archive paths in, member rows tagged with their archive out."""

    def scan(batches):
        import pyarrow as pa

        for paths in batches:
            for path in paths.column("path").to_pylist():
                archive_name = os.path.basename(path)
                for batch in _member_batches(path, member, wanted):
                    tag = pa.array([archive_name] * batch.num_rows, pa.string())
                    yield pa.RecordBatch.from_arrays(batch.columns + [tag], names=wanted + ["source_file"])

    return scan


def scan_report_table(spark: SparkSession, root: str | list[str], table: str, with_source: bool | None = None) -> DataFrame:
    """One report table read from every archive under ``root``, typed like the landed table.

    ``source_file`` (the archive's file name) is kept for submissions, as in the landed layout;
    pass ``with_source=True`` to keep it for the other tables too. Numbers that do not parse
    become null rather than failing the scan.
    """
    columns = REPORT_COLUMNS[table]
    names = [name for name, _ in columns]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names + ["source_file"]])
    archives = list_archives(spark, root)
    # One archive per task: a zip is not splittable, and this keeps large archives apart.
    n_archives = max(1, archives.count())
    spread = archives.coalesce(1).repartition(n_archives)  # dealt out in turn, not by hash
    rows = spread.mapInArrow(_scan_member(MEMBER_FILES[table], names), text_schema)
    keep_source = (table == "filing_submissions") if with_source is None else with_source
    typed = [F.col(n) if t == "string" else F.expr(f"try_cast({n} AS {t})").alias(n) for n, t in columns]
    # Spark knows the size of the list of archives only, and would send a whole table to every task as a small one.
    return rows.select(*typed, *(["source_file"] if keep_source else [])).hint("merge")


def archive_tables(spark: SparkSession, root: str | list[str]) -> dict[str, DataFrame]:
    """All four report tables read from the archives under ``root``."""
    return {table: scan_report_table(spark, root, table) for table in MEMBER_FILES}
