"""Wide quote downloads loaded as long bars, with a log entry for every request."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import functions as F

from mirrorfolio.operators import prices
from mirrorfolio.plans import jobs
from mirrorfolio.sources import quote_downloads

DAYS = [dt.date(2024, 5, 2), dt.date(2024, 5, 3)]


def test_downloads_become_bars_and_log_entries(spark, tmp_path):
    """Made-up quotes: a batch without some fields, a single ticker with plain names, and one without quotes."""
    parquet.write_table(pa.table({"date": DAYS, "AA open": [1.0, None], "AA close": [2.0, math.nan], "BB close": [math.inf, 4.0]}), str(tmp_path / "a"))
    parquet.write_table(pa.table({"date": DAYS[:1], "close": [5.0], "volume": [7.0]}), str(tmp_path / "b"))
    parquet.write_table(pa.table({"date": pa.array([], pa.date32())}), str(tmp_path / "c"))
    requests = spark.createDataFrame(
        [(str(tmp_path / "a"), 2024, ["AA", "BB"]), (str(tmp_path / "b"), 2024, ["CC"]), (str(tmp_path / "c"), 2025, ["AA", "CC"])],
        "path string, year int, tickers array<string>")
    bars = jobs.load_quotes_job(spark, requests, str(tmp_path / "out"))
    assert sorted((r.ticker, r.date, r.open, r.close, r.volume, r.year) for r in bars.collect()) == [
        ("AA", DAYS[0], 1.0, 2.0, None, 2024), ("BB", DAYS[1], None, 4.0, None, 2024), ("CC", DAYS[0], None, 5.0, 7.0, 2024)]
    log = spark.read.parquet(str(tmp_path / "out" / "download_log"))
    assert {(r.year, r.ticker): (r.status, r.rows) for r in log.collect()} == {
        (2024, "AA"): ("ok", 1), (2024, "BB"): ("ok", 1), (2024, "CC"): ("ok", 1), (2025, "AA"): ("retry", 0), (2025, "CC"): ("retry", 0)}
    late = jobs.load_quotes_job(spark, requests, str(tmp_path / "late"), current_year=2026)
    log = spark.read.parquet(str(tmp_path / "late" / "download_log"))
    assert late.count() == 3 and log.where((F.col("year") == 2025) & (F.col("status") == "nodata")).count() == 2


def test_plain_tickers_have_letters_only(spark):
    universe = spark.createDataFrame([(t,) for t in ("A", "ABCDE", "ABCDEF", "BRK-B", "A1", "")], "ticker string")
    assert sorted(r.ticker for r in prices.plain_tickers(universe).collect()) == ["A", "ABCDE"]


def test_a_download_is_turned_into_bars_as_a_whole(tmp_path):
    """Made-up quotes of three tickers come as one batch, not as one small batch per ticker."""
    parquet.write_table(pa.table({"date": DAYS, "AA open": [1.0, 2.0], "BB open": [3.0, 4.0], "CC close": [5.0, 6.0]}), str(tmp_path / "a"))
    requests = pa.RecordBatch.from_pylist([{"path": str(tmp_path / "a"), "tickers": ["AA", "BB", "CC"]}])
    batch, = quote_downloads._melt(iter([requests]))
    assert [(r["ticker"], r["date"], r["open"], r["close"]) for r in batch.to_pylist()] == [
        ("AA", DAYS[0], 1.0, None), ("AA", DAYS[1], 2.0, None), ("BB", DAYS[0], 3.0, None), ("BB", DAYS[1], 4.0, None),
        ("CC", DAYS[0], None, 5.0), ("CC", DAYS[1], None, 6.0)]
