"""Stage files read back: column conforming, batch unions, price compaction, ranking from files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mirrorfolio.plans import jobs
from mirrorfolio.plans import queries as q
from mirrorfolio.sources.stages import (
    HOLDING_COLUMNS, Wanted, compact_prices, conform_columns, scan_holdings, scan_prices, union_batches,
)


def test_conform_takes_first_spelling_types_and_fills_defaults(spark):
    df = spark.createDataFrame(
        [("0000123", "2023-03-31", "12", "AAA", "x", "US")],
        "CIK string, PeriodOfReport string, VALUE string, Mapped_Ticker string, securityType string, EXCHCODE string",
    )
    wanted = (
        Wanted("cik", "string", required=True),
        Wanted("filingmanager_name", "string", default_from="cik"),
        Wanted("submissiontype", "string", default_value="13F-HR"),
        Wanted("periodofreport", "date", required=True),
        Wanted("value", "bigint", required=True),
        Wanted("ticker", "string", ("mapped_ticker",), required=True),
        Wanted("exch_code", "string", ("exchCode",), required=True),
        Wanted("cusip", "string"),
    )
    row = conform_columns(df, wanted).first()
    assert row.asDict() == {"cik": "0000123", "filingmanager_name": "0000123", "submissiontype": "13F-HR",
                            "periodofreport": dt.date(2023, 3, 31), "value": 12, "ticker": "AAA",
                            "exch_code": "US", "cusip": None}


def test_conform_raises_on_a_missing_required_column_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("1", "not a number")], "cik string, value string")
    with pytest.raises(KeyError):
        conform_columns(df, (Wanted("cik", "string", required=True), Wanted("ticker", "string", required=True)))
    assert conform_columns(df, (Wanted("value", "bigint", required=True),)).first().value is None


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2.5)], "s string, f double")
    rows = union_batches([a, b]).orderBy("s").collect()
    assert [r.asDict() for r in rows] == [{"n": 1, "s": "x", "f": None}, {"n": None, "s": "y", "f": 2.5}]


def test_compact_prices_merges_batches_of_different_physical_types(spark, tmp_path):
    # Two made-up batches: volume stored as integers in one and doubles in the other; no year in the second.
    first = spark.createDataFrame([(dt.date(2024, 1, 2), "BBB", 10.0, 100, 9.0, 11.0, 8.0, 10.0, 2024)],
                                  "date date, ticker string, adj_close double, volume bigint, open double, "
                                  "high double, low double, close double, year int")
    second = spark.createDataFrame([("2025-01-03", "AAA", 5.0, 7.5, 4.0, 6.0, 3.0, 0.0)],
                                   "Date string, TICKER string, adj_close double, volume double, open double, "
                                   "high double, low double, close double")
    first.write.parquet(str(tmp_path / "b1" / "year=2024"))
    second.write.parquet(str(tmp_path / "b2"))
    out = compact_prices(spark, [str(tmp_path / "b1"), str(tmp_path / "b2")], str(tmp_path / "prices"))
    assert dict(out.dtypes)["volume"] == "double" and dict(out.dtypes)["year"] == "int"
    assert [(r.ticker, r.year, r.volume) for r in out.collect()] == [("AAA", 2025, 7.5), ("BBB", 2024, 100.0)]
    adj = {r.ticker: r.adj_open for r in scan_prices(spark, str(tmp_path / "prices")).collect()}
    assert adj == {"AAA": None, "BBB": 9.0}


def test_ranking_from_written_stage_files_equals_ranking_from_tables(spark, data_root, tmp_path):
    small = os.path.join(data_root, "odd")
    out = str(tmp_path)
    jobs.screening_stage_job(spark, small, out)
    jobs.price_dataset_job(spark, small, out)
    top = jobs.rank_managers_from_stages_job(spark, small, f"{out}/screened_holdings", f"{out}/prices",
                                             f"{out}/reports")
    expected = q.manager_leaderboard(spark, small).where(F.col("rank") <= 20)
    assert top.count() == expected.count() > 0
    assert top.exceptAll(expected.select(*top.columns)).isEmpty()
    extract = scan_holdings(spark, f"{out}/screened_holdings")
    assert extract.columns == [w.name for w in HOLDING_COLUMNS]
    assert extract.count() == q.screened_holdings(spark, small).count() > 0


def test_an_empty_stage_reads_back_empty(spark, data_root, tmp_path):
    written = jobs.screening_stage_job(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    assert written.count() == 0 and "source_file" in written.columns
