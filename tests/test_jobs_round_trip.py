"""Whole jobs write their tables and reports; reading them back gives the query results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mirrorfolio.plans import jobs
from mirrorfolio.plans import queries as q
from mirrorfolio.sources import sinks


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _same_rows(a, b):
    cols = [c for c in b.columns]
    return a.select(*cols).exceptAll(b).isEmpty() and b.exceptAll(a.select(*cols)).isEmpty()


def test_clean_holdings_written_per_archive(spark, small, tmp_path):
    written = jobs.clean_filings_job(spark, small, str(tmp_path))
    expected = q.clean_holdings(spark, small)
    assert _same_rows(written, expected)
    archives = {p.name for p in (tmp_path / "clean_holdings").iterdir() if p.name.startswith("source_file=")}
    assert len(archives) == expected.select("source_file").distinct().count()


def test_price_dataset_and_year_refresh_are_idempotent(spark, small, tmp_path):
    prices = jobs.price_dataset_job(spark, small, str(tmp_path))
    assert _same_rows(prices, q.price_history(spark, small))
    parts = str(tmp_path / "price_parts")
    once = jobs.refresh_price_year_job(spark, small, parts, 2025).collect()
    twice = jobs.refresh_price_year_job(spark, small, parts, 2025).collect()
    assert sorted(once) == sorted(twice)
    assert len(once) == prices.count()


def test_benchmark_job_writes_one_sorted_file(spark, small, tmp_path):
    written = jobs.benchmark_job(spark, small, str(tmp_path))
    files = [p for p in (tmp_path / "benchmark_prices").iterdir() if p.name.endswith(".parquet")]
    assert len(files) == 1
    dates = [r.date for r in spark.read.parquet(str(files[0])).select("date").collect()]
    assert dates == sorted(dates)
    assert written.count() == q.benchmark_prices(spark, small).count()


def test_ranking_reports_match_the_queries(spark, small, tmp_path):
    top = jobs.rank_managers_job(spark, small, str(tmp_path))
    assert _same_rows(top, q.rank_managers(spark, small))
    board = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / "manager_leaderboard"))
    assert board.count() == q.manager_leaderboard(spark, small).count()


def test_cohort_extracts_hold_the_reported_rows(spark, small, tmp_path):
    sizes = {r.cohort_size: r for r in jobs.cohort_extracts_job(spark, small, str(tmp_path)).collect()}
    for size, row in sizes.items():
        holdings = spark.read.parquet(str(tmp_path / f"top{size}_holdings"))
        prices = spark.read.parquet(str(tmp_path / f"top{size}_prices"))
        assert holdings.count() == row.holding_rows
        assert prices.count() == row.price_rows
        assert holdings.select(F.countDistinct("cik")).first()[0] == row.managers


def test_coverage_report_reads_back_exactly(spark, small, tmp_path):
    back = jobs.coverage_report_job(spark, small, str(tmp_path))
    current = q.upsert_coverage(spark, small)
    assert back.schema == current.schema
    assert _same_rows(back, current)


def test_coverage_report_of_an_older_run_gets_null_columns(spark, tmp_path):
    from mirrorfolio.operators.coverage import COVERAGE_SCHEMA
    from mirrorfolio.sources.sinks import read_csv_report

    # A made-up report from a run that did not record errors or row counts, with a stray column.
    path = tmp_path / "old_report"
    path.mkdir()
    (path / "part-0.csv").write_text(
        "Year,TICKER,status,attempts,min_date,max_date,updated_at,note\n"
        "2024, abc,ok,2,2024-01-02,2024-12-31,2025-01-03T04:05:06.123456Z,x\n"
        "2025,XYZ,retry,bad,,,2026-01-05T00:00:00.000000Z,\n"
    )
    rows = sorted(read_csv_report(spark, str(path), COVERAGE_SCHEMA).collect(), key=lambda r: r.year)
    assert [f.name for f in COVERAGE_SCHEMA.fields] == list(rows[0].asDict())
    assert rows[0].ticker == " abc" and rows[0].rows is None and rows[0].last_error is None
    assert rows[0].updated_at.microsecond == 123456 and str(rows[0].min_date) == "2024-01-02"
    assert rows[1].attempts is None and rows[1].min_date is None and rows[1].status == "retry"


def test_price_dataset_without_bars_reads_back_empty(spark, tmp_path):
    sinks.write_by_year(spark.createDataFrame([], sinks.PRICE_SCHEMA), str(tmp_path / "parts"))
    merged = sinks.consolidate_prices(spark, str(tmp_path / "parts"), str(tmp_path / "prices"))
    assert merged.count() == 0 and merged.schema == sinks.PRICE_SCHEMA
