"""Worked examples of the trading schedule, position changes, number and date rules, and report files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mirrorfolio.functions.columns import decimal_number, parse_report_date
from mirrorfolio.operators import ownership, performance, portfolio, ranking
from mirrorfolio.plans import jobs
from mirrorfolio.sources import sinks

D = dt.date


def test_quarters_that_trade_out_of_order_are_left_out(spark):
    scenario = jobs.single_scenario(spark, D(2020, 6, 1), D(2021, 12, 31), 1000, 1, 2, 0.0)
    picks = spark.createDataFrame(
        [(0, D(2019, 12, 31), "A", D(2020, 2, 17)), (0, D(2020, 3, 31), "A", D(2020, 5, 18)), (0, D(2020, 3, 31), "B", D(2020, 5, 20)),
         (0, D(2020, 6, 30), "C", D(2021, 8, 2)), (0, D(2020, 9, 30), "A", D(2020, 11, 16)), (0, D(2020, 12, 31), "B", D(2021, 2, 16))],
        "scenario_id bigint, periodofreport date, ticker string, trade_date date")
    history = spark.createDataFrame([("A", D(2020, 6, 2)), ("B", D(2020, 6, 3)), ("Z", D(2020, 6, 1))], "ticker string, date date")
    got = portfolio.rebalance_schedule(portfolio.schedule_candidates(scenario, picks, history)).orderBy("quarter").collect()
    assert [(r.quarter, r.trade_date, r.next_trade_date, r.tickers) for r in got] == [
        (D(2020, 3, 31), D(2020, 6, 2), D(2020, 11, 16), ["A", "B"]),
        (D(2020, 9, 30), D(2020, 11, 16), D(2021, 2, 16), ["A"]),
        (D(2020, 12, 31), D(2021, 2, 16), D(2022, 1, 1), ["B"]),
    ]


def test_position_changes_and_ownership(spark):
    rows = [("a", "m1", D(2020, 3, 31), D(2020, 5, 1), "X", 10, 100), ("a", "m1", D(2020, 3, 31), D(2020, 5, 1), " x ", 5, None), ("a", "m1", D(2020, 3, 31), D(2020, 5, 1), "Y", 7, 70),
            ("b", "m1", D(2020, 9, 30), D(2020, 11, 1), "X", 9, 90), ("b", "m1", D(2020, 9, 30), D(2020, 11, 1), "Z", 1, 10), ("a", "m1", D(2020, 9, 30), D(2020, 10, 1), "Q", 1, 1),
            ("b", "m2", D(2020, 9, 30), D(2020, 11, 1), "X", 4, 40)]
    clean = spark.createDataFrame(rows, "source_file string, cik string, periodofreport date, filing_date date, cusip string, sshprnamt bigint, value bigint")
    smap = spark.createDataFrame([("X", "TX", "Common Stock", "US"), ("Y", "TY", "Common Stock", "US"), ("Z", "TZ", "ADR", "US")], "cusip string, ticker string, security_type string, exch_code string")
    positions = ownership.reported_positions(clean)
    changes = {r.cusip: (r.change, r.previous_shares, r.shares, r.previous_value, r.value, r.ticker) for r in ownership.position_changes(positions, smap).collect()}
    assert changes == {"X": ("decrease", 15, 9, 100, 90, "TX"), "Y": ("exit", 7, 0, 70, 0, "TY"), "Z": ("new", 0, 1, 0, 10, "TZ")}
    owned = {(r.periodofreport.month, r.ticker): tuple(r)[2:] for r in ownership.stock_ownership(positions, smap).collect()}
    assert owned == {(3, "TX"): (1, 15, 100, 0, 0), (3, "TY"): (1, 7, 70, 0, 0), (9, "TX"): (2, 13, 130, 0, 0), (9, "TY"): (0, 0, 0, 0, 1)}


def test_leaderboard_order_with_ties_and_unknown_sharpe(spark):
    rows = [(f"m{i:02}", "n", 4 if i else 3, 0.1 * (i % 3), 0.5, None if i > 10 else float(i // 2), -0.1, 1.0, 0.5) for i in range(13)]
    columns = "cik string, filingmanager_name string, n_periods bigint, CAGR double, cumulative_return double, annualized_sharpe_zero_rf double, max_drawdown double, calmar_ratio double, positive_period_rate double"
    got = [r.cik for r in ranking.manager_leaderboard(spark.createDataFrame(rows, columns)).orderBy("rank").collect()]
    assert got == ["m10", "m08", "m09", "m07", "m06", "m05", "m04", "m02", "m03", "m01", "m11", "m12"]


def test_only_well_formed_dates_and_numbers_count(spark):
    text = spark.createDataFrame([("031-MAR-2023", "12d"), ("1-Mar-2023", " 1.5e3 "), ("31-MAR-2023", "0x1p3"), (None, "-.5")], "d string, n string")
    got = text.select(parse_report_date("d"), decimal_number("n")).collect()
    assert [tuple(r) for r in got] == [(None, None), (D(2023, 3, 1), 1500.0), (D(2023, 3, 31), None), (None, -0.5)]


def test_two_day_run_with_a_gain_has_no_downside(spark):
    scenario = jobs.single_scenario(spark, D(2020, 1, 1), D(2020, 12, 31), 100, 1, 1, 0.0)
    days = spark.createDataFrame([(0, D(2020, 1, 2), D(2019, 9, 30), 100.0), (0, D(2020, 1, 3), D(2019, 9, 30), 110.0)], "scenario_id bigint, date date, quarter date, portfolio_value double")
    bench = days.select("scenario_id", "date", F.lit(None).cast("double").alias("benchmark_value"))
    card = performance.performance_scorecard(days, bench, scenario).where("series = 'portfolio'").first()
    assert card.sortino == 0.0 and card.sharpe is None


def test_report_text_with_line_breaks_and_quotes_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'first\nsecond "quoted", rest'), (2, " kept ")], "year int, last_error string")
    sinks.write_csv(rows, str(tmp_path / "report"))
    assert sorted(sinks.read_csv_report(spark, str(tmp_path / "report"), rows.schema).collect()) == sorted(rows.collect())


def test_a_year_refresh_touches_only_that_year(spark, tmp_path):
    bars = lambda *days: spark.createDataFrame([(d, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, d.year) for d in days], sinks.PRICE_SCHEMA)
    path = str(tmp_path / "prices")
    sinks.write_by_year(bars(D(2020, 1, 2), D(2021, 1, 4), D(2021, 1, 5)), path)
    before = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "prices" / "year=2020").iterdir()}
    assert [r.date for r in sinks.overwrite_year(spark, bars(D(2021, 3, 1)), path, 2021).orderBy("date").collect()] == [D(2020, 1, 2), D(2021, 3, 1)]
    assert sinks.overwrite_year(spark, bars(D(2021, 3, 1)).where("false"), path, 2021).count() == 1
    assert before == {f.name: f.stat().st_mtime_ns for f in (tmp_path / "prices" / "year=2020").iterdir()}
