"""Column expressions and single-operator rules on small inputs built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirrorfolio.functions import display
from mirrorfolio.functions.columns import finite_or_null, flag, normalize_ticker, parse_report_date
from mirrorfolio.operators import consensus, eligibility, filings, ranking, securities

D = dt.date


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_normalize_ticker_examples_and_idempotence(spark):
    raw = [" brk.b ", "a__/b", "--", "abcd/b", "X Y", "\tq. ", None]
    df = _one_column(spark, raw).select("v", normalize_ticker("v").alias("n"))
    df = df.select("v", "n", normalize_ticker("n").alias("nn"))
    got = {r.v: (r.n, r.nn) for r in df.collect()}
    assert got[" brk.b "] == ("BRK-B", "BRK-B")
    assert got["a__/b"] == ("A-B", "A-B")
    assert got["--"] == (None, None)
    assert got["abcd/b"] == ("ABCD-B", "ABCD-B")
    assert got["X Y"] == ("XY", "XY")
    assert got["\tq. "] == ("Q", "Q")
    assert got[None] == (None, None)


def test_flags(spark):
    raw = ["1", " true", "T", "y", "Yes ", "0", "no", "", "11", None]
    assert [r.f for r in _one_column(spark, raw).select(flag("v").alias("f")).collect()] == [True] * 5 + [False] * 5


def test_report_dates_parse_one_or_two_digit_days_in_any_case(spark):
    raw = ["31-MAR-2023", "1-mar-2023", "05-Jun-2019", "31-FEB-2023", "N/A", "", "2023-03-31", "31-MAR-23"]
    got = {r.v: r.d for r in _one_column(spark, raw).select("v", parse_report_date("v").alias("d")).collect()}
    assert got["31-MAR-2023"] == D(2023, 3, 31)
    assert got["1-mar-2023"] == D(2023, 3, 1)
    assert got["05-Jun-2019"] == D(2019, 6, 5)
    for bad in ["31-FEB-2023", "N/A", "", "2023-03-31", "31-MAR-23"]:
        assert got[bad] is None, bad


def test_finite_or_null(spark):
    rows = _one_column(spark, [1.5, float("nan"), float("inf"), float("-inf"), None], "double") \
        .select(finite_or_null("v").alias("x")).collect()
    assert [r.x for r in rows] == [1.5, None, None, None, None]


def test_listing_choice_prefers_us_venues_and_falls_back_to_the_first(spark):
    responses = [
        ("A", '{"data":[{"ticker":"A1","securityType":"Common Stock","name":"N","exchCode":"LN"},'
              '{"ticker":"A","securityType":"Common Stock","name":"N","exchCode":"UN"},'
              '{"ticker":"A","securityType":"Common Stock","name":"N","exchCode":"US"}]}'),
        ("B", '{"data":[{"ticker":"B1","securityType":"Common Stock","name":"N","exchCode":"LN"}]}'),
        ("C", '{"data":[{"ticker":null,"securityType":"ETP","name":"N","exchCode":"US"},'
              '{"ticker":"C2","securityType":"ETP","name":"N","exchCode":"GR"}]}'),
        ("D", '{"warning":"No identifier found."}'),
        ("E", '{"data":[]}'),
    ]
    listings = spark.createDataFrame(responses, "cusip string, response string")
    cusips = spark.createDataFrame([(c,) for c in "ABCDEF"], "cusip string")
    got = {r.cusip: (r.ticker, r.exch_code) for r in securities.security_map(cusips, listings).collect()}
    assert got == {"A": ("A", "UN"), "B": ("B1", "LN"), "C": (None, "US"), "D": (None, None),
                   "E": (None, None), "F": (None, None)}


def test_fundamentals_junk_becomes_null(spark):
    payload = '{"country":"X","previousClose":"1.5","bid":"Infinity","ask":"abc","dayLow":null,"beta":2}'
    df = spark.createDataFrame([("T", dt.datetime(2026, 1, 1), payload)], "ticker string, fetched_at timestamp, payload string")
    from mirrorfolio.operators import fundamentals
    r = fundamentals.sanitize_fundamentals(df).collect()[0]
    assert (r.exchange_country, r.previous_close, r.bid, r.ask, r.day_low, r.beta, r.market_cap) == \
        ("X", 1.5, None, None, None, 2.0, None)


def test_display_text(spark):
    df = spark.createDataFrame([(1.5e12, 0.5, 2.5, 0.0, 0.125, 12345.0)],
                               "cap double, y1 double, y2 double, when double, price double, vol double")
    r = df.select(
        display.market_cap_text("cap").alias("cap"), display.percent_text("y1").alias("y1"),
        display.percent_text("y2").alias("y2"), display.epoch_date_text("when").alias("when"),
        display.two_decimals("price").alias("price"), display.volume_text("vol").alias("vol"),
        display.two_decimals(F.lit(None).cast("double")).alias("none"),
    ).collect()[0]
    assert (r.cap, r.y1, r.y2, r.when, r.price, r.vol, r.none) == ("1.50T", "50.00%", "2.50%", "N/A", "0.12", "12.35K", "N/A")


SUBMISSION_SCHEMA = ("accession_number string, cik string, submissiontype string, filing_date string, "
                     "periodofreport string, source_file string")


def _submissions(spark, delays, period=D(2020, 3, 31)):
    rows = []
    for i, days in enumerate(delays):
        filed = (period + dt.timedelta(days=days)).strftime("%d-%b-%Y").upper()
        rows.append((f"000000000{i}-20-000001", "0000000001", "13F-HR", filed,
                     period.strftime("%d-%b-%Y").upper(), "2020q2_form13f.zip"))
    return spark.createDataFrame(rows, SUBMISSION_SCHEMA)


@pytest.mark.parametrize("delays,chosen,timely", [
    ([30, 45, 46], 45, True),     # latest filing within 45 days
    ([50, 60], 50, True),         # none within 45: the earliest
    ([-1, 50], -1, False),        # a negative delay is chosen, then fails the timeliness test
    ([0], 0, True), ([90], 90, True), ([91], 91, False),
])
def test_amendment_choice(spark, delays, chosen, timely):
    got = filings.chosen_filings(filings.parse_submissions(_submissions(spark, delays))).collect()
    assert len(got) == 1
    assert (got[0].delay_days, got[0].timely, got[0].n_candidates) == (chosen, timely, len(delays))


def test_eligibility_bounds_are_inclusive(spark):
    stats = spark.createDataFrame([
        ("exact", D(2019, 4, 2), D(2024, 3, 31), 21, 100_000_000.0, 1825 / 365, 21, 0.80),
        ("late", D(2019, 4, 2), D(2023, 12, 31), 20, 200_000_000.0, 6.0, 20, 1.0),
        ("small", D(2015, 3, 31), D(2024, 3, 31), 37, 99_999_999.0, 9.0, 37, 1.0),
        ("nulls", D(2015, 3, 31), D(2024, 3, 31), 37, None, 9.0, 37, 1.0),
    ], "cik string, first_period date, last_period date, n_reports long, mean_aum double, years double, "
       "dataset_periods long, filing_pct double")
    assert [r.cik for r in eligibility.eligible_managers(stats).collect()] == ["exact"]
    funnel = eligibility.eligibility_funnel(stats).collect()[0]
    assert (funnel.n_managers, funnel.n_recent, funnel.n_aum, funnel.n_eligible) == (4, 3, 2, 1)


def test_breadth_limit_is_strict(spark):
    rows = []
    for cik, counts in (("keep", (399, 400)), ("drop", (400, 400))):
        for p, n in zip((D(2020, 3, 31), D(2020, 6, 30)), counts):
            rows += [(cik, "f.zip", p, f"C{i:08d}", "US") for i in range(n)]
    mapped = spark.createDataFrame(rows, "cik string, source_file string, periodofreport date, cusip string, exch_code string")
    got = {r.cik: (r.mean_breadth, r.kept) for r in securities.breadth_screen(mapped).collect()}
    assert got == {"keep": (399.5, True), "drop": (400.0, False)}


def test_periods_are_ranked_in_several_tasks(spark):
    quarters = [D(y, m, 30) for y in range(2010, 2020) for m in (6, 9)]
    weights = spark.createDataFrame([(1, q, "AAA", 0.5) for q in quarters], "scenario_id bigint, periodofreport date, ticker string, agg_weight double")
    scenarios = F.broadcast(spark.createDataFrame([(1, 3)], "scenario_id bigint, stocks_n int"))
    top = consensus.top_stocks_per_quarter(scenarios, weights)
    assert top.count() == len(quarters) and top.select(F.spark_partition_id()).distinct().count() > 1


def test_top_n_ties_break_by_ticker_with_null_last(spark):
    weights = spark.createDataFrame([(1, D(2020, 3, 31), t, 0.3) for t in ("BBB", "AAA", None)],
                                    "scenario_id bigint, periodofreport date, ticker string, agg_weight double")
    scenarios = spark.createDataFrame([(1, 3)], "scenario_id bigint, stocks_n int")
    got = [r.ticker for r in consensus.top_stocks_per_quarter(scenarios, weights).orderBy("rank").collect()]
    assert got == ["AAA", "BBB", None]


def test_filing_weight_counts_null_tickers_in_the_total(spark):
    universe = spark.createDataFrame([
        ("1", "M", D(2020, 3, 31), D(2020, 5, 1), "c1", "AAA", 60, "US"),
        ("1", "M", D(2020, 3, 31), D(2020, 5, 1), "c2", None, 40, "US"),
    ], "cik string, filingmanager_name string, periodofreport date, filing_date date, cusip string, "
       "ticker_bt string, value long, exch_code string")
    rows = ranking.filing_positions(universe).collect()
    assert [(r.ticker_bt, r.value, r.weight) for r in rows] == [("AAA", 60, 0.6)]


def test_period_return_renormalised_and_as_cash(spark):
    periods = spark.createDataFrame(
        [("1", "M", D(2020, 3, 31), D(2020, 5, 1), D(2020, 5, 4), D(2020, 8, 3), False, "next_rebalance_date", 3)],
        "cik string, filingmanager_name string, source_periodofreport date, source_filing_date date, "
        "holding_period_start date, holding_period_end date, is_terminal_period boolean, "
        "holding_period_end_source string, n_names long")
    positions = spark.createDataFrame([
        ("1", "M", D(2020, 3, 31), D(2020, 5, 1), "UP", 50, 100, 0.5),
        ("1", "M", D(2020, 3, 31), D(2020, 5, 1), "DOWN", 30, 100, 0.3),
        ("1", "M", D(2020, 3, 31), D(2020, 5, 1), "NOPRICE", 20, 100, 0.2),
    ], "cik string, filingmanager_name string, periodofreport date, filing_date date, ticker_bt string, value long, "
       "us_common_stock_value_total long, weight double")
    bars = [("UP", D(2020, 5, 4), 10.0), ("UP", D(2020, 8, 3), 11.0),
            ("DOWN", D(2020, 5, 4), 10.0), ("DOWN", D(2020, 8, 5), 9.0)]
    adjusted = spark.createDataFrame(
        [(t, d, p, p, p, 1.0, p) for t, d, p in bars],
        "ticker string, date date, open double, close double, adj_close double, adj_factor double, adj_open double")
    renorm = ranking.period_returns(periods, positions, adjusted).collect()[0]
    cash = ranking.period_returns(periods, positions, adjusted, cash_mode=True).collect()[0]
    assert (renorm.n_candidate_names, renorm.n_priced_names) == (3, 2)
    assert renorm.priced_weight == pytest.approx(0.8)
    assert renorm.period_return == pytest.approx(0.025)
    assert cash.period_return == pytest.approx(0.02)


RETURNS_SCHEMA = ("cik string, filingmanager_name string, holding_period_start date, holding_period_end date, "
                  "holding_period_end_source string, source_periodofreport date, source_filing_date date, "
                  "is_terminal_period boolean, n_candidate_names long, n_priced_names long, priced_weight double, "
                  "period_return double")


def _returns(spark, values, start=D(2020, 1, 1), days=366):
    rows = []
    step = days // len(values)
    for i, r in enumerate(values):
        s = start + dt.timedelta(days=i * step)
        e = start + dt.timedelta(days=days) if i == len(values) - 1 else s + dt.timedelta(days=step)
        rows.append(("1", "M", s, e, "x", s, s, False, 1, 1, 1.0, r))
    return spark.createDataFrame(rows, RETURNS_SCHEMA)


def test_manager_summary_example(spark):
    r = ranking.manager_performance(_returns(spark, [-0.10, 0.20, -0.25, 0.50])).collect()[0]
    assert r.n_periods == 4
    assert r.cumulative_return == pytest.approx(0.215)
    assert r.CAGR == pytest.approx(0.214515, abs=1e-6)
    assert r.mean_period_return == pytest.approx(0.0875)
    assert r.std_period_return == pytest.approx(0.332603, abs=1e-6)
    assert r.annualized_volatility == pytest.approx(0.664525, abs=1e-6)
    assert r.annualized_sharpe_zero_rf == pytest.approx(0.525613, abs=1e-6)
    assert r.max_drawdown == pytest.approx(-0.25)
    assert r.calmar_ratio == pytest.approx(0.858061, abs=1e-6)
    assert r.positive_period_rate == pytest.approx(0.5)


def test_first_period_loss_is_no_drawdown(spark):
    rows = ranking.drawdown_from_returns(_returns(spark, [-0.5, 0.1])).orderBy("holding_period_start").collect()
    assert [round(r.drawdown, 12) for r in rows] == [0.0, 0.0]
