"""The equal-weight consensus strategy on a two-quarter worked example computed by hand.

Two managers report for 2020-03-31 and 2020-06-30; the top two names by summed weight are bought
47 days after each period end (both candidate dates are Sundays, so trades happen on Monday).
Capital 1000, cost rate 0.01. Adjusted prices equal the raw ones, so the adjustment factor is 1.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strategy_chain import HISTORY_SCHEMA, HOLDINGS_SCHEMA, SCENARIO_SCHEMA, run_strategy

D = dt.date
Q1, Q2 = D(2020, 3, 31), D(2020, 6, 30)

HOLDINGS = [
    (2, "0000000001", Q1, "AAA", 0.6), (2, "0000000001", Q1, "BBB", 0.4),
    (2, "0000000002", Q1, "AAA", 0.5), (2, "0000000002", Q1, "BBB", 0.2), (2, "0000000002", Q1, "CCC", 0.3),
    (2, "0000000001", Q2, "BBB", 0.5), (2, "0000000001", Q2, "CCC", 0.5),
    (2, "0000000002", Q2, "AAA", 0.2), (2, "0000000002", Q2, "BBB", 0.3), (2, "0000000002", Q2, "CCC", 0.5),
]

# (date, ticker, open, close): adjusted open / adjusted close of the worked example.
BARS = [
    (D(2020, 5, 18), "AAA", 10, 11), (D(2020, 5, 18), "BBB", 20, 20), (D(2020, 5, 18), "CCC", 50, 50),
    (D(2020, 5, 19), "AAA", 11, 12), (D(2020, 5, 19), "CCC", 50, 50),
    (D(2020, 8, 17), "AAA", 18, 18), (D(2020, 8, 17), "BBB", 10, 11), (D(2020, 8, 17), "CCC", 40, 44),
    (D(2020, 8, 18), "AAA", 18, 18), (D(2020, 8, 18), "BBB", 11, 12), (D(2020, 8, 18), "CCC", 44, 42),
]


def _inputs(spark, start=D(2020, 5, 1), end=D(2020, 8, 18)):
    scenarios = spark.createDataFrame([(1, start, end, 1000.0, 2, 2, 0.01)], SCENARIO_SCHEMA)
    holdings = spark.createDataFrame(HOLDINGS, HOLDINGS_SCHEMA)
    history = spark.createDataFrame(
        [(d, t, float(c), 1000.0, float(o), float(max(o, c)), float(min(o, c)), float(c), d.year) for d, t, o, c in BARS],
        HISTORY_SCHEMA)
    return scenarios, holdings, history


@pytest.fixture(scope="module")
def stages(spark):
    return run_strategy(*_inputs(spark))


def test_picks_and_trade_dates(stages):
    rows = stages["picks"].orderBy("periodofreport", "rank").collect()
    got = [(r.periodofreport, r.ticker, round(r.agg_weight, 9), r.trade_date) for r in rows]
    assert got == [
        (Q1, "AAA", 1.1, D(2020, 5, 18)), (Q1, "BBB", 0.6, D(2020, 5, 18)),
        (Q2, "CCC", 1.0, D(2020, 8, 17)), (Q2, "BBB", 0.8, D(2020, 8, 17)),
    ]


def test_daily_values_and_returns(stages):
    rows = stages["strategy"].orderBy("date").collect()
    assert [r.date for r in rows] == [D(2020, 5, 18), D(2020, 5, 19), D(2020, 8, 17), D(2020, 8, 18)]
    assert [round(r.portfolio_value, 6) for r in rows] == [1039.5, 1089.0, 1232.748, 1260.765]
    assert [round(r.daily_return, 6) for r in rows] == [0.0, 0.047619, 0.132, 0.022727]
    assert [round(r.cum_return, 6) for r in rows] == [0.0, 0.047619, 0.185905, 0.212857]
    assert [round(r.quarter_return, 6) for r in rows] == [0.1, 0.1, 0.125, 0.125]
    assert [round(r.transaction_cost, 6) for r in rows] == [10.0, 0.0, 17.82, 0.0]


def test_ledger(stages):
    rows = stages["ledger"].orderBy("quarter").collect()
    assert [round(r.turnover, 6) for r in rows] == [1000.0, 1782.0]
    assert [round(r.transaction_cost, 6) for r in rows] == [10.0, 17.82]
    assert [round(r.capital_after, 6) for r in rows] == [990.0, 1120.68]
    assert [round(r.cost_drag, 6) for r in rows] == [0.01, 0.015652]
    assert all(r.failure is None for r in rows)


def test_profits_add_up_to_the_final_value(stages):
    rows = {(r.quarter, r.ticker): r for r in stages["profit"].collect()}
    assert {k: (round(r.allocated, 6), round(r.exit_value, 6)) for k, r in rows.items()} == {
        (Q1, "AAA"): (495.0, 891.0), (Q1, "BBB"): (495.0, 247.5),
        (Q2, "BBB"): (560.34, 672.408), (Q2, "CCC"): (560.34, 588.357),
    }
    costs = sum(r.transaction_cost for r in stages["ledger"].collect())
    assert 1000 + sum(r.profit for r in rows.values()) - costs == pytest.approx(1260.765)


def test_second_quarter_trades(stages):
    rows = {r.ticker: r for r in stages["trades"].where("quarter = DATE'2020-06-30'").collect()}
    assert set(rows) == {"AAA", "BBB", "CCC"}
    # drifted weights x / g with x = 0.9 (AAA) and 0.25 (BBB), g = 1.15
    assert rows["AAA"].current_weight == pytest.approx(0.9 / 1.15)
    assert rows["BBB"].current_weight == pytest.approx(0.25 / 1.15)
    assert rows["CCC"].current_weight == pytest.approx(0.0)
    assert sum(r.trade for r in rows.values()) == pytest.approx(1.8 / 1.15)


def test_end_date_cuts_the_run(spark):
    rows = run_strategy(*_inputs(spark, end=D(2020, 8, 17)))["strategy"].orderBy("date").collect()
    assert [r.date for r in rows] == [D(2020, 5, 18), D(2020, 5, 19)]


def test_start_on_second_trade_date_rebalances_the_same_day(spark):
    ledger = run_strategy(*_inputs(spark, start=D(2020, 8, 17)))["ledger"].orderBy("quarter").collect()
    assert [round(r.transaction_cost, 6) for r in ledger] == [10.0, 9.9]
    assert round(ledger[-1].capital_after, 6) == 980.1


def test_forward_fill_keeps_last_close(stages):
    rows = {(r.ticker, r.date): r for r in stages["filled"].collect()}
    # BBB has no bar on 2020-05-19: its close is carried forward and its open stays empty
    assert rows[("BBB", D(2020, 5, 19))].filled_adj_close == 20.0
    assert rows[("BBB", D(2020, 5, 19))].adj_open is None


def test_single_quarter_is_a_failure(spark):
    scenarios, holdings, history = _inputs(spark)
    one = holdings.where("periodofreport = DATE'2020-03-31'")
    failures = run_strategy(scenarios, one, history)["failures"].collect()
    assert failures[0].failure is not None


def test_scorecard_of_a_wiped_out_run_does_not_raise(spark):
    from mirrorfolio.operators import performance

    # a run whose value fell to zero: ratios to a zero peak are empty, not errors
    strategy = spark.createDataFrame(
        [(1, D(2020, 5, 18), Q1, 0.0), (1, D(2020, 5, 19), Q1, 0.0), (1, D(2020, 5, 20), Q1, 0.0)],
        "scenario_id bigint, date date, quarter date, portfolio_value double")
    rebased = spark.createDataFrame([(1, D(2020, 5, 18), None, None)],
                                    "scenario_id bigint, date date, benchmark_price double, benchmark_value double")
    scenarios = spark.createDataFrame([(1, 1000.0, 0.01)], "scenario_id bigint, initial_capital double, cost_rate double")
    card = performance.performance_scorecard(strategy, rebased, scenarios).collect()
    assert [r.series for r in card] == ["portfolio"]
    drawdowns = performance.drawdown_from_values(strategy, rebased).collect()
    assert all(r.drawdown is None for r in drawdowns)
