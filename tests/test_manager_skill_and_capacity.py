"""Trust in the ranking, the cost of late copies, capacity and market exposure against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from made_up_market import World
from mirrorfolio.operators import capacity, manager_skill, performance
from mirrorfolio.plans.pipeline import Pipeline
from test_against_plain_python import same

DAY = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def p(spark, tmp_path_factory) -> Pipeline:
    folder = str(tmp_path_factory.mktemp("market"))
    World().write(folder)
    return Pipeline(spark, folder)


def test_screening_does_not_copy_the_mapped_holdings(p):
    assert set(p.mapped_holdings.inputFiles()) <= set(p.screened_holdings.inputFiles())


def test_capacity_reads_the_bars_of_picked_stocks_only(p):
    picked = {r.ticker for r in p.quarterly_picks.collect()}
    of_picked = [r for r in p.price_history.collect() if r.ticker in picked]
    assert sorted((r.ticker, r.date) for r in p.picked_history.collect()) == sorted((r.ticker, r.date) for r in of_picked)


def test_rank_persistence(p):
    per_year = defaultdict(list)
    for r in p.period_returns.where("period_return IS NOT NULL").collect():
        per_year[r.holding_period_start.year, r.cik].append(1 + r.period_return)
    total = {k: math.prod(v) - 1 for k, v in per_year.items() if len(v) >= 2}
    fifth = {}
    for year in {y for y, _ in total}:
        order = sorted((c for y, c in total if y == year), key=lambda c: (-round(total[year, c], 12), c))
        fifth |= {(year, c): math.ceil(5 * k / len(order)) for k, c in enumerate(order, 1)}
    moves = defaultdict(list)
    for (year, cik), now in fifth.items():
        if any(y == year + 1 for y, _ in total):
            moves[year, now, fifth.get((year + 1, cik), 0)].append((total[year, cik], total.get((year + 1, cik))))
    mean = lambda xs: None if None in xs else statistics.fmean(xs)
    same(manager_skill.rank_persistence(p.period_returns), "year fifth next_fifth n_managers mean_return mean_next_return",
         [(*k, len(v), mean([a for a, _ in v]), mean([b for _, b in v])) for k, v in moves.items()])


def test_cost_of_late_copies(p):
    bars = defaultdict(list)
    for b in p.adjusted_prices.sort("date").collect():
        bars[b.ticker].append((b.date, b.adj_open))
    held = defaultdict(list)
    for x in p.filing_positions.collect():
        held[x.cik, x.periodofreport, x.filing_date].append((x.ticker_bt, x.weight))
    rows, out = defaultdict(list), []
    for r in p.period_returns.sort("holding_period_start").collect():
        rows[r.cik].append(r)
    for cik, own in rows.items():
        pairs = []
        for r, after in zip(own, own[1:]):
            ends = lambda t: [next((o for d, o in bars[t] if d >= at), None) for at in (r.source_periodofreport, after.source_periodofreport)]
            priced = [(w, ends(t)) for t, w in held[cik, r.source_periodofreport, r.source_filing_date] if None not in ends(t)]
            if priced and r.period_return is not None and after.source_periodofreport > r.source_periodofreport:
                mine = sum(w * (b / a - 1) for w, (a, b) in priced) / sum(w for w, _ in priced)
                pairs.append((1 + mine, 1 + r.period_return, (r.holding_period_start - r.source_periodofreport).days))
        if pairs:
            mine, copied = math.prod(x[0] for x in pairs) - 1, math.prod(x[1] for x in pairs) - 1
            out.append((cik, len(pairs), mine, copied, mine - copied, statistics.fmean(x[2] for x in pairs)))
    compared = manager_skill.own_and_copied_returns(p.period_returns, p.filing_positions, p.adjusted_prices)
    same(manager_skill.disclosure_delay_cost(compared), "cik n_periods own_return copied_return delay_cost mean_delay_days", out)


def test_ranking_uncertainty(p):
    found = manager_skill.ranking_uncertainty(p.period_returns, p.manager_performance, p.manager_leaderboard)
    first = {r.cik: r for r in found.collect()}
    again = manager_skill.ranking_uncertainty(p.period_returns.repartition(5, "period_return"), p.manager_performance, p.manager_leaderboard)
    assert {r.cik: r for r in again.collect()} == first
    rng, board = np.random.default_rng(1), {r.cik: r for r in p.manager_leaderboard.collect()}
    per_year = {r.cik: r.n_periods / ((r.end_date - r.start_date).days / 365.25) for r in p.manager_performance.collect()}
    own = defaultdict(list)
    for r in p.period_returns.where("period_return IS NOT NULL").collect():
        own[r.cik].append(r.period_return)
    ciks = sorted(board)
    assert sorted(first) == ciks and len(ciks) >= 12
    drawn = {c: rng.choice(own[c], (20_000, len(own[c]))) for c in ciks}
    sharpe = {c: d.mean(axis=1) / d.std(axis=1, ddof=1) * math.sqrt(per_year[c]) for c, d in drawn.items()}
    ranks = np.argsort(np.argsort(-np.array([sharpe[c] for c in ciks]), axis=0, kind="stable"), axis=0) + 1
    for n, c in enumerate(ciks):
        r = first[c]
        assert (r["rank"], r.sharpe) == (board[c]["rank"], board[c].annualized_sharpe_zero_rf)
        for name, exact in (("mean", drawn[c].mean(axis=1)), ("sharpe", sharpe[c]), ("rank", ranks[n])):
            assert np.quantile(exact, 0.02) <= r[f"{name}_low"] <= np.quantile(exact, 0.08)
            assert np.quantile(exact, 0.92) <= r[f"{name}_high"] <= np.quantile(exact, 0.98)
        assert abs(r.top10_share - (ranks[n] <= 10).mean()) < 0.05


def test_equal_returns_have_no_range(spark):
    made = [(c, r) for c, own in {"even": [0.1] * 5, "single": [0.3], "mixed": [0.1, -0.2, 0.4]}.items() for r in [*own, None]]
    returns = spark.createDataFrame(made, "cik string, period_return double")
    years = spark.createDataFrame([(c, 4, DAY, DAY.replace(year=2022)) for c in ("even", "single", "mixed")], "cik string, n_periods long, start_date date, end_date date")
    board = spark.createDataFrame([("even", 2, None), ("single", 3, None), ("mixed", 1, 0.5)], "cik string, rank long, annualized_sharpe_zero_rf double")
    got = {r.cik: r for r in manager_skill.ranking_uncertainty(returns, years, board).collect()}
    assert got["even"].mean_low == got["even"].mean_high == pytest.approx(0.1) and got["single"].mean_low == pytest.approx(0.3)
    assert got["even"].sharpe_low is None and got["single"].sharpe_high is None and got["mixed"].rank_low == 1
    assert manager_skill.ranking_uncertainty(returns.limit(0), years, board).isEmpty()


def test_capacity_is_set_by_the_least_traded_stock(spark):
    at = lambda n: DAY + dt.timedelta(days=n)
    bars = [("BIG", at(n), 10.0, 1000.0 + n) for n in range(30)] + [("TINY", at(n), 2.0, 50.0) for n in range(3)]
    bars += [("TINY", at(4), 0.0, 9e9), ("TINY", at(5), 2.0, None), ("TINY", at(20), 2.0, 9e9), ("LATE", at(25), 1.0, 1.0), ("TWIN", at(1), 2.0, 50.0)]
    history = spark.createDataFrame(bars, "ticker string, date date, close double, volume double")
    ledger = spark.createDataFrame([(1, DAY, at(20), 60.0), (2, DAY, at(26), 9e9), (3, DAY, at(20), 1.0), (4, DAY, at(20), 1.0)],
                                   "scenario_id long, quarter date, trade_date date, capital_before double")
    trades = spark.createDataFrame([(1, DAY, "BIG", 0.5), (1, DAY, "TINY", 0.25), (1, DAY, "TWIN", 0.25), (1, DAY, "LATE", 0.5), (1, DAY, "KEPT", 1e-12),
                                    (2, DAY, "BIG", 0.5), (3, DAY, "LATE", 1.0)], "scenario_id long, quarter date, ticker string, trade double")
    big = 0.1 * statistics.fmean(10 * (1000 + n) for n in range(6, 26)) / 0.5
    want = [(1, 40.0, "TINY", 4, 1, False), (2, big, "BIG", 1, 0, False), (3, None, None, 1, 1, None), (4, None, None, 0, 0, None)]
    columns = "scenario_id capacity bottleneck n_trades n_without_volume fits"
    same(capacity.strategy_capacity(ledger, trades, history), columns, want)
    doubled = {r.scenario_id: r for r in capacity.strategy_capacity(ledger, trades, history, 0.2).collect()}
    assert doubled[1].capacity == pytest.approx(80.0) and doubled[1].fits


def test_rolling_exposure_equals_a_fit_of_each_window(spark):
    rng, rows = np.random.default_rng(3), []
    market, own = np.cumprod(1 + rng.normal(0, 0.01, 40)) * 100, np.cumprod(1 + rng.normal(0, 0.02, 40)) * 7
    for n in range(40):
        day = DAY + dt.timedelta(days=n)
        rows += [(1, day, float(own[n]), None if n == 12 else float(market[n])), (2, day, float(market[n] * 3), float(market[n])), (3, day, 5.0, float(market[n])), (4, day, float(own[n]), 5.0)]
    made = spark.createDataFrame(rows, "scenario_id long, date date, portfolio_value double, spy_portfolio_value double")
    got = defaultdict(list)
    for r in performance.rolling_market_exposure(made, days=10).sort("date").collect():
        got[r.scenario_id].append(r)
    counting = [n for n in range(1, 40) if n not in (12, 13)]
    rate = 0.0375 / 252
    assert len(got[1]) == len(counting) - 9
    for r, last in zip(got[1], range(9, len(counting))):
        at = np.array(counting[last - 9:last + 1])
        x, y = market[at] / market[at - 1] - 1 - rate, own[at] / own[at - 1] - 1 - rate
        beta, alpha = np.polyfit(x, y, 1)
        assert (r.date, r.window_start) == (DAY + dt.timedelta(days=int(at[-1])), DAY + dt.timedelta(days=int(at[0])))
        assert np.allclose([r.beta, r.alpha, r.r_squared], [beta, alpha * 252, np.corrcoef(x, y)[0, 1] ** 2])
    assert all(np.allclose([r.beta, r.alpha, r.r_squared], [1, 0, 1]) for r in got[2]) and len(got[2]) == 30
    assert all(abs(r.beta) < 1e-9 and r.r_squared is None for r in got[3])
    assert all(r.beta is None and r.alpha is None and r.r_squared is None for r in got[4])
