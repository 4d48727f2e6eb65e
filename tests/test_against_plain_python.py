"""Pipeline stages on a made-up market against results worked out in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from made_up_market import BAR, QUARTERS, SECURITIES, World
from mirrorfolio.operators import prices, securities
from mirrorfolio.plans.pipeline import Pipeline



@pytest.fixture(scope="module")
def world() -> World:
    return World()


@pytest.fixture(scope="module")
def p(spark, world, tmp_path_factory) -> Pipeline:
    folder = str(tmp_path_factory.mktemp("market"))
    world.write(folder)
    return Pipeline(spark, folder)


def same(df, columns: str, want) -> None:
    """The columns hold exactly the wanted rows, repeats counted and numbers compared nearly."""
    def key(row):
        return tuple("" if x is None else f"{round(x, 9) + 0.0:.6g}" if isinstance(x, float) else str(x) for x in row)

    got = Counter(key(r) for r in df.select(*columns.split()).collect())
    wanted = Counter(map(key, want))
    assert wanted and got == wanted, (list((got - wanted).items())[:3], list((wanted - got).items())[:3])


@pytest.fixture(scope="module")
def clean(world) -> list[dict]:
    """Clean holding lines: the chosen filing of each archive, manager and period, in dollars."""
    groups, chosen = defaultdict(list), {}
    for f in world.filings:
        groups[f["file"], f["cik"], f["period"]].append(f)
    for filed in groups.values():
        filed.sort(key=lambda f: (f["filed"] is None, f["filed"], f["accession"]))
        delay = lambda f: 999 if f["filed"] is None else (f["filed"] - f["period"]).days
        pick = ([f for f in filed if delay(f) <= 45] or filed[:0])[-1:] or filed[:1]
        if 0 <= delay(pick[0]) <= 90:
            chosen[pick[0]["accession"]] = pick[0]
    out = []
    for accession, cusip, value, shares, kind, option, title, discretion in world.lines:
        if accession in chosen and (kind, option, title, discretion) == ("SH", None, "COM", "SOLE") and cusip not in (None, "000000000"):
            f = chosen[accession]
            out.append({**f, "cusip": cusip, "value": None if value is None else value * f["unit"], "shares": shares, "aum": f["total"] * f["unit"]})
    return out


@pytest.fixture(scope="module")
def eligible(clean) -> set[str]:
    reports = {(x["file"], x["cik"], x["period"]): x["aum"] for x in clean}
    periods = sorted({k[2] for k in reports})
    out = set()
    for cik in {k[1] for k in reports}:
        own = sorted(k[2] for k in reports if k[1] == cik)
        years = (own[-1] - own[0]).days / 365
        share = len(own) / len([q for q in periods if own[0] <= q <= own[-1]])
        aum = sum(v for k, v in reports.items() if k[1] == cik) / len(own)
        if years >= 5 and own[-1] >= QUARTERS[-1] and aum >= 1e8 and share >= 0.8:
            out.add(cik)
    return out


@pytest.fixture(scope="module")
def mapped(clean, eligible) -> list[dict]:
    rows = []
    for x in clean:
        listing = SECURITIES.get(x["cusip"])
        if x["cik"] in eligible and listing and (listing[0] is None or listing[1] == "Common Stock"):
            rows.append({**x, "ticker": listing[0], "exchange": listing[2]})
    totals = Counter()
    for x in rows:
        totals[x["accession"]] += x["value"] or 0
    return [{**x, "weight": None if x["value"] is None else x["value"] / totals[x["accession"]]} for x in rows]


def test_clean_holdings_and_their_reports(p, clean):
    same(p.clean_holdings, "source_file cik periodofreport filing_date cusip value sshprnamt tablevaluetotal weight",
         [(x["file"], x["cik"], x["period"], x["filed"], x["cusip"], x["value"], x["shares"], x["aum"], None if x["value"] is None else x["value"] / x["aum"]) for x in clean])
    same(p.latest_filing_per_quarter, "source_file cik periodofreport filingmanager_name filing_date tablevaluetotal",
         {(x["file"], x["cik"], x["period"], x["name"], x["filed"], x["aum"]) for x in clean})


def test_eligible_managers(p, eligible):
    same(p.eligible_managers, "cik", [(c,) for c in eligible])
    assert len(eligible) >= 12


def test_security_map(p, clean):
    known = {x["cusip"].strip().upper() for x in clean}
    same(p.distinct_cusips, "cusip", [(c,) for c in known])
    same(p.security_map, "cusip ticker security_type exch_code", [(c, *(SECURITIES[c] or (None,) * 3)) for c in known])
    tickers = [SECURITIES[c][0] for c in known if SECURITIES[c] and SECURITIES[c][0]]
    same(p.security_map_stats, "n_cusips n_mapped n_unmapped n_tickers", [(len(known), len(tickers), len(known) - len(tickers), len(set(tickers)))])
    same(p.ticker_universe, "ticker", {(s[0],) for c, s in SECURITIES.items() if c in known and s and s[0] and s[1] == "Common Stock"})


def test_limited_universe_and_mapping_of_all_managers(p, clean):
    same(prices.ticker_universe(p.security_map, limit=2), "ticker", [("AAA",), ("BB/B",)])
    everyone = securities.mapped_holdings(p.clean_holdings, None, p.security_map)
    stocks = {c for c, s in SECURITIES.items() if s and s[1] == "Common Stock"}
    same(everyone, "cik cusip value", [(x["cik"], x["cusip"], x["value"]) for x in clean if x["cusip"] in stocks])


def test_mapped_holdings_and_screen(p, clean, eligible, mapped):
    same(p.mapped_holdings, "source_file cik cusip value ticker exch_code equity_weight", [(x["file"], x["cik"], x["cusip"], x["value"], x["ticker"], x["exchange"], x["weight"]) for x in mapped])
    rows = []
    for file in {x["file"] for x in clean}:
        own = [x for x in clean if x["file"] == file]
        kept = [x for x in own if x["cik"] in eligible]
        rows.append((file, len(own), len({x["cik"] for x in own}), len(kept), len({x["cik"] for x in kept}), sum(x["file"] == file and x["ticker"] is None for x in mapped)))
    same(p.mapping_audit, "source_file rows_before managers_before rows_after managers_after null_tickers", rows + [("TOTAL", *[sum(r[n] for r in rows) for n in range(1, 6)])])
    breadth = defaultdict(set)
    for x in mapped:
        if x["exchange"] == "US":
            breadth[x["cik"], x["period"]].add(x["cusip"])
    per = {c: [len(s) for (cik, _), s in breadth.items() if cik == c] for c in eligible}
    same(p.breadth_screen, "cik mean_breadth n_quarters kept", [(c, sum(n) / len(n), len(n), True) for c, n in per.items()])


def us_lines(mapped):
    return [x for x in mapped if x["exchange"] == "US" and x["value"]]


def test_ranking_universe(p, mapped):
    us, all_ = us_lines(mapped), [x for x in mapped if x["value"]]
    same(p.ranking_universe, "cik filingmanager_name periodofreport cusip ticker_bt value",
         [(x["cik"], x["name"] or x["cik"], x["period"], x["cusip"], x["ticker"] and x["ticker"].replace("/", "-"), x["value"]) for x in us])
    total = lambda rows: float(sum(x["value"] for x in rows))
    same(p.universe_diagnostics, "rows_after_standard_filters total_value_after_standard_filters rows_us_exchange unique_us_tickers us_row_share us_value_share",
         [(len(all_), total(all_), len(us), len({x["ticker"] for x in us} - {None}), len(us) / len(all_), total(us) / total(all_))])
    same(p.submission_type_counts, "submissiontype n", Counter(x["type"] for x in mapped).items())


@pytest.fixture(scope="module")
def bars(world) -> dict:
    """The valid bars that count, by ticker and date: (open, close, adjusted close)."""
    rank = lambda x: (x is not None and not math.isnan(x), x or 0)
    best = {}
    for day, ticker, *values, fetched in world.bars:
        key = (fetched, rank(values[3]), rank(values[0]))
        if (ticker, day) not in best or key > best[ticker, day][0]:
            best[ticker, day] = (key, values)
    return {k: v for k, (_, v) in best.items() if k[0] != "ZZZ"}


def test_prices_and_calendar(p, bars):
    number = lambda x: None if x is None or math.isnan(x) else x
    same(p.price_history, "ticker date " + " ".join(BAR), [(*k, *map(number, v)) for k, v in bars.items()])
    good = {k: v for k, v in bars.items() if all((number(v[n]) or 0) > 0 for n in (0, 3, 4))}
    same(p.adjusted_prices, "ticker date adj_factor adj_open", [(*k, v[4] / v[3], v[0] * v[4] / v[3]) for k, v in good.items()])
    days = sorted({d for _, d in good})
    same(p.trading_calendar, "date day_index", [(d, n) for n, d in enumerate(days, 1)])
    filed = {r.filing_date for r in p.ranking_universe.select("filing_date").distinct().collect()}
    near = lambda f: (next((d for d in days if d > f), None), next((d for d in days if d >= f), None), max((d for d in days if d <= f), default=None))
    same(p.snap_to_trading_day, "probe_date next_after on_or_after on_or_before", [(f, *near(f)) for f in filed])


def test_period_returns(p, mapped, bars):
    good = {k: v for k, v in bars.items() if all(v[n] is not None and v[n] > 0 for n in (0, 3, 4))}
    days, by_ticker = sorted({d for _, d in good}), defaultdict(list)
    for (ticker, day), v in sorted(good.items()):
        by_ticker[ticker].append((day, v[0] * v[4] / v[3]))
    filings = defaultdict(lambda: defaultdict(int))
    for x in us_lines(mapped):
        filings[x["cik"], x["filed"], x["period"], x["name"] or x["cik"]][x["ticker"] and x["ticker"].replace("/", "-")] += x["value"]
    want = []
    for cik in {k[0] for k in filings}:
        own = sorted(k for k in filings if k[0] == cik)
        starts = [next(d for d in days if d > k[1]) for k in own]
        for k, start, end in zip(own, starts, starts[1:] + [days[-1]]):
            total, gain, priced, names = sum(filings[k].values()), 0.0, 0.0, 0
            for ticker, value in filings[k].items():
                ends = [next((o for d, o in by_ticker[ticker] if d >= at), None) for at in (start, end)] if ticker else [None]
                if None not in ends:
                    gain, priced, names = gain + value / total * (ends[1] / ends[0] - 1), priced + value / total, names + 1
            if end > start:
                want.append((cik, k[2], start, end, len(set(filings[k]) - {None}), names, priced, gain / priced if priced else None))
    same(p.period_returns, "cik source_periodofreport holding_period_start holding_period_end n_candidate_names n_priced_names priced_weight period_return", want)
    same(p.priced_coverage, "cik source_periodofreport coverage_names passes", [(w[0], w[1], w[5] / w[4] if w[4] else None, w[6] >= 0.8) for w in want])


def test_cohorts(p, mapped, bars):
    board = sorted((r["rank"], r["cik"]) for r in p.manager_leaderboard.collect())
    assert [r for r, _ in board] == list(range(1, len(board) + 1)) and len(board) >= 12
    cohorts = [(size, rank, cik) for size in (10, 20, 30) for rank, cik in board if rank <= size]
    same(p.manager_cohorts, "cohort_size rank cik", cohorts)
    held = [(size, x) for size, _, cik in cohorts for x in mapped if x["cik"] == cik and x["exchange"] == "US"]
    same(p.cohort_holdings, "cohort_size cik periodofreport cusip value equity_weight", [(s, x["cik"], x["period"], x["cusip"], x["value"], x["weight"]) for s, x in held])
    tickers = {(s, x["ticker"].replace("/", "-")) for s, x in held if x["ticker"]}
    same(p.held_prices, "cohort_size ticker date", [(s, t, day) for s, t in tickers for ticker, day in bars if t == ticker])


def test_download_log(p, world):
    order = {"ok": 3, "nodata": 2, "retry": 1}
    current = {}
    for row in world.log:
        key = (row[8], row[3], order.get(row[2], 0))
        if row[:2] not in current or key > current[row[:2]][0]:
            current[row[:2]] = (key, row)
    rows = [r for _, r in current.values()]
    same(p.upsert_coverage, "year ticker status attempts updated_at", [(r[0], r[1], r[2], r[3], r[8]) for r in rows])
    same(p.coverage_status_pivot, "year ok nodata retry", [(y, *[sum(r[0] == y and r[2] == s for r in rows) for s in order]) for y in {r[0] for r in rows}])
    done = {(r[0], r[1].strip().upper()) for r in rows if r[2] in ("ok", "nodata") or (r[2] == "retry" and r[3] >= 5)}
    universe = [r.ticker for r in p.ticker_universe.collect()]
    gaps = [(y, t) for y in range(2013, 2026) for t in universe if (y, t.replace("/", "-")) not in done]
    same(p.price_gaps, "year ticker first_gap_year", [(*g, 2013) for g in gaps])


@pytest.fixture(scope="module")
def strategy(p) -> dict[int, list]:
    """Daily rows of each successful scenario by date; the runs themselves are worked out by hand elsewhere."""
    runs = defaultdict(list)
    for r in sorted(p.ok_strategy.collect(), key=lambda r: (r.scenario_id, r.date)):
        runs[r.scenario_id].append(r)
    assert set(runs) == {1, 2, 3}
    return runs


def test_benchmark_series(p, world, strategy):
    adjusted = {b[0]: b[6] for b in world.index}
    returns, compared, rebased, logs = {}, [], [], []
    for scenario, start, end, capital, *_ in world.scenarios:
        days = [d for d in sorted(adjusted) if start <= d <= end]
        for before, day in pairwise([None] + days):
            returns[scenario, day] = (adjusted[day] / adjusted[before] - 1 if before else 0.0, adjusted[day] / adjusted[days[0]] - 1, capital * adjusted[day] / adjusted[days[0]])
        rows = strategy.get(scenario, [])
        compared += [(scenario, r.date, r.portfolio_value, *returns.get((scenario, r.date), (None,) * 3)) for r in rows]
        anchor = next((adjusted[r.date] for r in rows if r.date in adjusted), None)
        value = {r.date: capital * adjusted[r.date] / anchor if r.date in adjusted else None for r in rows}
        rebased += [(scenario, d, adjusted.get(d), v) for d, v in value.items()]
        logs += [(scenario, r.date, math.log(r.portfolio_value / rows[0].portfolio_value), value[r.date] and math.log(value[r.date] / capital)) for r in rows]
    same(p.benchmark_returns, "scenario_id date spy_daily_return spy_cum_return spy_portfolio_value", [(*k, *v) for k, v in returns.items()])
    same(p.compare_to_benchmark, "scenario_id date portfolio_value spy_daily_return spy_cum_return spy_portfolio_value", compared)
    same(p.rebase_view, "scenario_id date benchmark_price benchmark_value", rebased)
    same(p.log_returns_view, "scenario_id date portfolio_log benchmark_log", logs)


def test_reporting_days_and_holdings(p, world, strategy):
    flags, held = [], []
    picks = {(r.scenario_id, r.periodofreport, r.ticker): r["rank"] for r in p.quarterly_picks.collect()}
    for scenario, rows in strategy.items():
        for n, r in enumerate(rows):
            last = n == len(rows) - 1
            turns = not last and r.date.month % 3 == 0 and (rows[n + 1].date.year, rows[n + 1].date.month) != (r.date.year, r.date.month)
            flags.append((scenario, r.date, r.date == r.trade_date, n == 0 or last or turns))
        day = max((r for r in rows if r.date == r.trade_date), key=lambda r: r.date)
        held += [(scenario, n, t, picks[scenario, day.quarter, t], day.trade_date, day.quarter, day.portfolio_value) for n, t in enumerate(sorted(day.tickers)[:10], 1)]
    same(p.flags_view, "scenario_id date is_trade_day is_period_end", flags)
    same(p.holdings_view, "scenario_id position ticker rank trade_date quarter portfolio_value", held)


def test_membership_and_scorecard(p, strategy):
    want = []
    for scenario, rows in strategy.items():
        lists = {r.quarter: set(r.tickers) for r in rows}
        for before, quarter in pairwise([None] + sorted(lists)):
            old, new = lists.get(before, set()), lists[quarter]
            want += [(scenario, quarter, t, "stay" if t in old & new else "entry" if t in new else "exit") for t in old | new]
    same(p.membership_view, "scenario_id quarter ticker change", want)
    card = {(r.scenario_id, r.series): r for r in p.scorecard_view.collect()}
    metrics = ["sharpe", "sortino", "cagr", "max_drawdown", "starting_capital", "ending_capital", "profit_to_drawdown"]
    rows = []
    for scenario in strategy:
        for m in metrics:
            a, b = card[scenario, "portfolio"][m], card[scenario, "benchmark"][m]
            rows.append((scenario, m, a, b, None if a is None or b is None else "higher" if a > b else "lower" if a < b else "equal"))
    same(p.scorecard_vs_view, "scenario_id metric portfolio benchmark comparison", rows)
