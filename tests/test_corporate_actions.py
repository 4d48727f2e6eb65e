"""Successors of identifiers and stock splits against plain Python, on positions made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from mirrorfolio.operators import corporate_actions as actions
from mirrorfolio.operators import ownership

CLEAN = "cik string, periodofreport date, source_file string, filing_date date, cusip string, sshprnamt bigint, value bigint"
PERIODS = [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30), dt.date(2020, 12, 31)]


def made_up_reports() -> dict[tuple[str, dt.date], dict[str, int]]:
    """Shares by manager, period and cusip: A becomes B and then C, D and E merge into F, G splits 4:1, H 2:3."""
    rng = random.Random(8)
    reports = {}
    for m in range(14):
        base = {c: rng.randrange(1, 9) * 100 + m for c in "ADEGHIJK" if rng.random() < 0.8}
        for n, period in enumerate(PERIODS):
            held = {}
            for c, shares in base.items():
                name = {"A": "ABCC"[n], "D": "DDFF"[n], "E": "EEFF"[n]}.get(c, c)
                factor = {"G": Fraction(4) if n >= 2 else 1, "H": Fraction(2, 3) if n >= 1 else 1}.get(c, 1)
                held[name] = held.get(name, 0) + int(shares * factor)
            if rng.random() < 0.3:
                held[rng.choice("IJKXY")] = rng.randrange(0, 4) * 100
            if rng.random() < 0.85:
                reports[f"m{m}", period] = held
    return reports


@pytest.fixture(scope="module")
def positions(spark):
    rows = [(cik, period, "a.zip", period, cusip, shares, shares) for (cik, period), held in made_up_reports().items() for cusip, shares in held.items()]
    return ownership.reported_positions(spark.createDataFrame(rows, CLEAN)).cache()


def steps():
    """(manager, previous period, period, shares before, shares now) of successive reports."""
    reports = made_up_reports()
    for cik in sorted({c for c, _ in reports}):
        own = sorted(p for c, p in reports if c == cik)
        for before, now in zip(own, own[1:]):
            yield cik, before, now, reports[cik, before], reports[cik, now]


def test_successors_equal_plain_counting(positions):
    passes = defaultdict(set)
    for cik, _, _, old, new in steps():
        ended, begun = ({c: n for c, n in a.items() if c not in b} for a, b in ((old, new), (new, old)))
        numbers = Counter([*ended.values()]), Counter([*begun.values()])
        for a, n in ended.items():
            for b, k in begun.items():
                if n == k > 0 and numbers[0][n] == numbers[1][n] == 1:
                    passes[a, b].add(cik)
    first = {}
    for (_, period), held in made_up_reports().items():
        for c in held:
            first[c] = min(period, first.get(c, period))
    n = {pair: len(m) for pair, m in passes.items()}
    link = {a: b for (a, b), k in n.items() if k >= 3 and first[b] > first[a] and all(k > o for (x, y), o in n.items() if (x, y) != (a, b) and (x == a or y == b))}
    want = set()
    for cusip in first:
        end, length = cusip, 0
        while end in link:
            end, length = link[end], length + 1
        want.add((cusip, link.get(cusip), n.get((cusip, link.get(cusip)), 0), end, length))
    assert set(map(tuple, actions.identifier_succession(positions).collect())) == want
    assert link["A"] == "B" and link["B"] == "C"


def test_long_chains_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(f"{n:02}", f"{n + 1:02}") for n in range(21)] + [("x", "y")], "cusip string, successor string")
    ends = {r.cusip: (r.current_cusip, r.chain_length) for r in actions.chain_ends(links).collect()}
    assert ends == {f"{n:02}": ("21", 21 - n) for n in range(21)} | {"x": ("y", 1)}
    assert actions.chain_ends(links.where("false")).count() == 0


def test_changes_net_of_splits_equal_plain_counting(positions):
    ratios = [Fraction(1), Fraction(3, 2), Fraction(2, 3)] + [r for n in range(2, 51) for r in (Fraction(n), Fraction(1, n))]
    fits = lambda new, old, ratio: abs(new - ratio * old) < 1
    votes, managers = defaultdict(Counter), Counter()
    for _, before, now, old, new in steps():
        for c in old.keys() & new.keys():
            if old[c] > 0 and new[c] > 0:
                managers[c, before, now] += 1
                votes[c, before, now].update(r for r in ratios if fits(new[c], old[c], r))
    want = set()
    for cik, before, now, old, new in steps():
        for c in old.keys() | new.keys():
            counted = votes[c, before, now]
            ratio = max(ratios, key=lambda r: (counted[r], -ratios.index(r)))
            if counted[ratio] < 3 or 2 * counted[ratio] <= managers[c, before, now]:
                ratio = Fraction(1)
            a, b = old.get(c, 0), new.get(c, 0)
            change = "new" if c not in old else "exit" if c not in new else "unchanged" if fits(b, a, ratio) else "increase" if b > ratio * a else "decrease"
            want.add((cik, now, c, before, a, b, float(ratio), change))
    got = actions.split_adjusted_changes(positions, actions.inferred_splits(positions)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.split_ratio for r in got if r.cusip in "GH"} >= {4.0, 2 / 3}
