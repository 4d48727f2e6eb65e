"""Similarity joins against all pairs, on made-up names and portfolios."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

from mirrorfolio.operators import ownership, similarity


def test_issuer_names_equal_all_pairs(spark):
    rng = random.Random(6)
    parts = ["Alpha", "Alfa", "BETA", "Gamma-Ray", "delta", "Ölwerk", "Inc.", "INC", "Corp", "Holdings", "HLDGS", "3M", "&", "é"]
    name = lambda: " ".join(rng.choice(parts) for _ in range(rng.randrange(1, 5)))
    names = [name() for _ in range(90)] + ["", " - ", None, "A"]
    listed = [(f"C{n:03}", None if n % 9 == 0 else f"T{n % 50:02}", None if n % 31 == 5 else name()) for n in range(120)] + [("C900", "AA", "a"), ("C901", "AB", "Alpha Inc."), ("C902", "AA", "alpha INC")]
    text = lambda x: "null" if x is None else f'"{x}"'
    listings = spark.createDataFrame([(c, f'{{"data":[{{"ticker":{text(t)},"name":{text(n)},"exchCode":"US"}}]}}') for c, t, n in listed] + [("C999", "{}")], "cusip string, response string")
    lines = [(rng.choice([None, " ", " c003 ", "C009", "C999", "NONE"]), n) for n in names for _ in range(3)]
    norm = lambda x: re.sub(r"[^\w]+|_", " ", (x or "").upper()).strip()
    pieces = lambda x: {f" {x} "[i : i + 3] for i in range(len(x))}
    with_ticker = {c for c, t, _ in listed if t}
    counts = defaultdict(int)
    for cusip, n in lines:
        if norm(n) and (cusip or "").strip().upper() not in with_ticker:
            counts[norm(n)] += 1
    want = set()
    for issuer, n in counts.items():
        a = pieces(issuer)
        found = sorted((-len(a & pieces(norm(x))) / len(a | pieces(norm(x))), t, x) for _, t, x in listed if t and norm(x))
        want.add((issuer, n, found[0][1], found[0][2], -found[0][0]) if -found[0][0] >= 0.6 else (issuer, n, None, None, None))
    issuers = similarity.unmapped_issuers(spark.createDataFrame(lines, "cusip string, nameofissuer string"), listings)
    got = similarity.issuer_name_matches(issuers, listings).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {0 if w[2] is None else 1 for w in want} == {0, 1} and any(w[4] == 1 for w in want)


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(7)
    periods = [dt.date(2020, 3, 31), dt.date(2020, 6, 30)]
    reports = {}
    for m in range(40):
        for period in periods:
            held = {f"S{rng.randrange(60)}": rng.randrange(0, 50) * 10 for _ in range(rng.randrange(1, 14))}
            reports[f"m{m:02}", period] = held | {"HOT": rng.choice([10, 200, 2000])} if m % 10 else dict(reports.get((f"m{m - 1:02}", period), held))
    rows = [(c, p, "a.zip", p, s, 1, v) for (c, p), held in reports.items() for s, v in held.items()]
    clean = spark.createDataFrame(rows, "cik string, periodofreport date, source_file string, filing_date date, cusip string, sshprnamt bigint, value bigint")
    weights = {k: {s: v / sum(held.values()) for s, v in held.items() if v} for k, held in reports.items()}
    want = set()
    for (cik, period), own in weights.items():
        near = []
        for (other, when), theirs in weights.items():
            overlap = round(sum(min(w, theirs.get(s, 0)) for s, w in own.items()), 12)
            if when == period and other != cik and overlap >= 0.3:
                near.append((-overlap, other, len(own.keys() & theirs.keys())))
        want |= {(cik, period, other, rank, -o, n) for rank, (o, other, n) in enumerate(sorted(near)[:10], 1)}
    got = similarity.manager_overlap(ownership.reported_positions(clean)).collect()
    assert {tuple(r) for r in got} == want and len(want) > 200


def test_names_compared_in_many_blocks(spark, monkeypatch):
    names = [f"{a} {b}" for a in ("Alpha", "Alfa", "Beta", "Betta", "Gamma") for b in ("Inc", "Corp", "Holdings", "Hldgs")]
    issuers = spark.createDataFrame([(n.upper(), 1) for n in names[::2]], "issuer_name string, n_lines bigint")
    listings = spark.createDataFrame([(f"C{i}", f'{{"data":[{{"ticker":"T{i}","name":"{n}"}}]}}') for i, n in enumerate(names[::3])], "cusip string, response string")
    whole = sorted(map(tuple, similarity.issuer_name_matches(issuers, listings).collect()))
    monkeypatch.setattr(similarity, "BLOCK", 3)
    monkeypatch.setattr(similarity, "NAMES_ASKED", 4)
    assert sorted(map(tuple, similarity.issuer_name_matches(issuers, listings).collect())) == whole and any(row[2] for row in whole)


def test_reports_compared_in_many_blocks(spark, monkeypatch):
    day = dt.date(2020, 3, 31)
    rows = [(f"m{m:02}", day, stock, value, True) for m in range(30) for stock, value in (("HOT", 50), (f"S{m % 4}", 30 + m), (f"R{m % 7}", 20))]
    positions = spark.createDataFrame(rows, "cik string, periodofreport date, cusip string, value bigint, now boolean")
    whole = sorted(map(tuple, similarity.manager_overlap(positions).collect()))
    monkeypatch.setattr(similarity, "BLOCK", 8)
    assert sorted(map(tuple, similarity.manager_overlap(positions).collect())) == whole and len(whole) == 300
