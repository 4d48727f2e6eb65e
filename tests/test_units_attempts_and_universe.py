"""Value units, replayed download attempts and tests that depend on the data, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from mirrorfolio.operators import coverage, filings, full_universe, value_units

SUBMISSIONS = "accession_number string, cik string, submissiontype string, filing_date string, periodofreport string, source_file string"
LINES = "accession_number string, cusip string, value bigint, sshprnamt bigint, sshprnamttype string, putcall string"


def test_filings_in_the_wrong_unit_are_repaired(spark):
    filed = {"right": "05-FEB-2024", "thousands": "05-FEB-2024", "dollars": "05-FEB-2020", "undated": "N/A", "few": "05-FEB-2024", "tied": "05-FEB-2020", "empty": "05-FEB-2020"}
    submissions = [(a, "m", "13F-HR", day, "31-DEC-2023" if "2020" not in day else "31-DEC-2019", "x.zip") for a, day in filed.items()]
    price = {"AAA": 40.0, "BBB": 900.0, "CCC": 3.0}
    unit = {"right": 1, "thousands": 1000, "dollars": 1, "undated": 1000}
    lines = [(a, f" {c.lower()} ", round(p * 2000 / u), 2000, "SH", None) for a, u in unit.items() for c, p in price.items()]
    lines += [("right", "AAA", 1, 2000, "SH", "Put"), ("right", "AAA", 1, 2000, "PRN", None), ("right", "OLD", 1, 10**6, "SH", None), ("right", None, None, None, "SH", None)]
    lines += [("few", c, 1, 2000, "SH", None) for c in ("AAA", "BBB", "OLD", "ZZZ")]
    lines += [("tied", "AAA", round(40.0 * 2000 / u), 2000, "SH", None) for u in (1, 1000, 1, 1000)]
    lines = spark.createDataFrame(lines, LINES)
    parsed = filings.parse_submissions(spark.createDataFrame(submissions, SUBMISSIONS))
    smap = spark.createDataFrame([(c, f"{c[0]}/{c[1]}") for c in ("AAA", "BBB", "CCC", "OLD")] + [("ZZZ", None)], "cusip string, ticker string")
    bars = [(day, f"{c[0]}-{c[1]}", p * f) for c, p in price.items() for day, f in
            ((dt.date(2023, 12, 21), 1.0), (dt.date(2019, 12, 30), 1.0), (dt.date(2019, 12, 29), 900.0), (dt.date(2024, 1, 1), 900.0), (dt.date(2023, 12, 31), -1.0))]
    history = spark.createDataFrame(bars + [(dt.date(2023, 12, 20), "O-L", 5.0)], "date date, ticker string, close double")
    prices = value_units.period_end_prices(parsed, lines, smap, history)
    units = value_units.value_units(parsed, lines, prices)
    got = {r.accession_number: tuple(r)[1:] for r in units.collect()}
    full = int(sum(price.values()) * 2000)
    assert got == {
        "right": (1, 1, 3, "confirmed", full + 3), "thousands": (1, 1000, 3, "repaired", full), "dollars": (1000, 1, 3, "repaired", full),
        "undated": (None, 1000, 3, "inferred", full), "few": (1, 1, 2, "unchecked", 4), "tied": (1000, 1000, 4, "unchecked", 160_160_000),
    }
    assert value_units.lines_in_dollars(lines, units).where("accession_number = 'thousands'").agg({"value": "sum"}).first()[0] == full


def test_attempts_are_replayed_in_order(spark):
    rng = random.Random(3)
    rows = []
    for year in (2024, 2025):
        for t in range(60):
            for n in range(rng.randrange(1, 9)):
                kind = rng.choices(["data", "none", "error"], [1, 1, 6])[0]
                rows.append((year, rng.choice([f" t{t}", f"T{t}"]), dt.datetime(2025, 1, 1 + rng.randrange(5)), n, kind == "data", f"error {n}" if kind == "error" else None))
    rows.append((2024, " ", dt.datetime(2025, 1, 1), 0, True, None))
    want = {}
    for year, ticker, stamp, turn, found, error in sorted(rows, key=lambda r: (r[0], r[1].strip().upper(), r[2], r[3])):
        key = (year, ticker.strip().upper())
        status, attempts, *_ = want.get(key, ("retry", 0))
        if not key[1] or status != "retry" or attempts == 5:
            continue
        live = year == 2025
        if found:
            status, reason = "ok", None
        elif error is None:
            status, reason = ("retry", "no_price_data_yet_for_live_year") if live else ("nodata", "no_price_data_for_full_year")
        else:
            status, reason = "nodata" if attempts == 4 and not live else "retry", error
        want[key] = (status, attempts + 1, reason, stamp)
    rng.shuffle(rows)
    attempts = spark.createDataFrame(rows, "year int, ticker string, updated_at timestamp, turn int, found boolean, error string")
    got = {(r.year, r.ticker): (r.status, r.attempts, r.last_error, r.updated_at) for r in coverage.load_outcomes(attempts).collect()}
    assert got == want and {w[0] for w in want.values()} == {"ok", "retry", "nodata"}


def test_share_type_counts_only_if_the_data_has_it(spark):
    chosen = spark.createDataFrame(
        [("f", "m1", dt.date(2019, 12, 31), dt.date(2020, 2, 5), True), ("g", "m2", dt.date(2023, 12, 31), dt.date(2024, 2, 5), True), ("h", "m3", dt.date(2019, 12, 31), None, False)],
        "accession_number string, cik string, periodofreport date, filing_date date, timely boolean")
    covers = spark.createDataFrame([("f", "First"), ("g", None)], "accession_number string, filingmanager_name string")
    listing = lambda kind, exchange, ticker: f'{{"data":[{{"ticker":{ticker},"securityType":"{kind}","name":"n","exchCode":"{exchange}"}}]}}'
    listings = spark.createDataFrame([("AA", listing("common stock ", "US", '"a/b"')), ("BB", listing("Common Stock", "US", "null")), ("CC", listing("ETP", "US", '"C"')),
                                      ("DD", listing("Common Stock", "LN", '"D"')), ("EE", '{"warning":"none"}')], "cusip string, response string")
    typed = [(a, c, v, 1, t, p) for a in "fgh" for c, v, t, p in [(" aa", 5, " sh", None), ("BB", 6, "SH", " "), ("BB", 6, "SH", " "), ("BB", 7, "PRN", None), ("AA", 8, "SH", "Put"),
                                                                 ("AA", 0, "SH", None), ("CC", 9, "SH", None), ("DD", 9, "SH", None), ("EE", 9, "SH", None), (None, 9, "SH", None)]]
    for lines, types in ((typed, {"SH"}), ([(*r[:4], "n/a", r[5]) for r in typed], {"SH", "PRN"})):
        stock = full_universe.disclosed_stock_lines(chosen, covers, spark.createDataFrame(lines, LINES), listings)
        got = sorted(map(tuple, full_universe.conditional_universe(stock).select("cik", "filingmanager_name", "cusip", "ticker_bt", "value").collect()), key=str)
        held = [(" aa", "A-B", 5), ("BB", None, 6), ("BB", None, 6)] + [("BB", None, 7)] * ("PRN" in types)
        assert got == sorted([(m, name, c, t, v * f) for m, name, f in (("m1", "First", 1000), ("m2", "m2", 1)) for c, t, v in held], key=str)
