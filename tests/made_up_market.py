"""A small made-up market: a folder of landed tables with managers whose histories a strategy can follow.

The rows are invented for the tests. ``World`` keeps them as plain Python values beside the files, so
that results can be worked out without Spark or SQL.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

D = dt.date
QUARTERS = [D(y, m, d) for y in range(2018, 2025) for m, d in ((3, 31), (6, 30), (9, 30), (12, 31)) if D(y, m, d) <= D(2024, 3, 31)]
# cusip: (ticker, type, exchange) of the listing that counts; None has no listing.
SECURITIES = {
    "11111111A": ("AAA", "Common Stock", "US"), "22222222B": ("BB/B", "Common Stock", "US"), "33333333C": ("CCC", "Common Stock", "US"),
    "44444444D": ("DDD", "Common Stock", "UN"), "55555555E": ("EEE", "Common Stock", "US"), "66666666F": ("FFF", "ETP", "US"),
    "77777777G": ("GGG", "Common Stock", "LN"), "88888888H": (None, "Common Stock", "US"), "99999999J": None, "12345678K": ("KKK", "Common Stock", "US"),
}
BAR = ["open", "high", "low", "close", "adj_close", "volume"]


def _report_text(day: dt.date | None) -> str:
    return "N/A" if day is None else f"{day.day:02}-{day:%b}-{day.year}".upper()


class World:
    def __init__(self):
        rng = random.Random(11)
        self.filings, self.lines = [], []
        for m in range(16):
            held = rng.sample(sorted(SECURITIES), 7)
            for n, period in enumerate(QUARTERS):
                if (m == 13 and n < 17) or (m == 14 and n % 2):  # too short, and too irregular
                    continue
                delays = [rng.randrange(20, 46)] + [rng.choice([40, 44, 50, 80])] * (rng.random() < 0.2)
                for k, delay in enumerate(delays if rng.random() > 0.02 else [95]):
                    self._file(rng, f"f{m:02}-{n:02}-{k}", f"{m:010}", m, period, period + dt.timedelta(days=delay), held, "/A" if k else "")
        self._file(rng, "f-undated", f"{3:010}", 3, QUARTERS[4], None, sorted(SECURITIES), "")
        days = [D(2018, 4, 2) + dt.timedelta(days=n) for n in range(0, 2300) if n % 7 in (0, 3)]
        self.bars = []
        for ticker in ("AAA", "BB-B", "CCC", "DDD", "EEE", "KKK", "ZZZ"):
            price = rng.uniform(20, 200)
            for day in days:
                price *= rng.uniform(0.95, 1.06)
                if rng.random() < 0.02:
                    continue
                start = price * rng.uniform(0.98, 1.02)
                bar = [start, price * 1.1, price * 0.9, price, price * (0.5 if day.year < 2021 else 1), 1000.0]
                if rng.random() < 0.01:
                    bar[rng.choice([0, 3, 4])] = rng.choice([0.0, -1.0, None, float("nan")])
                self.bars.append((day, ticker, *bar, dt.datetime(2025, 1, 1)))
                if rng.random() < 0.02:  # downloaded again
                    self.bars.append((day, ticker, *[None if x is None else x * 1.01 for x in bar], dt.datetime(2025, 1, rng.choice([1, 2]))))
        self.index = [(day, "IDXW", 100.0 + n, 101.0 + n, 99.0 + n, 100.0 + n, 100.0 + n * rng.uniform(0.9, 1.1), 5.0, dt.datetime(2025, 1, 1))
                      for n, day in enumerate(days) if n % 40]
        self.log = [(y, t, s, a, 0, None, None, e, dt.datetime(2025, 2, d)) for y, t, s, a, e, d in [
            (2019, "AAA", "ok", 1, None, 1), (2019, "AAA", "retry", 9, "x", 1), (2019, "AAA", "nodata", 3, None, 2), (2019, " aaa", "retry", 5, "x", 2),
            (2020, "BB-B", "ok", 2, None, 1), (2020, "BB-B", "nodata", 2, None, 1), (2020, "CCC", "retry", 4, "x", 3), (2021, "CCC", "retry", 5, "x", 3),
            (2021, "OTHER", "ok", 1, None, 1), (2022, "DDD", "odd", 1, None, 1)]]
        self.scenarios = [(1, D(2019, 1, 1), D(2023, 12, 31), 1000.0, 5, 3, 0.001), (2, D(2020, 5, 1), D(2022, 3, 1), 500.0, 10, 2, 0.0),
                          (3, D(2018, 1, 1), D(2024, 12, 31), 10_000.0, 12, 4, 0.01), (4, D(2030, 1, 1), D(2031, 1, 1), 1.0, 5, 3, 0.0)]

    def _file(self, rng, accession, cik, m, period, filed, held, amended):
        unit = 1000 if filed is None or filed < D(2023, 1, 3) else 1
        aum = 50_000_000 if m == 15 else 200_000_000
        self.filings.append({
            "accession": accession, "cik": cik, "type": "13F-HR" + amended, "filed": filed, "period": period, "file": f"{period:%Y-%m}.zip",
            "name": None if m == 2 else f"Manager {m}", "total": float(aum // unit), "unit": unit,
        })
        for cusip in rng.sample(held, 6) + ["77777777G", "11111111A"] * (m % 5 == 0):
            line = [accession, cusip, rng.randrange(1_000_000, 9_000_000) // unit, rng.randrange(1, 9999), "SH", None, "COM", "SOLE"]
            self.lines.append(tuple(line))
            for at, odd in [(1, cusip.lower()), (1, "000000000"), (1, None), (4, "PRN"), (5, "Put"), (6, "NOTE"), (7, "DFND"), (2, None), (0, accession)]:
                if rng.random() < 0.05:
                    self.lines.append(tuple(odd if n == at else x for n, x in enumerate(line)))

    def write(self, folder: str) -> None:
        """The landed tables as Parquet files."""
        f = self.filings
        listing = lambda t, kind, code: f'{{"ticker":{"null" if t is None else chr(34) + t + chr(34)},"securityType":"{kind}","name":"n","exchCode":"{code}"}}'
        response = lambda s: '{"warning":"nothing"}' if s is None else f'{{"data":[{listing("LOCAL", "ADR", "GR") + "," if s[0] and s[2] != "LN" else ""}{listing(*s)}]}}'
        tables = {
            "filing_submissions": pd.DataFrame({"accession_number": [x["accession"] for x in f], "cik": [x["cik"] for x in f], "submissiontype": [x["type"] for x in f],
                                                "filing_date": [_report_text(x["filed"]) for x in f], "periodofreport": [_report_text(x["period"]) for x in f],
                                                "source_file": [x["file"] for x in f]}),
            "filing_covers": pd.DataFrame({"accession_number": [x["accession"] for x in f], "filingmanager_name": pd.array([x["name"] for x in f], "string"),
                                           "reportcalendarorquarter": [_report_text(x["period"]) for x in f]}),
            "filing_summaries": pd.DataFrame({"accession_number": [x["accession"] for x in f], "isconfidentialomitted": "N", "tablevaluetotal": [x["total"] for x in f],
                                              "tableentrytotal": 7}),
            "filing_lines": pd.DataFrame(self.lines, columns=["accession_number", "cusip", "value", "sshprnamt", "sshprnamttype", "putcall", "titleofclass",
                                                              "investmentdiscretion"]).astype({"value": "Int64", "putcall": "string", "cusip": "string"})
            .assign(nameofissuer="X", othermanager=pd.array([None] * len(self.lines), "string")),
            "security_listings": pd.DataFrame({"cusip": list(SECURITIES), "fetched_at": dt.datetime(2025, 1, 1), "response": [response(s) for s in SECURITIES.values()]}),
            "quote_bars": pd.DataFrame(self.bars, columns=["date", "ticker", *BAR, "fetched_at"]).astype(dict.fromkeys(BAR, "float64")),
            "index_bars": pd.DataFrame(self.index, columns=["date", "ticker", *BAR, "fetched_at"]),
            "ticker_fundamentals": pd.DataFrame({"ticker": ["AAA"], "fetched_at": dt.datetime(2025, 1, 1), "payload": ['{"beta": 1.5}']}),
            "quote_coverage": pd.DataFrame(self.log, columns=["year", "ticker", "status", "attempts", "rows", "min_date", "max_date", "last_error", "updated_at"])
            .astype({"year": "int32", "attempts": "int32", "min_date": "date32[pyarrow]", "max_date": "date32[pyarrow]"}),
            "backtest_scenarios": pd.DataFrame(self.scenarios, columns=["scenario_id", "start_date", "end_date", "initial_capital", "managers_m", "stocks_n", "cost_rate"])
            .astype({"managers_m": "int32", "stocks_n": "int32"}),
        }
        for name, table in tables.items():
            table.to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us")
