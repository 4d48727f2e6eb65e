"""The history of a report equals a fresh choice on every single day (filings made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from mirrorfolio.operators import filings, known_reports

SUBMISSIONS = "accession_number string, cik string, submissiontype string, filing_date string, periodofreport string, source_file string"
LINES = ("accession_number string, nameofissuer string, titleofclass string, cusip string, value bigint, sshprnamt bigint, "
         "sshprnamttype string, putcall string, investmentdiscretion string")


def made_up_filings() -> tuple[list, list]:
    rng = random.Random(4)
    submissions, lines = [], []
    for n in range(160):
        period = rng.choice([dt.date(2022, 12, 31), dt.date(2019, 3, 31)])
        filed = period + dt.timedelta(days=rng.choice([-3, 0, 10, 10, 20, 44, 45, 46, 60, 90, 91, 200]))
        text = "N/A" if n % 19 == 0 else f"{filed.day}-{filed:%b}-{filed.year}".upper()
        kind = rng.choice(["13F-HR", "13F-HR", "13F-HR/A", "13F-NT"])
        submissions.append((f"a{rng.randrange(10**6):06}-{n}", None if n % 23 == 0 else f"m{n % 30}", kind, text, f"{period:%d-%b-%Y}", f"{filed.year}.zip"))
        for _ in range(rng.randrange(0, 4)):
            lines.append((submissions[-1][0], "X", rng.choice(["COM", "COM", "NOTE"]), rng.choice(["aa1", " AA1 ", "BB2", "000000000", None, " "]),
                          rng.choice([None, 5, 70]), rng.choice([None, 3, 10]), "SH", None, "SOLE"))
    return submissions, lines


def test_every_day_shows_a_fresh_choice(spark):
    submissions, lines = made_up_filings()
    parsed = filings.parse_submissions(spark.createDataFrame(submissions, SUBMISSIONS))
    history = known_reports.holdings_as_known(known_reports.report_versions(parsed), spark.createDataFrame(lines, LINES)).cache()
    days = [dt.date(2019, 3, 20) + dt.timedelta(days=n) for n in range(230)] + [dt.date(2022, 12, 1) + dt.timedelta(days=3 * n) for n in range(90)]
    got = {(r.day, r.cik, r.periodofreport, r.cusip): (r.accession_number, r.shares, r.value) for r in known_reports.known_on(history, days).collect()}
    assert len(got) == known_reports.known_on(history, days + days[:5]).count()

    reports: dict[tuple, list] = {}
    for accession, cik, kind, filed, period, _ in submissions:
        if cik and kind != "13F-NT" and filed != "N/A":
            end = dt.datetime.strptime(period, "%d-%b-%Y").date()
            reports.setdefault((cik, end), []).append((dt.datetime.strptime(filed, "%d-%b-%Y").date(), accession))
    want = {}
    for day in days:
        for (cik, end), filed in reports.items():
            known = sorted(f for f in filed if f[0] <= day)
            if not known:
                continue
            timely = [f for f in known if (f[0] - end).days <= 45]
            date, accession = timely[-1] if timely else known[0]
            shares, value = Counter(), Counter()
            for line in lines if 0 <= (date - end).days <= 90 else ():
                cusip = (line[3] or "").strip().upper()
                if line[0] == accession and line[2] == "COM" and cusip and cusip != "000000000":
                    shares[cusip] += line[5] or 0
                    value[cusip] += (line[4] or 0) * (1000 if date < dt.date(2023, 1, 3) else 1)
            want |= {(day, cik, end, c): (accession, shares[c], value[c]) for c in shares}
    assert got == want and len(want) > 1000


def test_no_filings_give_no_history(spark):
    parsed = filings.parse_submissions(spark.createDataFrame([], SUBMISSIONS))
    history = known_reports.holdings_as_known(known_reports.report_versions(parsed), spark.createDataFrame([], LINES))
    assert known_reports.known_on(history, [dt.date(2020, 1, 1)]).count() == 0
