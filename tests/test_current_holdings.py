"""Current holdings followed over a stream of archives, against a plain-Python replay of the same filings."""

from __future__ import annotations

import datetime as dt
import zipfile

from mirrorfolio.operators.filings import clean_holdings
from mirrorfolio.sources.archives import archive_tables
from mirrorfolio.sources.landed import REPORT_TABLES
from mirrorfolio.streaming.current_holdings import current_holdings, follow_archives

# All filings are made up: archive, manager, period, day filed, and cusips with their shares.
FILINGS = [
    ("2023q1.zip", "01", "31-DEC-2022", "10-FEB-2023", [("AAA", 10), ("BBB", 5)]),
    ("2023q1.zip", "02", "31-DEC-2022", "12-FEB-2023", [("AAA", 7)]),
    ("2023q2.zip", "01", "31-MAR-2023", "10-MAY-2023", [("aaa ", 4), ("AAA", 8), ("CCC", 1)]),
    ("2023q2.zip", "03", "31-MAR-2023", "11-MAY-2023", [("BBB", 3)]),
    ("2023q3.zip", "02", "31-DEC-2022", "20-MAR-2023", [("DDD", 9)]),  # the same period again, filed later
    ("2023q3.zip", "03", "30-JUN-2023", "11-AUG-2023", [("  ", 3)]),  # nothing with a usable cusip
    ("2023q4.zip", "01", "30-SEP-2022", "10-NOV-2022", [("ZZZ", 1)]),  # an older period that arrives last
]
WANT = {("01", "AAA", dt.date(2023, 3, 31), "2023q2.zip", 12, 120), ("01", "CCC", dt.date(2023, 3, 31), "2023q2.zip", 1, 10),
        ("02", "DDD", dt.date(2022, 12, 31), "2023q3.zip", 9, 90)}


def deliver(folder, name: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    members = {"SUBMISSION": ["ACCESSION_NUMBER\tFILING_DATE\tSUBMISSIONTYPE\tCIK\tPERIODOFREPORT"], "COVERPAGE": ["ACCESSION_NUMBER\tFILINGMANAGER_NAME"],
               "SUMMARYPAGE": ["ACCESSION_NUMBER\tTABLEVALUETOTAL"],
               "INFOTABLE": ["ACCESSION_NUMBER\tTITLEOFCLASS\tCUSIP\tVALUE\tSSHPRNAMT\tSSHPRNAMTTYPE\tPUTCALL\tINVESTMENTDISCRETION"]}
    for n, (archive, cik, period, filed, held) in enumerate(FILINGS):
        if archive == name:
            unit = 1 if filed.endswith("2023") else 1000
            members["SUBMISSION"].append(f"f{n}\t{filed}\t13F-HR\t{cik}\t{period}")
            members["INFOTABLE"] += [f"f{n}\tCOM\t{cusip}\t{shares * 10 // unit}\t{shares}\tSH\t\tSOLE" for cusip, shares in held]
    with zipfile.ZipFile(folder / name, "w") as archive:
        for member, lines in members.items():
            archive.writestr(f"{member}.tsv", "\n".join(lines) + "\n")


def rows(df) -> set:
    got = [(r.cik, r.cusip, r.periodofreport, r.source_file, r.shares, r.value) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_one_run_or_one_archive_a_batch(spark, tmp_path):
    for name in sorted({f[0] for f in FILINGS}):
        deliver(tmp_path / "in", name)
    assert rows(follow_archives(spark, str(tmp_path / "in"), str(tmp_path / "once"))) == WANT
    assert rows(follow_archives(spark, str(tmp_path / "in"), str(tmp_path / "steps"), archives_per_batch=1)) == WANT


def test_resumed_runs_read_only_new_archives(spark, tmp_path):
    landing, out = tmp_path / "in", str(tmp_path / "out")
    landing.mkdir()
    assert rows(follow_archives(spark, str(landing), out)) == set()
    for name in ("2023q4.zip", "2023q3.zip", "2023q1.zip", "2023q2.zip"):
        deliver(landing, name)
        follow_archives(spark, str(landing), out)
        (landing / name).write_bytes(b"no longer an archive")  # reading it again would fail
    assert rows(current_holdings(spark, out)) == WANT
    deliver(landing / "again", "2023q2.zip")
    assert rows(follow_archives(spark, str(landing), out)) == WANT


def test_archive_tables_are_not_taken_for_small_ones(spark, tmp_path):
    for name in sorted({f[0] for f in FILINGS}):
        deliver(tmp_path, name)
    tables = archive_tables(spark, str(tmp_path))
    plan = clean_holdings(*[tables[name] for name in REPORT_TABLES])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
