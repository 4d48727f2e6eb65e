"""The bulk-archive scan: hand-built zips with odd rows read into typed report tables."""

from __future__ import annotations

import zipfile

from mirrorfolio.sources.archives import archive_tables, list_archives, scan_report_table

# All rows below are made up for the test.
SUBMISSION = (
    "ACCESSION_NUMBER\tFILING_DATE\tSUBMISSIONTYPE\tCIK\tPERIODOFREPORT\n"
    "0000000001-23-000001\t14-FEB-2023\t13F-HR\t0000001234\t31-DEC-2022\n"
    "0000000001-23-000002\t\t13F-HR/A \t0000001234\t31-DEC-2022\n"
)
# Lower-case header names, an extra column, a column left out, quoted values with a tab, a quote
# and a line break, non-ASCII letters, a leading space and leading zeros, and a bad number.
INFOTABLE = (
    "accession_number\tinfotable_sk\tnameofissuer\ttitleofclass\tcusip\tvalue\tsshprnamt\tsshprnamttype\tputcall\tinvestmentdiscretion\n"
    "0000000001-23-000001\t1\tACME CORP\tCOM\t000123AB1\t1500\t100\tSH\t\tSOLE\n"
    '0000000001-23-000001\t2\t"TAB\tAND ""QUOTE"" CO"\tCOM\t 00999X10\t12\t7\tSH\tPut\tSOLE\n'
    '0000000001-23-000001\t3\t"SOCIÉTÉ\nGÉNÉRALE"\tcom\t001234567\tn/a\t-5\tsh\t\tDFND\n'
)
SUMMARYPAGE = (
    "ACCESSION_NUMBER\tTABLEENTRYTOTAL\tTABLEVALUETOTAL\tISCONFIDENTIALOMITTED\n"
    "0000000001-23-000001\t3\t1512.5\tN\n"
)
COVERPAGE = (
    "ACCESSION_NUMBER\tREPORTCALENDARORQUARTER\tFILINGMANAGER_NAME\n"
    "0000000001-23-000001\t31-DEC-2022\t  Acme Capital \n"
)


def _make_archive(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("utf-8"))


def _archives(tmp_path):
    root = tmp_path / "archives"
    (root / "2023").mkdir(parents=True)
    _make_archive(root / "2023" / "2023q1_form13f.zip", {
        "2023q1/nested/SUBMISSION.tsv": SUBMISSION,
        "2023q1/INFOTABLE.tsv": INFOTABLE,
        "SUMMARYPAGE.tsv": SUMMARYPAGE,
        "2023q1/COVERPAGE.tsv": COVERPAGE,
        "2023q1/readme.txt": "not a table\n",
    })
    # An archive of notices only: header-only members and no holding lines.
    _make_archive(root / "2023q2_form13f.zip", {
        "SUBMISSION.tsv": "ACCESSION_NUMBER\tFILING_DATE\tSUBMISSIONTYPE\tCIK\tPERIODOFREPORT\n"
                          "0000000002-23-000001\t15-MAY-2023\t13F-NT\t0000009999\t31-MAR-2023\n",
        "INFOTABLE.tsv": INFOTABLE.splitlines()[0] + "\n",
        "SUMMARYPAGE.tsv": SUMMARYPAGE.splitlines()[0] + "\n",
        "COVERPAGE.tsv": COVERPAGE.splitlines()[0] + "\n",
    })
    (root / "notes.txt").write_text("ignored")
    return str(root)


def test_archives_are_listed_recursively_without_other_files(spark, tmp_path):
    root = _archives(tmp_path)
    paths = sorted(r.path.rsplit("/", 1)[-1] for r in list_archives(spark, root).collect())
    assert paths == ["2023q1_form13f.zip", "2023q2_form13f.zip"]


def test_submissions_keep_text_ids_and_their_archive(spark, tmp_path):
    subs = scan_report_table(spark, _archives(tmp_path), "filing_submissions")
    assert subs.columns == ["accession_number", "cik", "submissiontype", "filing_date", "periodofreport", "source_file"]
    rows = {r.accession_number: r for r in subs.collect()}
    assert rows["0000000001-23-000001"].cik == "0000001234"
    assert rows["0000000001-23-000002"].filing_date is None
    assert rows["0000000001-23-000002"].submissiontype == "13F-HR/A "
    assert rows["0000000002-23-000001"].source_file == "2023q2_form13f.zip"


def test_lines_are_typed_and_quoted_text_survives(spark, tmp_path):
    lines = scan_report_table(spark, _archives(tmp_path), "filing_lines")
    assert dict(lines.dtypes) == {
        "accession_number": "string", "nameofissuer": "string", "titleofclass": "string", "cusip": "string",
        "value": "bigint", "sshprnamt": "bigint", "sshprnamttype": "string", "putcall": "string",
        "investmentdiscretion": "string", "othermanager": "string",
    }
    rows = sorted(lines.collect(), key=lambda r: r.cusip)
    assert [r.cusip for r in rows] == [" 00999X10", "000123AB1", "001234567"]
    odd, plain, foreign = rows
    assert odd.nameofissuer == 'TAB\tAND "QUOTE" CO' and odd.putcall == "Put" and odd.value == 12
    assert plain.value == 1500 and plain.putcall is None and plain.othermanager is None
    assert foreign.nameofissuer == "SOCIÉTÉ\nGÉNÉRALE" and foreign.value is None and foreign.sshprnamt == -5


def test_all_four_tables_and_header_only_members(spark, tmp_path):
    tables = archive_tables(spark, _archives(tmp_path))
    counts = {name: df.count() for name, df in tables.items()}
    assert counts == {"filing_submissions": 3, "filing_covers": 1, "filing_summaries": 1, "filing_lines": 3}
    summary = tables["filing_summaries"].first()
    assert summary.tablevaluetotal == 1512.5 and summary.tableentrytotal == 3
    assert tables["filing_covers"].first().filingmanager_name == "  Acme Capital "
