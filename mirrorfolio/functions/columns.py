"""Column expressions shared by the operators. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report dates in the bulk archives look like 31-MAR-2023; one-digit days and any month case occur.
REPORT_DATE_FORMAT = "d-MMM-yyyy"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c: str | Column) -> Column:
    """Parse day-MON-year text to a date; blank, N/A, impossible and other formats give null."""
    text = col_of(c)
    return F.try_to_date(F.when(text.rlike("^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"), text), REPORT_DATE_FORMAT)


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (tabs and Unicode spaces too, unlike ``trim``)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normalize_ticker(c: str | Column) -> Column:
    """Join-key form of a ticker.

    White space is removed everywhere, letters are upper-cased, each of ``/ . _`` becomes ``-``,
    runs of ``-`` collapse into one and leading or trailing ``-`` go; an empty result is null.
    ``' brk.b '`` gives ``BRK-B``, ``'a__/b'`` gives ``A-B`` and ``'--'`` gives null. The rule is
    idempotent. Most tickers are capital letters only and stay as they are after one look.
    """
    s = F.regexp_replace(col_of(c), r"(?U)\s", "")
    s = F.translate(F.upper(s), "/._", "---")
    s = F.regexp_replace(s, "-+", "-")
    s = F.regexp_replace(s, "^-|-$", "")
    return F.when(col_of(c).rlike(r"^[A-Z0-9]+\z"), col_of(c)).when(s != "", s)


def clean_upper(c: str | Column) -> Column:
    """Surrounding white space removed and letters upper-cased; empty text becomes null.

    Most identifiers are capital letters and digits only and stay as they are after one look.
    """
    s = F.upper(strip_ws(c))
    return F.when(col_of(c).rlike(r"^[A-Z0-9]+\z"), col_of(c)).when(s != "", s)


def decimal_number(c: str | Column) -> Column:
    """Text in decimal or scientific notation as a double; any other text (``12d``, ``0x1p3``) is null."""
    text = F.trim(col_of(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast("double")


def finite_or_null(c: str | Column) -> Column:
    """A double with NaN and infinities turned into null."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def flag(c: str | Column) -> Column:
    """True for 1, TRUE, T, Y and YES in any case, false for everything else, null included."""
    return F.coalesce(F.upper(strip_ws(col_of(c).cast("string"))).isin("1", "TRUE", "T", "Y", "YES"), F.lit(False))


def positive(c: str | Column) -> Column:
    """True only for a finite number above zero (NaN and null are not positive)."""
    x = finite_or_null(c)
    return F.coalesce(x > 0, F.lit(False))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either is null or the denominator is zero."""
    return F.try_divide(col_of(num), F.when(col_of(den) != 0, col_of(den)))
