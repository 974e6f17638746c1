"""Scalar column functions.

Everything here compiles to JVM expressions inside whole-stage code generation;
there is no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Leading or trailing white space (Java \s: space, tab, line breaks, form feed).
EDGE_WHITE_SPACE = r"^\s+|\s+\z"
# A plain decimal number: optional sign, digits, optional point followed by digits.
# Patterns end in \z so that a trailing line break is not silently accepted.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer part of a decimal number, with its sign.
SIGNED_INTEGER_PART = r"^([+-]?[0-9]+)"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(col: ColumnLike, text: str) -> Column:
    """True when ``col`` contains ``text`` as a substring, ignoring case.

    ``text`` is literal: ``%`` and ``_`` are ordinary characters, unlike in LIKE.
    An empty ``text`` matches every non-NULL value.
    """
    return F.instr(F.lower(_col(col)), F.lower(F.lit(text))) > 0


def ratio(num: ColumnLike, den: ColumnLike, scale: float | None = 100.0) -> Column:
    """``num / den * scale`` as a double, dividing first; NULL for a zero or NULL operand."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if scale is None else q * F.lit(float(scale))


def to_bigint(col: ColumnLike) -> Column:
    """64-bit integer; fractional numbers are truncated toward zero."""
    return _col(col).cast("bigint")


def month_start(ts: ColumnLike) -> Column:
    """First day of the calendar month of a date or zone-less timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_index(start: ColumnLike, ts: ColumnLike) -> Column:
    """Calendar-month period counted from 1: ``12 * year_diff + month_diff + 1``.

    31 December to 1 January is period 2; NULL if either side is NULL.
    """
    s, t = _col(start), _col(ts)
    return (
        (F.year(t) - F.year(s)) * F.lit(12) + (F.month(t) - F.month(s)) + F.lit(1)
    ).cast("bigint")


def trim_blank(col: ColumnLike) -> Column:
    """Removes leading and trailing white space."""
    return F.regexp_replace(_col(col), EDGE_WHITE_SPACE, "")


def fold_text(col: ColumnLike) -> Column:
    """Trimmed and lower-cased text, for comparing re-typed product descriptions."""
    return F.lower(trim_blank(col))


def parse_doses(text: ColumnLike) -> Column:
    """Doses from report text.

    Edge white space is trimmed; a decimal number is truncated toward zero;
    anything else (blank, ``n/a``) is NULL.
    """
    t = trim_blank(text)
    return F.when(
        t.rlike(DECIMAL_NUMBER),
        F.regexp_extract(t, SIGNED_INTEGER_PART, 1).try_cast("bigint"),
    )


def dose_text_form(text: ColumnLike) -> Column:
    """Which form a dose text takes: null, blank, integer, decimal, padded or other."""
    t = _col(text)
    stripped = F.regexp_replace(t, r"^[ \t]+|[ \t]+\z", "")
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(r"^[ \t]*\z"), F.lit("blank"))
        .when(t.rlike(r"^[0-9]+\z"), F.lit("integer"))
        .when(t.rlike(r"^[0-9]+\.[0-9]+\z"), F.lit("decimal"))
        .when(stripped.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.lit("padded"))
        .otherwise(F.lit("other"))
    )
