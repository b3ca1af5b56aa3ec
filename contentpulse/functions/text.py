"""Lenient and strict parsing of text cells into typed values.

Landing tables keep every cell as text. These helpers turn text into numbers and
timestamps with plain Spark expressions (no Python per row), so they stay inside
whole-stage code generation and never fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space characters stripped from both ends of a cell: the Unicode
# White_Space set plus the ASCII information separators (U+001C..U+001F), which
# common CSV tooling also treats as white space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A whole number in digits, optionally with a fraction made only of zeros (12, -3, 12.0).
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
# The one accepted timestamp layout.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space from both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(col_of(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_missing(c: Column | str) -> Column:
    """A cell is missing when it is null or the empty string."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def default_if_missing(c: Column | str, default: str) -> Column:
    c = col_of(c)
    return F.when(is_missing(c), F.lit(default)).otherwise(c)


def integer_part_of_stripped(t: Column) -> Column:
    """Integer part of already stripped text that is a decimal number, else null.

    `t` should be a column reference: it is read more than once.
    """
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    return F.when(
        t.rlike(DECIMAL_PATTERN),
        F.coalesce(whole.try_cast("bigint"), F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint"))),
    )


def integer_part(c: Column | str) -> Column:
    """Integer part (truncated toward zero) of a decimal-number cell, else null.

    Surrounding white space is ignored; '12.7' gives 12, '-3.9' gives -3, '.5' gives 0.
    Values outside the bigint range give null.
    """
    return integer_part_of_stripped(strip_ws(c))


def strict_whole_number(c: Column | str) -> Column:
    """True when the cell is a whole number in digits (optional sign, optional zero fraction)."""
    return F.coalesce(col_of(c).rlike(WHOLE_PATTERN), F.lit(False))


def timestamp_of_stripped(t: Column) -> Column:
    """TIMESTAMP_NTZ of text shaped exactly 'yyyy-MM-dd HH:mm:ss' that names a real time, else null.

    The cast validates the calendar (no 2026-02-30, hour 24 or second 60) and
    involves no time zone; the shape check keeps it from accepting other layouts.
    """
    return F.when(
        t.rlike(TIMESTAMP_PATTERN) & ~t.startswith("0000"), t.try_cast("timestamp_ntz")
    )


def parse_timestamp(c: Column | str, strip: bool = True) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' naming a real calendar time into TIMESTAMP_NTZ, else null."""
    return timestamp_of_stripped(strip_ws(c) if strip else col_of(c))


def staged(df: DataFrame, **columns: Column) -> DataFrame:
    """Add intermediate columns in their own projection.

    A value used several times by later expressions is then computed once per
    row: Spark does not merge a projection into the next one when that would
    repeat a non-trivial expression.
    """
    return df.select("*", *[c.alias(name) for name, c in columns.items()])


def path_date(src_file: Column | str, key: str) -> Column:
    """Date named in a landing path such as 'events/dt=2026-03-07/part-012.csv' (key 'dt')."""
    return F.try_to_date(
        F.regexp_extract(col_of(src_file), key + r"=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"
    )
