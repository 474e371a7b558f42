"""Strict typing of raw text values.

Every parser returns null for text it cannot read instead of raising, so a
bad value never aborts a job (Spark 4 runs with ANSI casts, which would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.text import WHITESPACE_CLASS, col_of, strip_ws

_WS = WHITESPACE_CLASS
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Optional sign and ASCII digits, white space allowed around them.

    '007' reads as 7; '3a', '1_0', '2.0', '' and non-ASCII digits read as null,
    as does a value too large for the type.
    """
    c = col_of(c)
    return F.when(
        c.rlike(f"\\A{_WS}*{INTEGER_PATTERN}{_WS}*\\z"),
        strip_ws(c).try_cast(dtype),
    )


def finite(c: Column) -> Column:
    """The number, or null where it is too large for a double."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def parse_decimal(c: Column | str) -> Column:
    """Finite decimal number with optional sign and '.' fraction, as double.

    White space is allowed around it. 'nan', 'inf', '12,5', '1e3', '7kg' and
    numbers beyond the range of doubles read as null.
    """
    c = col_of(c)
    return F.when(
        c.rlike(f"\\A{_WS}*{DECIMAL_PATTERN}{_WS}*\\z"), finite(strip_ws(c).try_cast("double"))
    )


def parse_date(c: Column | str) -> Column:
    """A valid calendar date written exactly as yyyy-MM-dd, else null."""
    c = col_of(c)
    return F.when(c.rlike(f"\\A{DATE_PATTERN}\\z"), c.try_cast("date"))


def non_empty(c: Column | str) -> Column:
    """The text unchanged, or null when it is the empty string."""
    return F.nullif(col_of(c), F.lit(""))
