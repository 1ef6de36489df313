"""Integer time arithmetic on Unix seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(col: str, width: int) -> Column:
    """``floor(col / width)`` computed exactly on 64-bit integers, for any value without overflow."""
    w = f"CAST({int(width)} AS BIGINT)"
    return F.expr(f"(`{col}` div {w}) - CASE WHEN `{col}` % {w} < 0 THEN 1 ELSE 0 END")


# Dates are held as 32-bit days since 1970-01-01.
_FIRST_DAY, _LAST_DAY = -(2**31), 2**31 - 1
_LONG_MAX = 9223372036854775807


def utc_day(col: str) -> Column:
    """UTC calendar date of a Unix-seconds column; null for null or for times over five million years away."""
    days = floor_div(col, 86400)
    return F.when(days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days.cast("int")))


def plus(a: Column, b: Column) -> Column:
    """``a + b`` for a non-negative ``b``, saturating at the largest 64-bit value instead of overflowing.

    Times may be any 64-bit value; "more than ``gap`` after" an anchor near the
    top of the range then correctly matches nothing.
    """
    return F.coalesce(F.try_add(a, b), F.lit(_LONG_MAX).cast("long"))


def floor_to(col: str, width: int) -> Column:
    """``col`` rounded down to a multiple of ``width`` seconds (the smallest 64-bit value if that is below it)."""
    return F.coalesce(F.try_multiply(floor_div(col, width), F.lit(int(width)).cast("long")), F.lit(-_LONG_MAX - 1).cast("long"))
