"""Exact column arithmetic for screens.

Prices are ``decimal(38,18)``.  Thresholds are compared on exact decimal
values; doubles are produced only for output columns.  Ratio tests are
written as cross-multiplications so that no intermediate quotient is rounded
before the comparison.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value) -> Column:
    """Exact decimal literal (``1.10`` stays 1.10, not a binary double)."""
    return F.lit(Decimal(str(value)))


def as_double(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def ratio_below(num: Column, den: Column, bound) -> Column:
    """``num / den < bound`` without rounding the quotient; NULL when ``den`` is 0 or NULL."""
    b = dec(bound)
    return (
        F.when(den > 0, num < b * den)
        .when(den < 0, num > b * den)
    )


def ratio_above(num: Column, den: Column, bound) -> Column:
    """``num / den > bound`` without rounding the quotient; NULL when ``den`` is 0 or NULL."""
    b = dec(bound)
    return (
        F.when(den > 0, num > b * den)
        .when(den < 0, num < b * den)
    )


def passes(cond: Column) -> Column:
    """A screen test: NULL operands fail."""
    return F.coalesce(cond, F.lit(False))


def label(prefix: str, symbol: Column, replace_marks: bool) -> Column:
    """Watch-list line ``<prefix><symbol>,``; Indian labels turn '&' and '-' into '_'."""
    text = F.concat(F.lit(prefix), symbol, F.lit(","))
    return F.translate(text, "&-", "__") if replace_marks else text


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
