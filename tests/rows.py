"""Builders of small hand-made bar tables for tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from barscope.sources.schemas import INDIA_BARS, US_BARS

D = Decimal
T0 = dt.datetime(2024, 1, 1, 21, 0, 0)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def us_row(symbol, date, close, *, open=None, high=None, low=None, volume=1000, preclose=None,
           pct=None, loaded=T0):
    """One raw US load; open/high/low default to close."""
    o = close if open is None else open
    h = close if high is None else high
    lo = close if low is None else low
    return (symbol, date, d(o), d(h), d(lo), d(close), d(volume), d(preclose), d(pct), loaded)


def india_row(symbol, date1, close, *, isin="IN0000000001", open=None, high=None, low=None,
              volume=1000, lacs=20, pct=None, loaded=T0):
    o = close if open is None else open
    h = close if high is None else high
    lo = close if low is None else low
    return (symbol, isin, date1, d(o), d(h), d(lo), d(close), d(volume), d(lacs), d(pct), loaded)


def us_frame(spark, rows):
    return spark.createDataFrame(rows, US_BARS)


def india_frame(spark, rows):
    return spark.createDataFrame(rows, INDIA_BARS)


def sessions(n: int, start=dt.date(2024, 1, 1)) -> list[dt.date]:
    """n weekdays from ``start``."""
    out, day = [], start
    while len(out) < n:
        if day.weekday() < 5:
            out.append(day)
        day += dt.timedelta(days=1)
    return out
