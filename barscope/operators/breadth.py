"""Market-breadth counts: how many liquid symbols sit above their averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.columns import dec
from barscope.operators import screens as S


def _count(cond: Column, gate: Column | None) -> Column:
    return F.count_if(cond if gate is None else gate & cond)


def us_counts(gate: Column | None = None) -> list[Column]:
    """US breadth: close > 5 and stacked above-average flags, plus the full-uptrend count."""
    return [
        _count(F.col("close") > dec(5), gate).alias("total"),
        _count(S.above_all(10, 20, 50, 150), gate).alias("above_10_20_50_150"),
        _count(S.above_all(20, 50, 150), gate).alias("above_20_50_150"),
        _count(S.above_all(50, 150), gate).alias("above_50_150"),
        _count(S.full_uptrend(), gate).alias("full_uptrend"),
    ]


def india_counts(gate: Column | None = None) -> list[Column]:
    """India breadth: close > 5 and each single above-average flag."""
    return [
        _count(F.col("close") > dec(5), gate).alias("total"),
        *[_count(F.col(f"above{n}") == 1, gate).alias(f"above{n}") for n in (10, 20, 50)],
    ]


def breadth_row(snap: DataFrame, market: str, as_of, is_us: bool) -> DataFrame:
    """One row of counts over a snapshot (zeros when it is empty)."""
    counts = us_counts() if is_us else india_counts()
    return snap.agg(*counts).select(F.lit(market).alias("market"), F.lit(as_of).alias("as_of"), "*")


def breadth_by_date(ind: DataFrame, market: str, is_us: bool = True) -> DataFrame:
    """Breadth of every session date of an indicator table, gate applied per row.

    Grouping all clean rows by date (not just gated ones) gives every session
    with a clean bar a row, zeros included; the partial aggregation runs
    map-side, so the shuffle carries one small row per date and task.
    """
    counts = us_counts(F.col("liquid")) if is_us else india_counts(F.col("liquid"))
    return ind.groupBy("date1").agg(*counts).select(
        F.lit(market).alias("market"), "*"
    )
