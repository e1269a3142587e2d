"""What led each session, and how many symbols stood at the high or low of their year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barscope.markets import MARKETS
from barscope.plans.bars import market_indicators
from barscope.plans.sinks import union_all

#: Symbols that are listed for each session.
LEADERS = 10

#: A bar's year: from the same day a year before to the bar itself, in days, however many it traded on.
YEAR = "over (partition by symbol order by date1 range between interval '1' year preceding and current row)"


def leading_symbols(ind: DataFrame, k: int = LEADERS) -> DataFrame:
    """``date1, rank, symbol, label, pctchange, times``: the ``k`` liquid symbols that rose most, for each session.

    Of equal changes the symbol first in code-point order goes first. ``times`` counts the sessions up to this one
    with the symbol among the ``k``. Every task keeps at most ``k`` rows a session before the shuffle.
    """
    rows = ind.filter(F.col("liquid") & F.col("pctchange").isNotNull()).select("date1", "symbol", "label", "pctchange")
    order = Window.partitionBy("date1").orderBy(F.desc("pctchange"), "symbol")
    leaders = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    times = F.count("*").over(Window.partitionBy("symbol").orderBy("date1"))
    return leaders.select("date1", "rank", "symbol", "label", F.col("pctchange").cast("double").alias("pctchange"), times.alias("times"))


def session_leaders(spark: SparkSession, root: str, k: int = LEADERS) -> DataFrame:
    """The strongest liquid symbols of every session in each market, in order, and how often each has led."""
    return union_all([leading_symbols(market_indicators(spark, root, m), k).select(F.lit(m).alias("market"), "*") for m in MARKETS])


def yearly_extremes(ind: DataFrame) -> DataFrame:
    """``date1, measured, highs, lows``: liquid symbols with a year of history, and those that closed beyond all of it.

    Halts don't stretch a year. A close equal to an earlier one is no new high or low.
    """
    # Closes are compared by their rank within the symbol, a number that a long frame compares quickly. Of equal closes
    # the earliest bar counts, so the extreme is the bar itself only if it stands alone.
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("date1")).cast("long")
    rank = F.shiftleft(F.dense_rank().over(Window.partitionBy("symbol").orderBy("close")).cast("long"), 32)
    rows = ind.select(
        "symbol", "date1", "liquid", F.col("close").isNotNull().alias("closed"),
        F.when(F.col("close").isNotNull(), rank - place).alias("up"), F.when(F.col("close").isNotNull(), rank + place).alias("down"),
    )
    rows = rows.select(
        "date1", "liquid", "closed",
        (F.min("date1").over(Window.partitionBy("symbol").orderBy("date1")) <= F.add_months("date1", -12)).alias("old"),
        (F.expr(f"max(up) {YEAR}") == F.col("up")).alias("high"),
        (F.expr(f"min(down) {YEAR}") == F.col("down")).alias("low"),
    )
    # a bar that is both has no other close in its year
    measured = F.col("liquid") & F.col("closed") & F.col("old") & ~(F.col("high") & F.col("low"))
    return rows.groupBy("date1").agg(
        F.count_if(measured).alias("measured"), F.count_if(measured & F.col("high")).alias("highs"), F.count_if(measured & F.col("low")).alias("lows")
    )


def yearly_high_low_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Liquid symbols at a new 52-week high or low in every session of every market."""
    return union_all([yearly_extremes(market_indicators(spark, root, m)).select(F.lit(m).alias("market"), "*") for m in MARKETS])
