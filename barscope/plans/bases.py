"""Narrow bases: movers that rest for some sessions, and the side on which price leaves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barscope.markets import MARKETS
from barscope.operators import screens as S
from barscope.operators.indicators import by_symbol
from barscope.plans.bars import market_indicators
from barscope.plans.sinks import union_all

#: Fewer narrow bars in a row are no base.
LEAST_BARS = 3


def unbroken_runs(rows: DataFrame, held: Column, start: Column, least: int) -> DataFrame:
    """``symbol, base_start, base_end, bars, top, bottom`` of the longest runs of bars on which ``held`` is true.

    Sessions that the symbol did not trade don't break a run. Runs of fewer than ``least`` bars are left out, and
    those on whose first bar ``start`` is not true.
    """
    breaks = F.count_if(~held).over(by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = rows.select("symbol", "date1", "close", held.alias("held"), start.alias("start"), breaks.alias("run")).filter("held")
    runs = runs.groupBy("symbol", "run").agg(
        F.min("date1").alias("base_start"), F.max("date1").alias("base_end"), F.count("*").alias("bars"),
        F.max("close").alias("top"), F.min("close").alias("bottom"), F.min_by("start", "date1").alias("start"),
    )
    return runs.filter(F.col("start") & (F.col("bars") >= least)).drop("run", "start")


def ways_out(bases: DataFrame, bars: DataFrame) -> DataFrame:
    """``bases`` with ``outcome`` and ``left_on``: the first later close above the top (up) or below the bottom (down).

    A base that price has not left is ``open``. Both sides are dealt by symbol already, and a symbol has one bar a session.
    """
    later = bars.select(F.col("symbol").alias("of"), "date1", "close")
    left = (F.col("of") == F.col("symbol")) & (F.col("date1") > F.col("base_end")) & ~F.col("close").between(F.col("bottom"), F.col("top"))
    exits = F.min(F.struct("date1", (F.col("close") > F.col("top")).alias("up")))
    found = bases.join(later, left, "left").groupBy(*bases.columns).agg(F.when(F.count("date1") > 0, exits).alias("exit"))
    outcome = F.when(F.col("exit").isNull(), "open").when(F.col("exit.up"), "up").otherwise("down")
    return found.select(*bases.columns, outcome.alias("outcome"), F.col("exit.date1").alias("left_on"))


def narrow_base_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more narrow days that began on a 30, 90 or 180-session mover, and how each one ended."""
    frames = []
    for name, mkt in MARKETS.items():
        ind = market_indicators(spark, root, mkt)
        bases = unbroken_runs(ind, S.narrow_day(), F.col("liquid") & S.combined_universe(mkt.is_us), LEAST_BARS)
        frames.append(ways_out(bases, ind).select(F.lit(name).alias("market"), "*"))
    return union_all(frames).withColumns({c: F.col(c).cast("double") for c in ("top", "bottom")})
