"""Two-session candle patterns over consecutive market sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barscope.operators import screens as S


def session_calendar(bars: DataFrame) -> DataFrame:
    """``date1, prev_session``: each distinct session date and the market's session before it.

    The calendar holds one row per trading date (a few hundred per year), so
    ordering it in a single partition and broadcasting it are bounded by the
    length of the date range, not by the number of symbols or loads.
    """
    days = bars.select("date1").distinct()
    return days.select("date1", F.lag("date1").over(Window.orderBy("date1")).alias("prev_session"))


def consecutive_patterns(ind: DataFrame, calendar: DataFrame) -> DataFrame:
    """``date1, label`` where a symbol's bar and its bar on the previous market session form the pattern.

    ``ind`` carries each bar's previous bar of the same symbol (``prev_*``);
    the pair counts only if that bar lies on the market's previous session,
    so a symbol absent that day drops out for the date.
    """
    cal = F.broadcast(calendar.withColumnRenamed("date1", "_d"))
    return (
        ind.join(cal, F.col("date1") == F.col("_d"))
        .filter(
            (F.col("prev_date1") == F.col("prev_session"))
            & F.col("liquid")
            & F.coalesce(F.col("prev_liquid"), F.lit(False))
            & S.two_session(F.col("open"), F.col("close"), F.col("adr"), F.col("prev_open"), F.col("prev_close"))
            & F.col("label").isNotNull()
        )
        .select("date1", "label")
        .distinct()
    )
