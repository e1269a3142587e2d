"""Price history without the jumps that share splits leave in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ("open", "high", "low", "close")

#: A split multiplies the price by this much or more, or by this much or less. Smaller steps are trading.
LEAST_UP, LEAST_DOWN = 1.4, 0.7


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Clean bars with ``adj_open, adj_high, adj_low, adj_close, adj_volume, split``, in today's shares, as doubles.

    A bar's stated day change rests on the previous close in the bar's own shares. Where that is not the close
    that the previous bar has, and the closes around the bar moved as far, the shares were split: ``split`` is the
    ratio of the two, NULL on all other bars. Prices are multiplied by the splits of all later bars and the
    volume is divided by them. Bars without a positive close are adjusted, but show no split.
    """
    closes = "ignore nulls over (partition by symbol order by date1)"
    rows = bars.select("*", F.when(F.col("close") > 0, F.col("close").cast("double")).alias("_close"))
    stated = F.try_divide(F.col("_close"), 1 + F.col("pctchange").cast("double") / 100)
    rows = rows.select(
        "*",
        F.try_divide(stated, F.expr(f"lag(_close) {closes}")).alias("_step"),
        F.try_divide(F.expr(f"lead(_close) {closes}"), F.expr(f"lag(_close, 2) {closes}")).alias("_around"),
    )
    moves = F.col("_step"), F.coalesce("_around", "_step")
    split = (F.least(*moves) >= LEAST_UP) | ((F.least(*moves) > 0) & (F.greatest(*moves) <= LEAST_DOWN))
    # backwards, so that the frame grows by a row at a time
    later = Window.partitionBy("symbol").orderBy(F.desc("date1")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("split", F.when(split, F.col("_step")))
    rows = rows.withColumn("_factor", F.coalesce(F.product("split").over(later), F.lit(1.0)))
    return rows.select(
        *bars.columns,
        *[(F.col(c).cast("double") * F.col("_factor")).alias(f"adj_{c}") for c in PRICES],
        (F.col("volume").cast("double") / F.col("_factor")).alias("adj_volume"),
        "split",
    )
