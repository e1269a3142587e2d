"""Monthly summaries of liquid symbols that can be joined over any span of months, bands and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.functions.columns import dec
from barscope.markets import MARKETS
from barscope.operators.screens import above_all
from barscope.plans.bars import market_indicators
from barscope.plans.sinks import union_all
from barscope.session import job_output

#: Upper bounds of the price bands; dearer bars are in ``above100``.
BANDS = (10, 30, 50, 100)

#: Size of a sketch, as a power of two. The standard error of a count is below one percent.
SKETCH_BITS = 14


def monthly_summaries(ind: DataFrame, market: str) -> DataFrame:
    """``market, band, month, bars, symbols, uptrend``: liquid bars and sketches of their different symbols.

    A symbol is in the uptrend sketch if one of its bars closed above its 50- and 150-session averages.
    """
    band = F.lit("above100")
    for bound in reversed(BANDS):
        band = F.when(F.col("close") <= dec(bound), f"under{bound}").otherwise(band)
    rows = ind.filter(F.col("liquid") & F.col("close").isNotNull())
    name = F.concat_ws(":", F.lit(market), "symbol")
    rows = rows.select(band.alias("band"), F.date_format("date1", "yyyy-MM").alias("month"), name.alias("name"), above_all(50, 150).alias("up"))
    return rows.groupBy("band", "month").agg(
        F.count("*").alias("bars"), F.hll_sketch_agg("name", SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg(F.when(F.col("up"), F.col("name")), SKETCH_BITS).alias("uptrend"),
    ).select(F.lit(market).alias("market"), "*")


def cube_of(summaries: DataFrame) -> DataFrame:
    """Counts by market, band and month in all combinations; ``all`` stands for a column that is not grouped by."""
    joined = summaries.cube("market", "band", "month").agg(
        F.sum("bars").alias("bars"), *[F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("symbols", "uptrend")]
    )
    keys = [F.coalesce(c, F.lit("all")).alias(c) for c in ("market", "band", "month")]
    return joined.filter("bars > 0").select(*keys, "bars", "symbols", F.col("uptrend").alias("uptrend_symbols"))


def monthly_breadth_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many symbols were liquid and in an uptrend, by market, price band and month with all subtotals.

    The summaries are stored by month under ``out``; ``cube_of`` any of them needs no bars.
    """
    path = out or job_output(spark, "monthly_breadth", root)
    summaries = union_all([monthly_summaries(market_indicators(spark, root, m), m) for m in MARKETS])
    summaries.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return cube_of(spark.read.schema(summaries.schema).parquet(path))
