"""Listings over the whole history: missing sessions, and companies listed on both Indian exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barscope.markets import MARKETS
from barscope.operators.indicators import by_symbol
from barscope.plans.bars import clean_market_bars
from barscope.plans.sinks import union_all
from barscope.session import shared_dir


def missing_runs(bars: DataFrame) -> DataFrame:
    """``symbol, gap_start, gap_end, missing``: unbroken runs of sessions without a bar of the symbol.

    The market's calendar (a row per session) numbers the sessions, so a gap shows as a jump
    between two neighbouring bars and no missing session has to be generated.
    """
    order = Window.orderBy("day")
    days = bars.select(F.col("date1").alias("day")).distinct()
    calendar = days.select(
        "day", F.row_number().over(order).cast("long").alias("number"),
        F.lag("day").over(order).alias("day_before"), F.lead("day").over(order).alias("day_after"),
    )
    placed = bars.select("symbol", "date1").join(F.broadcast(calendar), F.col("date1") == F.col("day"))
    return placed.select(
        "symbol", F.lag("day_after").over(by_symbol()).alias("gap_start"), F.col("day_before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(by_symbol()) - 1).alias("missing"),
    ).filter("missing > 0")


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing sessions of every symbol, between its first and last clean bar, in all markets."""
    return union_all([
        missing_runs(clean_market_bars(spark, root, name)).select(F.lit(name).alias("market"), "*") for name in MARKETS
    ])


def linked_listings(bars: DataFrame) -> DataFrame:
    """Listings (market, symbol) of ``bars`` with their company: those joined by a chain of shared ISINs.

    Each round hands the smallest ISIN known on to all listings with the same ISIN, then to all
    ISINs of a listing. The rounds end after the longest chain of changed ISINs, a few at most.
    """
    shared_dir(bars.sparkSession)
    # bars without an ISIN link nothing but their own listing
    by_isin = Window.partitionBy("isin", F.when(F.col("isin").isNull(), F.struct("market", "symbol")))
    by_listing = Window.partitionBy("market", "symbol")
    spans = bars.groupBy("market", "symbol", "isin").agg(F.min("date1").alias("first"), F.max("date1").alias("last"))
    isin = F.when(F.col("isin") != "", F.col("isin"))
    known = spans.withColumn("isin", isin).withColumn("company", isin).checkpoint()
    while True:
        found = known.withColumn("found", F.min("company").over(by_isin)).withColumn("found", F.min("found").over(by_listing)).checkpoint()
        known = found.drop("company").withColumnRenamed("found", "company")
        if found.filter(~F.col("found").eqNullSafe(F.col("company"))).isEmpty():
            break
    listings = known.groupBy("market", "symbol", "company").agg(
        F.min("first").alias("first_session"), F.max("last").alias("last_session")
    )
    alone = F.when(F.col("company").isNull(), F.struct("market", "symbol"))
    return listings.select(
        "market", "symbol", "company", F.count("*").over(Window.partitionBy("company", alone)).alias("listings"),
        "first_session", "last_session",
    )


def india_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """BSE and NSE listings of each Indian company, linked by ISIN over the whole history."""
    return linked_listings(union_all([
        clean_market_bars(spark, root, name).select(F.lit(name).alias("market"), "symbol", "isin", "date1")
        for name in ("bse", "nse")
    ]))
