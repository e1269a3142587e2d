"""Data-quality reports over the raw bar loads of all four markets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import MARKETS, market as _market
from barscope.operators.audit import classify_loads, quality_counts, rejected_rows, repeated_keys
from barscope.plans.bars import clean_market_bars
from barscope.plans.store import REJECT_SCHEMA, write_rejects
from barscope.session import job_output
from barscope.sources.bars import load_bars
from barscope.sources.schemas import value_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _classified(spark: SparkSession, root: str, name: str) -> DataFrame:
    mkt = _market(name)
    return classify_loads(load_bars(spark, root, mkt), value_columns(mkt.is_us))


def market_rejects(spark: SparkSession, root: str, market: str) -> DataFrame:
    """Refused raw rows of one market: ``market, symbol, date_text, loaded_at, reason``."""
    mkt = _market(market)
    loads = load_bars(spark, root, mkt)
    return rejected_rows(loads, value_columns(mkt.is_us)).select(F.lit(mkt.name).alias("market"), "*")


def bar_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine table of refused raw rows across the four markets, with the reason; returns the stored rows."""
    path = out or job_output(spark, "bar_rejects", root)
    write_rejects(_union([market_rejects(spark, root, name) for name in MARKETS]), path)
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per market counts of raw rows, repeats, superseded loads, bad dates, conflicts and gaps."""
    return _union([
        quality_counts(_classified(spark, root, name)).select(F.lit(name).alias("market"), "*")
        for name in MARKETS
    ])


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw (symbol, session) keys loaded more than once, with row and version counts."""
    frames = []
    for name, mkt in MARKETS.items():
        loads = load_bars(spark, root, mkt)
        keys = repeated_keys(loads, ["date_text", *value_columns(mkt.is_us)])
        frames.append(keys.select(F.lit(name).alias("market"), "*"))
    return _union(frames)


def day_change_consistency(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Clean US bars whose stated day change is more than 0.0001 off 100 x (close / preclose - 1)."""
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("day_change_consistency takes nyse or nasdaq")
    bars = clean_market_bars(spark, root, mkt)
    c, p, pct = F.col("close"), F.col("preclose"), F.col("pctchange")
    # |pct - 100 (c - p) / p| > 0.0001, multiplied through by |p| to stay exact
    off = F.abs(pct * p - (c - p) * F.lit(100)) > F.abs(p) * F.lit(0.0001).cast("decimal(5,4)")
    expected = F.lit(100.0) * (c.cast("double") / p.cast("double") - F.lit(1.0))
    return bars.filter(c.isNotNull() & p.isNotNull() & (p != 0) & pct.isNotNull() & off).select(
        "symbol", "date1", pct.cast("double").alias("pctchange"), expected.alias("expected")
    )
