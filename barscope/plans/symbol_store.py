"""Clean bars stored by symbol, so that indicators need neither cleaning nor a shuffle again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import MARKETS, market as _market
from barscope.operators.indicators import HIGH_LOW_SPANS, MA_SPANS, indicators
from barscope.plans.bars import clean_market_bars
from barscope.plans.sinks import union_all
from barscope.session import job_output

#: Files of a market's table, each with all bars of its symbols. Choose it so that one fits a task.
BUCKETS = 64


def store_by_symbol(bars: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Write clean bars to the catalog table ``table`` under ``path``, in buckets by symbol, sorted by session."""
    rows = bars.repartition(buckets, "symbol")  # dealt like the buckets: one file for each
    rows.write.bucketBy(buckets, "symbol").sortBy("symbol", "date1").option("path", path).mode("overwrite").saveAsTable(table)


def stored_indicators(spark: SparkSession, table: str, market: str) -> DataFrame:
    """All indicators of a table written by ``store_by_symbol``; the windows work on its buckets as they are."""
    return indicators(spark.table(table), market)


def bars_by_symbol(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Store each market's clean bars by symbol, and return all averages and ranges worked out from there."""
    frames = []
    for name in MARKETS:
        table = f"barscope_{name}_bars_{uuid.uuid4().hex}"
        store_by_symbol(clean_market_bars(spark, root, name), table, f"{job_output(spark, 'bars_by_symbol', root)}/{table}", buckets)
        columns = [*[f"ma{n}" for n in MA_SPANS], "adr", *[f"pct{n}d" for n in HIGH_LOW_SPANS]]
        ind = stored_indicators(spark, table, _market(name))
        frames.append(ind.select(F.lit(name).alias("market"), "symbol", "date1", *[F.col(c).cast("double").alias(c) for c in columns]))
    return union_all(frames)
