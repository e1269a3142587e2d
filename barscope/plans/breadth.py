"""Breadth reports: one snapshot date, or every session of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barscope.markets import as_date, market as _market
from barscope.operators.breadth import breadth_by_date, breadth_row
from barscope.plans.bars import market_indicators
from barscope.plans.screening import liquid_snapshot
from barscope.plans.sinks import union_all, write_report
from barscope.session import job_output


def us_market_breadth(spark: SparkSession, root: str, market: str = "nyse", as_of=None, out: str | None = None) -> DataFrame:
    """Counts over a US liquid snapshot: priced over 5, stacked above-average flags, full uptrend.

    Written as a one-row CSV report; returns the row as written.
    """
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("us_market_breadth takes nyse or nasdaq")
    day = as_date(as_of, mkt.default_as_of)
    row = breadth_row(liquid_snapshot(spark, root, mkt, day), mkt.name, day, True)
    path = out or job_output(spark, f"breadth_{mkt.name}", root)
    write_report(row, path)
    return spark.read.schema(row.schema).option("header", True).csv(path)


def india_market_breadth(spark: SparkSession, root: str, market: str = "bse", as_of=None) -> DataFrame:
    """Counts over an Indian liquid snapshot: priced over 5, above each single average."""
    mkt = _market(market)
    if mkt.is_us:
        raise ValueError("india_market_breadth takes bse or nse")
    day = as_date(as_of, mkt.default_as_of)
    return breadth_row(liquid_snapshot(spark, root, mkt, day), mkt.name, day, False)


def market_breadth_history(spark: SparkSession, root: str) -> DataFrame:
    """US breadth for every session date of NYSE and NASDAQ, from one indicator pass each."""
    return union_all([
        breadth_by_date(market_indicators(spark, root, name), name) for name in ("nyse", "nasdaq")
    ])


def india_breadth_history(spark: SparkSession, root: str) -> DataFrame:
    """Indian breadth for every session date of BSE and NSE, from one indicator pass each."""
    return union_all([
        breadth_by_date(market_indicators(spark, root, name), name, is_us=False) for name in ("bse", "nse")
    ])
