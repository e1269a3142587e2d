"""Clean bars and indicator tables of one market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import Market, market as _market
from barscope.operators.cleaning import clean_bars
from barscope.operators.indicators import HIGH_LOW_SPANS, MA_SPANS, drawdown, indicators, within_reach
from barscope.sources.bars import load_bars
from barscope.sources.schemas import value_columns


def clean_market_bars(spark: SparkSession, root: str, mkt: Market | str,
                      as_of: dt.date | None = None) -> DataFrame:
    """Clean bars of ``mkt`` (sessions up to ``as_of`` when given)."""
    mkt = _market(mkt)
    return clean_bars(load_bars(spark, root, mkt, as_of), value_columns(mkt.is_us))


def market_indicators(spark: SparkSession, root: str, mkt: Market | str,
                      as_of: dt.date | None = None, since: dt.date | None = None) -> DataFrame:
    """Indicators of every clean bar of ``mkt`` (sessions up to ``as_of`` when given).

    With ``since``, only those of sessions from then on are right; most earlier bars are left out.
    """
    mkt = _market(mkt)
    bars = clean_market_bars(spark, root, mkt, as_of)
    return indicators(bars if since is None else within_reach(bars, since), mkt)


def _dbl(name: str):
    return F.col(name).cast("double").alias(name)


def clean_us_bars(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """One valid bar per (symbol, session) of a US market, latest load kept."""
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("clean_us_bars takes nyse or nasdaq")
    return clean_market_bars(spark, root, mkt)


def clean_india_bars(spark: SparkSession, root: str, market: str = "bse") -> DataFrame:
    """One bar per (symbol, session) of an Indian market, latest load kept."""
    mkt = _market(market)
    if mkt.is_us:
        raise ValueError("clean_india_bars takes bse or nse")
    return clean_market_bars(spark, root, mkt)


def moving_averages(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Trailing 10/20/50/150-session means of close, rounded to 2 places."""
    ind = market_indicators(spark, root, market)
    return ind.select("symbol", "date1", *[_dbl(f"ma{n}") for n in MA_SPANS])


def volume_liquidity(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """10-session average volume, 90-session volume sum and dollar volume (US)."""
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("volume_liquidity takes nyse or nasdaq")
    ind = market_indicators(spark, root, mkt)
    return ind.select("symbol", "date1", _dbl("volume_ma10"), _dbl("volume_sum90"), _dbl("dollar_volume"))


def india_turnover_average(spark: SparkSession, root: str, market: str = "bse") -> DataFrame:
    """20-session mean turnover in lakhs and 10-session average volume (India)."""
    mkt = _market(market)
    if mkt.is_us:
        raise ValueError("india_turnover_average takes bse or nse")
    ind = market_indicators(spark, root, mkt)
    return ind.select("symbol", "date1", _dbl("ma20lacs"), _dbl("volume_ma10"))


def average_daily_range(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Day range ratio, its 20-session sum and the average daily range percent."""
    ind = market_indicators(spark, root, market)
    return ind.select("symbol", "date1", _dbl("range"), _dbl("avg_range"), _dbl("adr"))


def trailing_high_low(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Lowest and highest close over the trailing 10..180 sessions, exact."""
    ind = market_indicators(spark, root, market)
    cols = []
    for n in HIGH_LOW_SPANS:
        cols += [f"min{n}", f"max{n}"]
    return ind.select("symbol", "date1", *cols)


def range_percentages(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Percent spread between trailing high and low close over 10..180 sessions."""
    ind = market_indicators(spark, root, market)
    return ind.select("symbol", "date1", *[_dbl(f"pct{n}d") for n in HIGH_LOW_SPANS])


def drawdown_from_high(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Percent distance of close below its trailing 30/90/180-session high."""
    ind = market_indicators(spark, root, market)
    return ind.select("symbol", "date1", *[drawdown(n).alias(f"drawdown{n}") for n in (30, 90, 180)])


def above_average_flags(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """1 where close is above its 10/20/50/150-session moving average, else 0."""
    ind = market_indicators(spark, root, market)
    return ind.select("symbol", "date1", *[f"above{n}" for n in MA_SPANS])


def watchlist_labels(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """Watch-list label of every symbol of a market."""
    from barscope.functions.columns import label

    mkt = _market(market)
    symbols = clean_market_bars(spark, root, mkt).select("symbol").distinct()
    return symbols.select(
        F.lit(mkt.name).alias("market"),
        "symbol",
        label(mkt.prefix, F.col("symbol"), replace_marks=not mkt.is_us).alias("label"),
    )
