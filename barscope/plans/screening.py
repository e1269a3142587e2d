"""Liquid snapshots and the screens run on them.

A snapshot is the indicator row of every symbol on one session date that
passes the market's liquidity gate.  Indicators are computed over the clean
history up to that date only: the date filter is applied to the raw rows
(and reaches the Parquet scan), since trailing frames never look forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import INDIA_PREV, Market, as_date, market as _market
from barscope.operators import screens as S
from barscope.operators.indicators import drawdown
from barscope.plans.bars import market_indicators
from barscope.sources.bars import table_path
from barscope.sources.shares import load_outstanding

US_SNAPSHOT_COLUMNS = [
    "symbol", "date1", "close", "ma10", "ma20", "ma50", "ma150", "dollar_volume", "adr",
    "pct15d", "pct30d", "pct90d", "pct180d", "drawdown30", "label",
]
INDIA_SNAPSHOT_COLUMNS = [
    "symbol", "isin", "date1", "open", "close", "pctchange", "ma10", "ma150", "ma20lacs", "adr",
    "pct15d", "pct30d", "pct90d", "pct180d", "label",
]


def snapshot_of(ind: DataFrame, as_of: dt.date) -> DataFrame:
    """Gated indicator rows of one session date (exact decimal columns)."""
    return ind.filter((F.col("date1") == F.lit(as_of)) & F.col("liquid"))


def liquid_snapshot(spark: SparkSession, root: str, mkt: Market | str,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Internal snapshot: every indicator column, exact decimals."""
    mkt = _market(mkt)
    day = as_date(as_of, mkt.default_as_of)
    return snapshot_of(market_indicators(spark, root, mkt, day, since=day), day)


def snapshot_report(snap: DataFrame, mkt: Market) -> DataFrame:
    """Snapshot with the published columns, numbers as doubles."""
    names = US_SNAPSHOT_COLUMNS if mkt.is_us else INDIA_SNAPSHOT_COLUMNS
    keep = {"symbol", "date1", "label", "isin"}
    out = []
    for c in names:
        if c == "drawdown30":
            out.append(drawdown(30).alias(c))
        elif c in keep:
            out.append(F.col(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    return snap.select(*out)


def labels(snap: DataFrame, cond) -> DataFrame:
    """Distinct labels of the snapshot rows passing ``cond``; NULL labels dropped."""
    return snap.filter(cond & F.col("label").isNotNull()).select("label").distinct()


def _us(market: str) -> Market:
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("this screen takes nyse or nasdaq")
    return mkt


def _india(market: str) -> Market:
    mkt = _market(market)
    if mkt.is_us:
        raise ValueError("this screen takes bse or nse")
    return mkt


# --- snapshots ---------------------------------------------------------------

def us_liquid_snapshot(spark: SparkSession, root: str, market: str = "nyse", as_of=None) -> DataFrame:
    """All indicators of liquid US symbols on one session date."""
    mkt = _us(market)
    return snapshot_report(liquid_snapshot(spark, root, mkt, as_of), mkt)


def india_liquid_snapshot(spark: SparkSession, root: str, market: str = "bse", as_of=None) -> DataFrame:
    """All indicators of liquid Indian symbols on one session date."""
    mkt = _india(market)
    return snapshot_report(liquid_snapshot(spark, root, mkt, as_of), mkt)


# --- US screens ----------------------------------------------------------------

def us_mover_15(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Up more than 10 % from the 15-session low, 15-session spread over 20 %, close >= 20."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.us_mover_15())


def us_mover_30(spark, root, market="nyse", as_of=None) -> DataFrame:
    """30-session movers near their high, above the 150-session average."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.us_mover(30))


def us_mover_90(spark, root, market="nyse", as_of=None) -> DataFrame:
    """90-session movers near their high, above the 150-session average."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.us_mover(90))


def us_mover_180(spark, root, market="nyse", as_of=None) -> DataFrame:
    """180-session movers above the 150-session average."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.us_mover(180))


def us_combined_universe(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Labels of the 30-, 90- or 180-session mover lists, one filter over one snapshot."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.us_combined())


def low_priced_runner(spark, root, market="nyse", as_of=None, max_close=5) -> DataFrame:
    """Close <= max_close, 30-session spread over 50 %, adr >= 5, above the 150-session average."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.low_priced_runner(max_close))


def penny_stock_runner(spark, root, market="nyse", as_of=None, max_close=5) -> DataFrame:
    """Low-priced runners with a 180-session spread over 500 %."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.penny_stock_runner(max_close))


def full_uptrend(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Close above the 10/20/50/150-session averages and above 9."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.full_uptrend())


def best_stocks(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Full-uptrend symbols with adr >= 5."""
    return labels(liquid_snapshot(spark, root, _us(market), as_of), S.best_stocks())


def best_by_price_band(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Uptrend leaders in five price bands: ``band, label``."""
    mkt = _us(market)
    snap = liquid_snapshot(spark, root, mkt, as_of)
    band = F.lit(None).cast("string")
    for name, *_ in reversed(S.PRICE_BANDS):
        band = F.when(S.price_band(mkt.name, name), F.lit(name)).otherwise(band)
    return (
        snap.select(band.alias("band"), "label")
        .filter(F.col("band").isNotNull() & F.col("label").isNotNull())
        .distinct()
    )


def float_rotation(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Symbols whose 90-session volume exceeds their outstanding shares by the 1.42 margin."""
    mkt = _us(market)
    snap = liquid_snapshot(spark, root, mkt, as_of)
    shares = load_outstanding(spark, table_path(root, "outstanding_shares"))
    # one row per (symbol, share row): a symbol passes if any of its rows does
    joined = snap.join(shares.select("symbol", "outstanding_exact", "outstanding"), "symbol")
    return labels(joined, S.float_rotation())


# --- screens of any market ------------------------------------------------------

def value_pullback(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Close at or below the 10-session average, at or above the 150-session one, adr >= 3, close > 9."""
    return labels(liquid_snapshot(spark, root, market, as_of), S.value_pullback())


def narrow_day(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Day change strictly within +-1 % and close >= 5."""
    return labels(liquid_snapshot(spark, root, market, as_of), S.narrow_day())


def mover_10(spark, root, market="nse", as_of=None) -> DataFrame:
    """Up more than 10 % from the 10-session low, spread over 20 %, adr >= 4, close >= 9."""
    return labels(liquid_snapshot(spark, root, market, as_of), S.mover_10())


def narrow_movers(snap: DataFrame, is_us: bool) -> DataFrame:
    """Labels of a snapshot that had a narrow day and are in the combined mover universe."""
    # several symbols may share a label: each test may hold on any of them
    by_label = snap.filter(F.col("label").isNotNull()).groupBy("label").agg(
        F.max(S.narrow_day()).alias("narrow"), F.max(S.combined_universe(is_us)).alias("moved")
    )
    return by_label.filter(F.col("narrow") & F.col("moved")).select("label")


def narrow_days_in_universe(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Narrow-day labels that are also in the market's combined mover universe."""
    mkt = _market(market)
    return narrow_movers(liquid_snapshot(spark, root, mkt, as_of), mkt.is_us)


def new_mover_entries(spark, root, market="nyse", as_of=None) -> DataFrame:
    """Labels on the 15-session mover list at ``as_of`` but not on the previous session.

    The previous session (greatest date below ``as_of`` with a clean bar) is a
    scalar subquery; the mover rows of both sessions come from one indicator
    pass and are grouped by label.
    """
    mkt = _market(market)
    day = as_date(as_of, mkt.default_as_of)
    ind = market_indicators(spark, root, mkt, day)
    prev = ind.filter(F.col("date1") < F.lit(day)).select(F.max("date1")).scalar()
    on_day = F.col("date1") == F.lit(day)
    movers = ind.filter(
        (on_day | (F.col("date1") == prev))
        & F.col("liquid")
        & S.mover_15(mkt.is_us)
        & F.col("label").isNotNull()
    )
    return (
        movers.groupBy("label")
        .agg(F.max(on_day).alias("today"), F.max(~on_day).alias("before"))
        .filter(F.col("today") & ~F.col("before"))
        .select("label")
    )


# --- India screens ----------------------------------------------------------------

def india_mover_15(spark, root, market="bse", as_of=None) -> DataFrame:
    """Up more than 10 % from the 15-session low, 15-session spread over 20 %, close >= 9."""
    return labels(liquid_snapshot(spark, root, _india(market), as_of), S.india_mover_15())


def india_long_movers(spark, root, market="bse", as_of=None) -> DataFrame:
    """30/90/180-session movers: ``horizon, label``."""
    snap = liquid_snapshot(spark, root, _india(market), as_of)
    per_horizon = F.array(*[
        F.when(S.india_mover(h), F.lit(h)) for h in sorted(S.INDIA_MOVERS)
    ])
    return (
        snap.filter(F.col("label").isNotNull())
        .select(F.explode(per_horizon).alias("horizon"), "label")
        .filter(F.col("horizon").isNotNull())
        .distinct()
    )


def india_combined_universe(spark, root, market="bse", as_of=None) -> DataFrame:
    """Labels in any of the Indian 30/90/180-session mover lists."""
    return labels(liquid_snapshot(spark, root, _india(market), as_of), S.india_combined())


def mover_15_rows(spark, root, mkt: Market | str, as_of=None) -> DataFrame:
    """15-session movers with the columns the cross-exchange lists need."""
    snap = liquid_snapshot(spark, root, mkt, as_of)
    return snap.filter(S.india_mover_15() & F.col("label").isNotNull()).select("symbol", "isin", "label")


def only_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left labels whose company (non-NULL isin) is not on the right list; NULL isin stays."""
    r = right.select(F.col("isin").alias("_r_isin")).filter(F.col("_r_isin").isNotNull())
    return left.join(r, left["isin"] == r["_r_isin"], "left_anti").select("label").distinct()


def bse_only_movers(spark, root, as_of=None) -> DataFrame:
    """BSE 15-session movers whose ISIN is not among the NSE 15-session movers."""
    return only_in(mover_15_rows(spark, root, "bse", as_of), mover_15_rows(spark, root, "nse", as_of))


def india_union_15(spark, root, as_of=None) -> DataFrame:
    """Distinct (symbol, label) pairs of the BSE and NSE 15-session movers."""
    bse = mover_15_rows(spark, root, "bse", as_of).select("symbol", "label")
    nse = mover_15_rows(spark, root, "nse", as_of).select("symbol", "label")
    return bse.unionByName(nse).distinct()


def pattern_pairs(ind: DataFrame, as_of: dt.date, prev: dt.date) -> DataFrame:
    """Labels passing the two-session candle test between gated bars on ``prev`` and ``as_of``.

    A symbol has at most one bar per session, so grouping its gated bars of
    the two dates by symbol lines up the pair without a self-join: the
    indicator pass runs once, and its output is already partitioned by symbol.
    """
    pairs = (
        ind.filter(F.col("liquid") & F.col("date1").isin(as_of, prev))
        .groupBy("symbol")
        .agg(
            F.max(F.when(F.col("date1") == F.lit(as_of), F.struct("open", "close", "adr", "label"))).alias("t"),
            F.max(F.when(F.col("date1") == F.lit(prev), F.struct("open", "close"))).alias("y"),
        )
    )
    return (
        pairs.filter(
            S.two_session(F.col("t.open"), F.col("t.close"), F.col("t.adr"), F.col("y.open"), F.col("y.close"))
            & F.col("t.label").isNotNull()
        )
        .select(F.col("t.label").alias("label"))
        .distinct()
    )


def two_session_pattern(spark, root, market="bse", as_of=None, prev=None) -> DataFrame:
    """Down day on ``prev`` followed on ``as_of`` by an open below it and a close above its midpoint."""
    mkt = _india(market)
    day = as_date(as_of, mkt.default_as_of)
    before = as_date(prev, INDIA_PREV)
    ind = market_indicators(spark, root, mkt, max(day, before))
    return pattern_pairs(ind, day, before)
