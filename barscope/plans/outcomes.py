"""What became of screened symbols: returns after every session of the history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.functions.columns import dec, passes
from barscope.markets import MARKETS, Market
from barscope.operators import screens as S
from barscope.operators.indicators import by_symbol
from barscope.plans.bars import market_indicators
from barscope.plans.sinks import union_all

#: Bars after a pick at which its close is compared.
HOLDING_BARS = (10, 20, 50)

#: Watch-lists that are followed over the history, by the name of their screen.
US_TESTED = {
    "us_mover_15": S.us_mover_15,
    "us_combined_universe": S.us_combined,
    "low_priced_runner": S.low_priced_runner,
    "best_stocks": S.best_stocks,
}
INDIA_TESTED = {"india_mover_15": S.india_mover_15, "india_combined_universe": S.india_combined}

# Thresholds that the sweep combines: frame in bars, percent over its low, percent between its low and high.
FRAMES = (10, 15, 30, 90, 180)
RISES = (10, 30, 40, 50)
SPREADS = (20, 30, 70, 90)
SWEEP_BARS = 20


def followed_screens(mkt: Market) -> dict[str, Column]:
    """The tests of the market's followed watch-lists, by name."""
    return {name: test() for name, test in (US_TESTED if mkt.is_us else INDIA_TESTED).items()}


def _gain(later: Column) -> Column:
    """Percent from a bar's close to ``later``; NULL if either is, or if the close is not positive."""
    close = F.col("close")
    return F.when(close > 0, 100 * (later.cast("double") / close.cast("double") - 1))


def _each(values) -> Column:
    return F.explode(F.array(*map(F.lit, values)))


def screen_returns(ind: DataFrame, screens: dict[str, Column]) -> DataFrame:
    """``screen, h`` and how the picks of all sessions did ``h`` bars later, from one indicator pass.

    Picks are summed by session first. There the mean return of all liquid symbols is known too,
    so the excess needs no join back to the bars.
    """
    ahead = [F.struct(F.lit(h).alias("h"), F.lead("close", h).over(by_symbol()).alias("later")) for h in HOLDING_BARS]
    rows = ind.select("*", F.array(*ahead).alias("ahead")).filter("liquid")
    rows = rows.select("date1", "close", *[cond.alias(name) for name, cond in screens.items()], F.inline("ahead"))
    rows = rows.withColumn("gain", _gain(F.col("later")))

    def picked(name: str) -> Column:
        gain = F.when(F.col(name), F.col("gain"))
        return F.struct(
            F.lit(name).alias("screen"), F.count_if(name).alias("picks"), F.count(gain).alias("measured"),
            F.count_if(gain > 0).alias("wins"), F.sum(gain).alias("total"),
        )

    days = rows.groupBy("date1", "h").agg(F.avg("gain").alias("usual"), F.array(*map(picked, screens)).alias("picked"))
    measured = F.sum("measured")
    return days.select("h", "usual", F.inline("picked")).groupBy("screen", "h").agg(
        F.sum("picks").alias("picks"), measured.alias("measured"), F.sum("wins").alias("wins"),
        F.try_divide(F.sum("total"), measured).alias("mean_return"),
        F.try_divide(F.sum(F.col("total") - F.col("measured") * F.col("usual")), measured).alias("mean_excess"),
    )


def screen_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Returns of every daily watch-list's picks after 10, 20 and 50 bars, against all liquid symbols.

    One row per market, screen and holding time, also for a screen that never picked anything.
    """
    frames = []
    for name, mkt in MARKETS.items():
        screens = followed_screens(mkt)
        cases = spark.range(1).select(_each(screens).alias("screen")).select("screen", _each(HOLDING_BARS).alias("h"))
        found = cases.join(screen_returns(market_indicators(spark, root, mkt), screens), ["screen", "h"], "left")
        frames.append(found.select(F.lit(name).alias("market"), "*"))
    return union_all(frames).fillna(0, ["picks", "measured", "wins"])


def _met(tests: list[Column]) -> Column:
    """How many of ``tests`` hold; they grow stricter, so it is always the first ones."""
    return reduce(Column.__add__, [passes(t).cast("int") for t in tests])


def threshold_returns(ind: DataFrame, min_close: int) -> DataFrame:
    """``frame, rise, spread`` and the picks of each combination of thresholds.

    A bar is counted once for each frame, under the strictest thresholds that it meets. Only
    these counts by symbol are spread over the looser combinations.
    """
    gain = _gain(F.lead("close", SWEEP_BARS).over(by_symbol())).alias("gain")
    frames = [
        F.struct(
            F.lit(n).alias("frame"),
            _met([S.rise_from_low(n, (100 + r) / 100) for r in RISES]).alias("rises"),
            _met([S.spread_above(n, s) for s in SPREADS]).alias("spreads"),
        )
        for n in FRAMES
    ]
    bars = ind.select("*", gain).filter(F.col("liquid") & (F.col("close") >= dec(min_close)))
    bars = bars.select("symbol", "gain", F.inline(F.array(*frames))).filter("rises > 0 and spreads > 0")
    strictest = bars.groupBy("symbol", "frame", "rises", "spreads").agg(
        F.count("*").alias("picks"), F.count("gain").alias("measured"), F.sum("gain").alias("total")
    )
    met = lambda values, n: F.explode(F.slice(F.array(*map(F.lit, values)), F.lit(1), F.col(n)))
    each = strictest.select("*", met(RISES, "rises").alias("rise")).select("*", met(SPREADS, "spreads").alias("spread"))
    sums = [F.sum(c).alias(c) for c in ("picks", "measured", "total")]
    return each.groupBy("symbol", "frame", "rise", "spread").agg(*sums).groupBy("frame", "rise", "spread").agg(
        F.sum("picks").alias("picks"), F.count("*").alias("symbols"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_return"),
    )


def mover_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Picks of all combinations of mover thresholds over the history, and their mean return after 20 bars."""
    cases = spark.range(1).select(_each(FRAMES).alias("frame")).select("frame", _each(RISES).alias("rise"))
    cases = cases.select("frame", "rise", _each(SPREADS).alias("spread"))
    frames = []
    for name, mkt in MARKETS.items():
        found = threshold_returns(market_indicators(spark, root, mkt), S.US_MIN_PRICE if mkt.is_us else S.INDIA_MIN_PRICE)
        frames.append(cases.join(found, ["frame", "rise", "spread"], "left").select(F.lit(name).alias("market"), "*"))
    return union_all(frames).fillna(0, ["picks", "symbols"])
