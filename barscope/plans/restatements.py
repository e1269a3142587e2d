"""Past watch-lists that late and corrected loads have changed since.

A list of session d as it was seen that evening rests on what had been loaded by the end of the day. It can
differ from today's list only for symbols with a bar, on or before d, that was loaded or changed
later. Only for these (symbol, d) the bars are taken as they were known then, and only the bars
that the longest frame can reach; all other rows of both lists are the same.

Sessions between two days on which late loads of a symbol came saw the same earlier bars. Frames look back only, so these
sessions share one pass over the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barscope.markets import MARKETS, Market, market as _market
from barscope.operators.cleaning import bar_versions
from barscope.operators.indicators import HIGH_LOW_SPANS, by_symbol, indicators
from barscope.plans.outcomes import followed_screens
from barscope.plans.sinks import union_all
from barscope.session import shared_dir
from barscope.sources.bars import load_bars
from barscope.sources.schemas import value_columns


def _settled(versions: DataFrame, values: list[str]) -> DataFrame:
    """``symbol, date1, settled, disputed, late``: the day from which on the bar is as it is today; whether it was ever in
    conflict; the days after its session on which it changed."""
    state = F.struct("conflict", *values)
    loads = Window.partitionBy("symbol", "date1").orderBy("known_from")
    news = F.lag("known_from").over(loads).isNull() | ~state.eqNullSafe(F.lag(state).over(loads))
    changed = F.when(F.col("news"), F.col("known_from"))
    return versions.withColumn("news", news).groupBy("symbol", "date1").agg(
        F.max(changed).alias("settled"), F.max("conflict").alias("disputed"),
        F.collect_set(F.when(F.col("known_from") > F.col("date1"), changed)).alias("late"),
    )


def restated_sessions(versions: DataFrame, values: list[str]) -> DataFrame:
    """``symbol, date1, place, reach, late``: sessions whose lists may have seen other bars of the symbol than today.

    ``place`` numbers the symbol's sessions; the session's frames start at ``reach`` or later. A
    session that may have had no bar then takes no row of a frame, so the frames reach back as much farther.
    ``late`` has the days on which the session's bar changed afterwards.
    """
    before = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = _settled(versions, values).select(
        "symbol", "date1", "late", F.row_number().over(by_symbol()).alias("place"), F.max("settled").over(before).alias("settled"),
        F.count_if(F.col("disputed") | (F.col("settled") > F.col("date1"))).over(before).alias("absent"),
    )
    restated = sessions.where(F.col("settled") > F.col("date1"))
    return restated.select("symbol", "date1", "place", (F.col("place") - max(HIGH_LOW_SPANS) - F.col("absent")).alias("reach"), "late")


def shared_views(restated: DataFrame) -> DataFrame:
    """``symbol, view, first, place, reach``: runs of restated sessions, from ``first`` to ``view``, that no late load parts.

    What was known at the end of ``view`` holds for the whole run. ``place`` is that of ``view``, ``reach`` that of ``first``.
    """
    late = restated.select("symbol", F.explode("late").alias("day")).groupBy("symbol").agg(F.collect_set("day").alias("days"))
    last_late = F.array_max(F.filter("days", lambda day: day <= F.col("date1")))
    runs = restated.join(late, "symbol").groupBy("symbol", last_late.alias("last_late"))
    return runs.agg(F.max("date1").alias("view"), F.min("date1").alias("first"), F.max("place").alias("place"), F.min("reach").alias("reach")).drop("last_late")


def _picks(rows: DataFrame, mkt: Market, **known) -> DataFrame:
    """``screen, date1, label`` of indicator rows that a followed screen picks, with the ``known`` columns."""
    names = F.array(*[F.when(test, F.lit(name)) for name, test in followed_screens(mkt).items()])
    picked = rows.filter(F.col("liquid") & F.col("label").isNotNull()).select(F.explode(names).alias("screen"), "date1", "label", *[c.alias(k) for k, c in known.items()])
    return picked.filter("screen is not null")


def restatements(loads: DataFrame, mkt: Market | str) -> DataFrame:
    """``screen, date1, label, change`` for labels on a session's list of that evening or of today, not on both.

    ``loads`` are a market's raw loads; ``change`` is ``added`` or ``dropped``. Several symbols may share a label.
    """
    mkt = _market(mkt)
    values = value_columns(mkt.is_us)
    shared_dir(loads.sparkSession)
    versions = bar_versions(loads, values).checkpoint()
    restated = restated_sessions(versions, values).checkpoint()
    views = shared_views(restated).checkpoint()

    today = versions.where("known_until is null and not conflict").select("symbol", "date1", *values)
    today = indicators(today.join(views.select("symbol").distinct(), "symbol", "left_semi"), mkt)
    seen = restated.select("symbol", "date1", F.lit(True).alias("restated"))
    today = today.join(seen, ["symbol", "date1"], "left")
    now = _picks(today, mkt, now=F.lit(True), then=F.col("restated").isNull())

    places = versions.withColumn("place", F.dense_rank().over(by_symbol())).where("not conflict")
    bars, view = places.alias("bars"), views.alias("view")
    known = (
        (F.col("bars.symbol") == F.col("view.symbol"))
        & F.col("bars.place").between(F.col("view.reach"), F.col("view.place"))
        & (F.col("known_from") <= F.col("view.view"))
        & (F.col("known_until").isNull() | (F.col("known_until") > F.col("view.view")))
    )
    past = bars.join(view, known).select("bars.symbol", "view.view", "first", "date1", *values)
    past = indicators(past, mkt, views=("view",)).where(F.col("date1") >= F.col("first"))
    then = _picks(past, mkt, now=F.lit(False), then=F.lit(True))

    both = now.unionByName(then).groupBy("screen", "date1", "label").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    return both.where("now != then").select("screen", "date1", "label", F.when(F.col("now"), "added").otherwise("dropped").alias("change"))


def watchlist_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Labels that a past watch-list of any market showed on its evening but not today, or the reverse."""
    return union_all([restatements(load_bars(spark, root, m), m).select(F.lit(m).alias("market"), "*") for m in MARKETS])
