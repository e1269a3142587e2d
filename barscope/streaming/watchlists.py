"""The as-of day's watch-lists kept current while that day's loads and polls stream in.

Each exchange has a stream and a bar state table of its own. Per micro-batch: merge the
loads into the state table; if the batch touched a session on or before the as-of date,
recompute the day's rows of the symbols it touched (see ``tail``), store them, and rewrite each
list whose content changed. A batch that is run again writes its own rows anew.
Intraday polls of a session are replaced by its later loads in the state table, so after
the last load the lists equal those of the daily job, in whatever order the exchanges came.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barscope.markets import INDIA_AS_OF, INDIA_PREV, US_AS_OF, as_date
from barscope.operators.indicators import indicators
from barscope.plans.jobs import india_lists, us_lists
from barscope.plans.merge import clean_table
from barscope.plans.sinks import union_all, write_list
from barscope.session import shared_dir
from barscope.streaming.ingest import start_ingest
from barscope.streaming.tail import day_indicators, first_changes

#: Exchanges whose lists are made together.
REGIONS = {"nyse": ("nyse",), "nasdaq": ("nasdaq",), "india": ("bse", "nse")}

US_LISTS = ("{}_million", "{}_ma15_move", "{}_combine", "{}_best_stocks")
INDIA_LISTS = (
    "india_bse_ma10_move", "india_bse_pattern_screener", "india_bse_ma10_move_filtered", "india_nse_ma10_move",
    "india_nse_pattern_screener", "india_union_15",
)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Labels of a written list, or None if it was never written."""
    try:
        return spark.read.text(path).select(F.col("value").alias("label"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _lists(region: str, rows: dict[str, DataFrame], days: list[dt.date]) -> dict[str, DataFrame]:
    """The daily job's lists from the gated rows of ``days`` (the as-of date first)."""
    return india_lists(rows, *days) if region == "india" else us_lists(rows[region], region)


def refresh_rows(spark: SparkSession, root: str, name: str, loads: DataFrame, days: list[dt.date], batch_id: int) -> bool:
    """Store the rows of ``days`` of the symbols that ``loads`` changed; False if none can have changed."""
    changes = first_changes(loads, max(days)).checkpoint()
    if changes.isEmpty():
        return False
    ind = day_indicators(spark, f"{root}/{name}/state", name, changes, days)
    # a symbol without a liquid bar gets a row too, which takes the place of an earlier one
    touched = changes.select("symbol", "first", F.explode(F.array(*map(F.lit, days))).alias("date1")).filter("date1 >= first")
    rows = touched.drop("first").join(ind.filter("liquid"), ["symbol", "date1"], "left")
    rows.write.mode("overwrite").parquet(f"{root}/{name}/rows/batch_id={batch_id}")
    return True


def latest_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The liquid indicator rows of the watched days as the latest batches left them."""
    try:
        rows = spark.read.parquet(f"{root}/{name}/rows")
    except AnalysisException as e:
        # the other exchange may be writing its first rows; its own turn follows
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return indicators(clean_table(spark, f"{root}/{name}/state", name), name).filter("false")
    last = F.max_by(F.struct("*"), "batch_id").alias("last")
    return rows.groupBy("symbol", "date1").agg(last).select("last.*").drop("batch_id").filter("liquid")


def rewrite_changed_lists(spark: SparkSession, root: str, region: str, days: list[dt.date]) -> None:
    """Bring the lists under ``root/lists`` up to date with the stored rows of the region's exchanges."""
    rows = {name: latest_rows(spark, root, name).persist() for name in REGIONS[region]}
    try:
        lists = {name: df.select("label").distinct() for name, df in _lists(region, rows, days).items()}
        stored = {name: _stored(spark, f"{root}/lists/{name}") for name in lists}
        fresh, old = (
            union_all([spark.createDataFrame([], "list string, label string"), *[
                df.select(F.lit(name).alias("list"), "label") for name, df in side.items() if df is not None
            ]])
            for side in (lists, stored)
        )
        differing = fresh.exceptAll(old).union(old.exceptAll(fresh)).select("list").distinct()
        changed = {r.list for r in differing.collect()}  # a name for each list at most
        for name, df in lists.items():
            if name in changed or stored[name] is None:
                write_list(df, f"{root}/lists/{name}")
    finally:
        for df in rows.values():
            df.unpersist()


def start_watchlist_streams(spark: SparkSession, sources: dict[str, str], region: str, root: str, as_of=None, prev=None,
                            files_per_batch: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``root/lists/<list>`` of ``region`` (nyse, nasdaq or india) current; one stream for each exchange.

    ``sources`` has the landing folder of each of the region's exchanges. ``prev`` is the session
    before ``as_of``, for the Indian two-session pattern.
    """
    if region == "india":
        days = [as_date(as_of, INDIA_AS_OF), as_date(prev, INDIA_PREV)]
    else:
        days = [as_date(as_of, US_AS_OF)]
    # exchanges merge at the same time, but take turns at the lists; the last turn sees every merge
    turn = threading.Lock()

    def after(name: str):
        def refresh(batch_spark: SparkSession, loads: DataFrame, batch_id: int) -> None:
            if refresh_rows(batch_spark, root, name, loads, days, batch_id):
                with turn:
                    rewrite_changed_lists(batch_spark, root, region, days)

        return refresh

    shared_dir(spark)
    return [
        start_ingest(spark, sources[name], name, f"{root}/{name}/state", f"{root}/{name}/quarantine",
                     f"{root}/{name}/checkpoint", files_per_batch, available_now, then=after(name))
        for name in REGIONS[region]
    ]


def read_watchlists(spark: SparkSession, root: str, region: str) -> DataFrame:
    """``list, label`` of the region's lists as last written; none before the first batch."""
    names = US_LISTS if region != "india" else INDIA_LISTS
    found = {name: _stored(spark, f"{root}/lists/{name.format(region)}") for name in names}
    none = spark.createDataFrame([], "list string, label string")
    return union_all([none, *[
        df.select(F.lit(name.format(region)).alias("list"), "label") for name, df in found.items() if df is not None
    ]])
