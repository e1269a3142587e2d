"""Backfill of the daily US watch-lists over a range of session dates, resumable.

All pending dates are computed from one indicator pass over the history up
to the last date: a bar's indicators only depend on earlier bars, so the
rows of date d in that pass are those the daily job would compute at d.

Layout under ``out``:

* ``lists/as_of=<date>/`` - the ``list, label`` rows of each date (and
  one without a list, so that every date has a folder);
* ``_complete/`` - one row per finished date.

A chunk of dates is written with dynamic partition overwrite (only its own
date folders are replaced), then its dates are appended to ``_complete``.
A stop between the two leaves those dates unmarked, so a restart recomputes
and replaces them; readers only take marked dates, so a partial date is
never visible.  Dates already marked are skipped on restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barscope.markets import as_date, market as _market
from barscope.operators import screens as S
from barscope.plans.bars import market_indicators
from barscope.session import job_output, shared_dir

BACKFILL_START = dt.date(2024, 7, 1)
BACKFILL_END = dt.date(2024, 8, 30)

#: Sessions that are written and marked as complete together.
MONTH_SESSIONS = 21

DONE_SCHEMA = T.StructType([T.StructField("as_of", T.DateType())])
LIST_SCHEMA = T.StructType([
    T.StructField("list", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("as_of", T.DateType()),
])


def daily_us_lists(gated: DataFrame, name: str) -> DataFrame:
    """``as_of, list, label`` of the four daily US lists, for every date of ``gated`` rows."""
    lists = [
        (f"{name}_million", S.low_priced_runner()),
        (f"{name}_ma15_move", S.us_mover_15()),
        (f"{name}_combine", S.us_combined()),
        (f"{name}_best_stocks", S.best_stocks()),
    ]
    tags = F.array(*[F.when(cond, F.lit(list_name)) for list_name, cond in lists])
    return (
        gated.filter(F.col("label").isNotNull())
        .select(F.col("date1").alias("as_of"), F.explode(tags).alias("list"), "label")
        .filter(F.col("list").isNotNull())
        .distinct()
    )


def _completed(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(DONE_SCHEMA).parquet(f"{out}/_complete")
    except AnalysisException:
        return spark.createDataFrame([], DONE_SCHEMA)


def backfill_us_watchlists(spark: SparkSession, root: str, market: str, start, end, out: str,
                           chunk_sessions: int = MONTH_SESSIONS) -> DataFrame:
    """Write the daily lists of every session in [start, end] not yet complete; return all rows."""
    mkt = _market(market)
    if not mkt.is_us:
        raise ValueError("backfill takes nyse or nasdaq")
    first, last = as_date(start, BACKFILL_START), as_date(end, BACKFILL_END)
    ind = market_indicators(spark, root, mkt, last)
    in_range = ind.filter(F.col("date1").between(F.lit(first), F.lit(last)))
    sessions = in_range.select(F.col("date1").alias("as_of")).distinct()
    # the session list is bounded by the number of calendar days in the range
    pending = sorted(r.as_of for r in sessions.join(_completed(spark, out), "as_of", "left_anti").collect())
    if pending:
        gated = in_range.filter(F.col("liquid"))
        step = chunk_sessions
        if step < len(pending):
            shared_dir(spark)
            gated = gated.checkpoint(eager=True)  # shared by every chunk; survives executor loss
        for i in range(0, len(pending), step):
            chunk = pending[i:i + step]
            rows = daily_us_lists(gated.filter(F.col("date1").isin(chunk)), mkt.name)
            # a row without a list for each date, so that dates without labels are replaced too
            dates = spark.createDataFrame([(None, None, d) for d in chunk], LIST_SCHEMA)
            rows = rows.unionByName(dates)
            (
                rows.hint("rebalance", "as_of")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("as_of")
                .parquet(f"{out}/lists")
            )
            spark.createDataFrame([(d,) for d in chunk], DONE_SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{out}/_complete"
            )
    return read_backfill(spark, out, first, last)


def read_backfill(spark: SparkSession, out: str, start: dt.date, end: dt.date) -> DataFrame:
    """``as_of, list, label`` of the completed dates in [start, end]."""
    done = _completed(spark, out).filter(F.col("as_of").between(F.lit(start), F.lit(end))).distinct()
    try:
        rows = spark.read.schema(LIST_SCHEMA).parquet(f"{out}/lists")
    except AnalysisException:
        rows = spark.createDataFrame([], LIST_SCHEMA)
    return rows.filter("list is not null").join(done, "as_of", "left_semi").select("as_of", "list", "label")


def backfill_daily_watchlists(spark: SparkSession, root: str, market: str = "nyse", start=None, end=None,
                              out: str | None = None) -> DataFrame:
    """Daily US screen lists for every session in the range, resuming where a stopped run ended."""
    path = out or job_output(spark, f"backfill_{_market(market).name}", root)
    return backfill_us_watchlists(spark, root, market, start, end, path)
