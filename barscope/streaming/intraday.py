"""Half-hour bars of the running session, kept current while its polls stream in.

A poll is a load made during its own session: its close is the latest price, its volume the
session's total so far. Per micro-batch: store the polls, work out the bars of each session
that got one from all its polls, and store them under the batch's number. A session's latest batch
holds its bars, so polls may come in any order, and a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barscope.functions.columns import utc_day
from barscope.markets import market as _market
from barscope.operators.cleaning import KEY, as_states, reduce_latest
from barscope.sources.bars import normalize
from barscope.sources.schemas import value_columns
from barscope.streaming.ingest import read_load_stream

#: Length of a bar in microseconds.
HALF_HOUR = 30 * 60 * 1_000_000

BARS = "symbol string, window_start timestamp, open decimal(38,18), high decimal(38,18), low decimal(38,18), close decimal(38,18), volume decimal(38,18), polls long"


def polls_of(loads: DataFrame, values: list[str]) -> DataFrame:
    """One state record for each symbol, session and instant of ``loads`` made on the session's day."""
    polls = loads.filter(utc_day(F.col("loaded_at")) == F.col("date1"))
    states = as_states(polls, values).withColumn("polled_at", F.col("loaded_at"))
    return _reduced(states, values)


def _reduced(states: DataFrame, values: list[str]) -> DataFrame:
    return reduce_latest(states, values, (*KEY, "polled_at")).withColumn("month", F.date_format("date1", "yyyy-MM"))


def half_hour_bars(polls: DataFrame) -> DataFrame:
    """``symbol, date1`` and the columns of ``BARS`` from ``symbol, date1, polled_at, close, volume``.

    ``volume`` is what was traded since the session's last poll before the half-hour. Corrections can make it
    negative; over a session it adds up to the last poll's.
    """
    window = F.floor(F.unix_micros("polled_at") / F.lit(HALF_HOUR))
    bars = polls.filter("close is not null and volume is not null").groupBy("symbol", "date1", window.alias("window")).agg(
        F.min_by("close", "polled_at").alias("open"), F.max("close").alias("high"), F.min("close").alias("low"),
        F.max_by("close", "polled_at").alias("close"), F.max_by("volume", "polled_at").alias("total"), F.count("*").alias("polls"),
    )
    before = F.lag("total").over(Window.partitionBy("symbol", "date1").orderBy("window"))
    return bars.select(
        "symbol", "date1", F.timestamp_micros(F.col("window") * HALF_HOUR).alias("window_start"), "open", "high", "low", "close",
        (F.col("total") - F.coalesce(before, F.lit(0))).cast("decimal(38,18)").alias("volume"), "polls",
    )


def refresh_bars(spark: SparkSession, root: str, loads: DataFrame, market: str, batch_id: int) -> None:
    """Store the polls among ``loads``, and the bars of all sessions that they belong to."""
    values = value_columns(_market(market).is_us)
    fresh = polls_of(loads, values)
    fresh.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{root}/polls/batch_id={batch_id}")
    try:
        polls = spark.read.parquet(f"{root}/polls").filter(F.col("batch_id") <= batch_id)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return  # no load so far was a poll
    touched = polls.filter(F.col("batch_id") == batch_id).select(*KEY, "month").distinct()
    earliest = touched.agg(F.min("month")).first()[0]
    if earliest is None:
        return
    known = polls.filter(F.col("month") >= earliest).join(touched.drop("month"), [*KEY], "left_semi")
    bars = half_hour_bars(_reduced(known.drop("month", "batch_id"), values).filter(~F.col("conflict")))
    # a session whose polls all turned out to be in conflict has a row without a window
    touched.drop("month").join(bars, [*KEY], "left").write.mode("overwrite").parquet(f"{root}/bars/batch_id={batch_id}")


def start_intraday_stream(spark: SparkSession, source: str, market: str, root: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the half-hour bars under ``root`` current with the loads that arrive in ``source``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_bars(batch.sparkSession, root, normalize(batch, market), market, batch_id)

    stream = read_load_stream(spark, source, market, files_per_batch)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_intraday_bars(spark: SparkSession, root: str, market: str) -> DataFrame:
    """``market`` and the columns of ``BARS``, as the latest batches left them; none before the first poll."""
    name = F.lit(_market(market).name).alias("market")
    try:
        bars = spark.read.parquet(f"{root}/bars")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], BARS).select(name, "*")
    columns = [c.split()[0] for c in BARS.split(", ")]
    sessions = bars.groupBy(*KEY, "batch_id").agg(F.collect_list(F.struct(*columns)).alias("bars"))
    latest = sessions.groupBy(*KEY).agg(F.max_by("bars", "batch_id").alias("bars"))
    return latest.select(F.inline("bars")).filter("window_start is not null").select(name, *columns)
