"""Clean bar tables with their quarantine, written side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barscope.markets import market as _market
from barscope.operators.audit import rejected_rows
from barscope.operators.cleaning import clean_bars
from barscope.session import job_output
from barscope.sources.bars import load_bars
from barscope.sources.schemas import PRICE, value_columns

REJECT_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def session_month(date_col: str = "date1"):
    """Partition value of a bar table: the session's month as ``yyyy-MM``.

    Monthly folders keep ``date1 <= as_of`` pruning (whole months, then
    Parquet row-group statistics on ``date1``) without one small folder per
    session and task.
    """
    return F.date_format(date_col, "yyyy-MM").alias("month")


def clean_schema(is_us: bool) -> T.StructType:
    fields = [T.StructField("symbol", T.StringType()), T.StructField("date1", T.DateType())]
    for c in value_columns(is_us):
        fields.append(T.StructField(c, T.StringType() if c == "isin" else PRICE))
    fields += [T.StructField("loaded_at", T.TimestampType()), T.StructField("month", T.StringType())]
    return T.StructType(fields)


def write_rejects(rows: DataFrame, path: str) -> None:
    """Store refused rows as a quarantine table, replacing the last run's."""
    rows.hint("rebalance").write.mode("overwrite").parquet(path)


def store_clean_bars(spark: SparkSession, root: str, market: str, out: str) -> tuple[str, str]:
    """Write ``<out>/clean`` (partitioned by session month) and ``<out>/quarantine``.

    Each write reduces the loads map-side on its own, so raw rows are neither
    persisted nor shuffled at full width.
    """
    mkt = _market(market)
    values = value_columns(mkt.is_us)
    loads = load_bars(spark, root, mkt)
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    clean = clean_bars(loads, values).select("*", session_month())
    clean.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(clean_path)
    write_rejects(rejected_rows(loads, values).select(F.lit(mkt.name).alias("market"), "*"), quarantine_path)
    return clean_path, quarantine_path


def read_clean_bars(spark: SparkSession, path: str, market: str) -> DataFrame:
    mkt = _market(market)
    df = spark.read.schema(clean_schema(mkt.is_us)).parquet(path)
    key = ["symbol", "date1"] if mkt.is_us else ["symbol", "isin", "date1"]
    return df.select(*key, *[c for c in value_columns(mkt.is_us) if c != "isin"], "loaded_at")


def stored_clean_bars(spark: SparkSession, root: str, market: str, out: str | None = None) -> DataFrame:
    """Clean bars written with their quarantine, read back from the written table."""
    out = out or job_output(spark, f"clean_bars_{_market(market).name}", root)
    clean_path, _ = store_clean_bars(spark, root, market, out)
    return read_clean_bars(spark, clean_path, market)


def stored_clean_bars_us(spark: SparkSession, root: str, market: str = "nyse") -> DataFrame:
    """clean_us_bars as a job: clean table and quarantine written, clean rows returned."""
    if not _market(market).is_us:
        raise ValueError("takes nyse or nasdaq")
    return stored_clean_bars(spark, root, market)


def stored_clean_bars_india(spark: SparkSession, root: str, market: str = "bse") -> DataFrame:
    """clean_india_bars as a job: clean table and quarantine written, clean rows returned."""
    if _market(market).is_us:
        raise ValueError("takes bse or nse")
    return stored_clean_bars(spark, root, market)
