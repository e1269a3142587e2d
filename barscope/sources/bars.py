"""Raw bar loads: read with a declared schema and put into one row shape.

A raw table holds one row per *load*: the same (symbol, session) may be loaded
several times (intraday polls, corrections, exact repeats).  ``normalize``
gives every market the same columns:

``symbol, date_text, date1, <values>, loaded_at``

where ``date1`` is NULL when the session date is not valid (such rows are
rejected by cleaning) and ``date_text`` is the date as received (US) or as
``yyyy-MM-dd`` (India).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import Market, market as _market
from barscope.sources.schemas import raw_schema, value_columns


def table_path(root: str, table: str) -> str:
    """Location of a table stored as ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw_bars(spark: SparkSession, path: str, mkt: Market | str, fmt: str = "parquet") -> DataFrame:
    """Read raw bar loads with the market's declared schema (Parquet or header CSV)."""
    mkt = _market(mkt)
    reader = spark.read.schema(raw_schema(mkt.is_us))
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def us_session_date(text: Column) -> Column:
    """``yyyyMMdd`` text to a date: exactly eight digits forming a real date, else NULL."""
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(
        (F.length(text) == 8) & text.rlike("^[0-9]{8}$") & (F.year(parsed) >= 1), parsed
    )


def normalize(raw: DataFrame, mkt: Market | str) -> DataFrame:
    """Give raw loads of any market the common load shape (see module doc)."""
    mkt = _market(mkt)
    if mkt.is_us:
        # stockpctchange is the US name of the day-change column
        values = [
            F.col("stockpctchange").alias("pctchange") if c == "pctchange" else F.col(c)
            for c in value_columns(True)
        ]
        return raw.select(
            "symbol",
            F.col("date").alias("date_text"),
            us_session_date(F.col("date")).alias("date1"),
            *values,
            "loaded_at",
        )
    return raw.select(
        "symbol",
        F.date_format("date1", "yyyy-MM-dd").alias("date_text"),
        "date1",
        *value_columns(False),
        "loaded_at",
    )


def up_to(raw: DataFrame, mkt: Market | str, as_of: dt.date | None) -> DataFrame:
    """Keep raw loads of sessions on or before ``as_of``.

    Trailing frames only look backward, so later sessions never change a
    bar's indicators; the filter is on the raw column and reaches the scan.
    For US text dates the string order equals the date order on every valid
    (eight-digit) value, and invalid values are rejected later anyway.
    """
    if as_of is None:
        return raw
    mkt = _market(mkt)
    if mkt.is_us:
        return raw.filter(F.col("date") <= F.lit(as_of.strftime("%Y%m%d")))
    return raw.filter(F.col("date1") <= F.lit(as_of))


def load_bars(spark: SparkSession, root: str, mkt: Market | str, as_of: dt.date | None = None) -> DataFrame:
    """Raw loads of ``mkt`` from ``<root>/<table>.parquet`` in load shape."""
    mkt = _market(mkt)
    raw = read_raw_bars(spark, table_path(root, mkt.table), mkt)
    return normalize(up_to(raw, mkt, as_of), mkt)
