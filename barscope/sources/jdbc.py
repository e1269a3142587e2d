"""Parallel extract of a market's bar table from a relational database.

Spark's JDBC source reads one partition per query.  Without options it
reads the whole table through a single connection; here the read is split
into one query per calendar month of sessions, so months are fetched in
parallel, and an optional upper session date is pushed into every query.

* US tables keep the session as ``yyyyMMdd`` text: months are text ranges
  (``date >= '20240101' AND date < '20240201'``), which also leaves rows with
  malformed dates to a final catch-all query so no row is lost.
* Indian tables have a ``date1`` date column: the same month ranges on it,
  plus a query for NULL dates.

The extract lands raw loads unchanged (declared schema, same columns as the
raw tables) in the bar store, partitioned by session month; cleaning then
runs on the store as on any raw table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.markets import market as _market
from barscope.sources.schemas import raw_schema


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_predicates(first: dt.date, last: dt.date, is_us: bool, as_of: dt.date | None = None) -> list[str]:
    """One WHERE clause per session month from ``first`` to ``last`` or ``as_of``, plus one for every other row.

    The month ranges are contiguous and the last clause covers what lies
    outside them (and NULL), so each row is read by exactly one query.
    With ``as_of`` the months end there, before or after ``last``, and no later row is read.
    """
    end = as_of or last
    bounds = [dt.date(first.year, first.month, 1)]
    while bounds[-1] <= end:
        bounds.append(_next_month(bounds[-1]))
    if is_us:
        col = "date"

        def fmt(d: dt.date) -> str:
            return f"'{d.strftime('%Y%m%d')}'"
    else:
        col = "date1"

        def fmt(d: dt.date) -> str:
            return f"DATE '{d.isoformat()}'"
    upper = f" AND {col} <= {fmt(as_of)}" if as_of else ""
    preds = [f"{col} >= {fmt(a)} AND {col} < {fmt(b)}{upper}" for a, b in zip(bounds, bounds[1:])]
    outside = f"{col} IS NULL OR {col} < {fmt(bounds[0])}"
    if not as_of:
        outside += f" OR {col} >= {fmt(bounds[-1])}"
    preds.append(outside)
    return preds


def read_bars_jdbc(spark: SparkSession, url: str, table: str, market: str, first: dt.date, last: dt.date,
                   as_of: dt.date | None = None, fetch_size: int = 10_000, **connection: str) -> DataFrame:
    """Raw loads of ``table`` read in parallel, one query per session month."""
    mkt = _market(market)
    props = {"fetchsize": str(fetch_size), **connection}
    df = spark.read.jdbc(url, table, predicates=month_predicates(first, last, mkt.is_us, as_of), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema(mkt.is_us).fields])


def extract_to_store(spark: SparkSession, url: str, table: str, market: str, out: str,
                     first: dt.date, last: dt.date, as_of: dt.date | None = None, **connection: str) -> None:
    """Land the raw loads of a database table in ``out``, partitioned by session month."""
    mkt = _market(market)
    raw = read_bars_jdbc(spark, url, table, mkt, first, last, as_of, **connection)
    month = (
        F.substring(F.col("date"), 1, 6) if mkt.is_us else F.date_format("date1", "yyyyMM")
    )
    (
        raw.withColumn("session_month", F.coalesce(month, F.lit("unknown")))
        .write.mode("overwrite")
        .partitionBy("session_month")
        .parquet(out)
    )
