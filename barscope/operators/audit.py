"""Row-level accounting of raw bar loads: what cleaning keeps, drops and refuses.

Raw loads are first reduced to distinct rows with their multiplicity ``n``
(exact repeats collapse map-side), then each distinct row with a valid
session date is classified within its (symbol, date1) key:

* ``kept``       - the only distinct row at the key's latest ``loaded_at``;
* ``conflict``   - one of several different rows at the latest ``loaded_at``;
* ``superseded`` - an older load.

Rows without a valid session date are ``bad_date``.  The classification
agrees with :func:`barscope.operators.cleaning.reduce_latest` by
construction of the same rule; tests check both against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.operators.cleaning import KEY, as_states, reduce_latest

def classify_loads(loads: DataFrame, values: list[str]) -> DataFrame:
    """Distinct raw rows with ``n`` (multiplicity) and ``status``.

    Each key's latest ``loaded_at`` and the number of different rows at that
    instant come from two aggregations, both combined map-side; the distinct
    rows then join them on ``(symbol, date1, loaded_at)``.  A key loaded very
    many times therefore spreads its rows over tasks by load instant, instead
    of landing whole in one window group.
    """
    cols = ["symbol", "date_text", "date1", *values, "loaded_at"]
    distinct = loads.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    bad = distinct.filter(F.col("date1").isNull()).withColumn("status", F.lit("bad_date"))
    valid = distinct.filter(F.col("date1").isNotNull())
    latest = (
        valid.groupBy("symbol", "date1", "loaded_at")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("symbol", "date1")
        .agg(F.max(F.struct("loaded_at", "rows")).alias("top"))
        .select("symbol", "date1", F.col("top.loaded_at").alias("loaded_at"), F.col("top.rows").alias("_n_latest"))
    )
    status = (
        F.when(F.col("_n_latest").isNull(), F.lit("superseded"))
        .when(F.col("_n_latest") > 1, F.lit("conflict"))
        .otherwise(F.lit("kept"))
    )
    valid = valid.join(latest, ["symbol", "date1", "loaded_at"], "left").select(*cols, "n", status.alias("status"))
    return bad.unionByName(valid)


def rejected_rows(loads: DataFrame, values: list[str]) -> DataFrame:
    """One row per refused raw row (repeats included): ``symbol, date_text, loaded_at, reason``.

    Refused rows are picked from the raw loads themselves: rows without a
    valid session date, and rows loaded at the latest instant of a key that
    cleaning finds in conflict.  Those few keys come from the same map-side
    reduction that makes clean bars; repeats stay as they were loaded.
    """
    out = ["symbol", "date_text", "loaded_at"]
    bad = loads.filter(F.col("date1").isNull()).select(*out, F.lit("bad_date").alias("reason"))
    instants = reduce_latest(as_states(loads, values), values).filter("conflict").select(*KEY, "loaded_at")
    conflicts = (
        loads.filter(F.col("date1").isNotNull())
        .join(instants, ["symbol", "date1", "loaded_at"])
        .select(*out, F.lit("conflict").alias("reason"))
    )
    return bad.unionByName(conflicts)


def quality_counts(classified: DataFrame) -> DataFrame:
    """One row of counts; raw_rows = bad_dates + conflicts + exact_repeats + superseded + clean_rows."""
    st, n = F.col("status"), F.col("n")
    kept = st == "kept"

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint")

    return classified.agg(
        total(n).alias("raw_rows"),
        total(F.when(st.isin("kept", "superseded"), n - 1)).alias("exact_repeats"),
        F.count_if(st == "superseded").alias("superseded"),
        total(F.when(st == "bad_date", n)).alias("bad_dates"),
        total(F.when(st == "conflict", n)).alias("conflicts"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(kept & F.col("close").isNull()).alias("null_close"),
        F.count_if(kept & F.col("volume").isNull()).alias("null_volume"),
        F.count_if(kept & (F.col("low") == 0)).alias("zero_low"),
    )


def repeated_keys(loads: DataFrame, values: list[str]) -> DataFrame:
    """(symbol, date1) keys with more than one raw row: ``n_rows, n_versions, last_load``."""
    versions = (
        loads.filter(F.col("date1").isNotNull())
        .groupBy("symbol", "date1", *values)
        .agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last"))
    )
    return (
        versions.groupBy("symbol", "date1")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.max("last").alias("last_load"),
        )
        .filter(F.col("n_rows") > 1)
    )
