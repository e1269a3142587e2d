"""Latest-load-wins reduction of bar loads to one state per (symbol, session).

Rule: per key keep the load with the greatest ``loaded_at``; loads equal in
every column count once; if *different* loads share the greatest
``loaded_at``, the key is a conflict and has no clean bar.

The rule is written as one aggregation whose partial state is itself a load
record (key, loaded_at, conflict flag, values).  That makes it associative,
commutative and idempotent, so:

* Spark combines it map-side before the shuffle: a heavily polled symbol
  (many intraday loads per session) is collapsed per task, and the shuffle
  is keyed by (symbol, session), so no single task receives a symbol's
  whole history of loads;
* the same function merges a new batch into an existing state table
  (upserts, streaming micro-batches) and gives the same result as cleaning
  all loads at once, in any batching and any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barscope.functions.columns import utc_day

KEY = ("symbol", "date1")


def as_states(loads: DataFrame, values: list[str]) -> DataFrame:
    """Raw loads with a valid session date, as state records (conflict = false)."""
    return loads.filter(F.col("date1").isNotNull()).select(
        *KEY, "loaded_at", F.lit(False).alias("conflict"), *values
    )


def reduce_latest(states: DataFrame, values: list[str], key: tuple[str, ...] = KEY) -> DataFrame:
    """Reduce state records to one per key: ``symbol, date1, loaded_at, conflict, <values>``.

    Among the records with the greatest ``loaded_at`` the maximum and minimum
    of ``(conflict, values)`` are taken; if the maximum carries a conflict or
    the two differ, there were different loads at that instant.
    """
    ts = F.unix_micros("loaded_at")
    conflict = F.col("conflict").cast("int")
    vals = F.struct(*[F.col(c) for c in values])
    agg = states.groupBy(*key).agg(
        F.max(F.struct(ts.alias("ts"), conflict.alias("c"), vals.alias("v"))).alias("hi"),
        F.min(F.struct((-ts).alias("ts"), conflict.alias("c"), vals.alias("v"))).alias("lo"),
    )
    is_conflict = (F.col("hi.c") == 1) | ~F.col("hi.v").eqNullSafe(F.col("lo.v"))
    return agg.select(
        *key,
        F.timestamp_micros("hi.ts").alias("loaded_at"),
        is_conflict.alias("conflict"),
        *[F.when(~is_conflict, F.col(f"hi.v.{c}")).alias(c) for c in values],
    )


def clean_from_states(states: DataFrame, values: list[str]) -> DataFrame:
    """Clean bars (non-conflict keys) of a reduced state table."""
    return states.filter(~F.col("conflict")).select(*KEY, *values, "loaded_at")


def clean_bars(loads: DataFrame, values: list[str]) -> DataFrame:
    """One clean bar per (symbol, date1): ``symbol, date1, <values>, loaded_at``."""
    return clean_from_states(reduce_latest(as_states(loads, values), values), values)


def daily_states(loads: DataFrame, values: list[str]) -> DataFrame:
    """State records of each key at the end of every day on which it was loaded, ``known_from`` (UTC).

    The latest load wins, so the loads of a day reduce to the state at its end, whatever came before.
    """
    states = as_states(loads, values).select("*", utc_day(F.col("loaded_at")).alias("known_from"))
    return reduce_latest(states, values, (*KEY, "known_from"))


def bar_versions(loads: DataFrame, values: list[str]) -> DataFrame:
    """What was known of each key from day to day: state records with ``known_from`` and ``known_until``.

    ``known_until`` is the day on which a later load replaced the state, NULL for the state that still holds.
    """
    later = Window.partitionBy(*KEY).orderBy("known_from")
    return daily_states(loads, values).withColumn("known_until", F.lead("known_from").over(later))
