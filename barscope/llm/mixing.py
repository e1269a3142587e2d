"""Mixing sources to target weights by Pfair scheduling of their blocks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barscope.llm.tables import stored

#: Slots after which the schedule repeats; weights are rounded to multiples of one slot.
PERIOD = 1024

#: Slots that are planned before they are joined to those before them.
STRETCH = 256

#: Characters of text in a block of a source.
BLOCK_CHARS = 65_536

#: Default target weights are the sources' sizes to this power, which lifts small sources.
FLATTENING = 0.7

#: Documents of a source that one task puts in order.
CHUNK_ROWS = 20_000


def _release(done: Column, share: Column, period: Column) -> Column:
    """First slot that the block after ``done`` blocks may take."""
    return F.floor(done * period / share)


def _deadline(done: Column, share: Column, period: Column) -> Column:
    """Slot before which the block after ``done`` blocks must have run."""
    return F.ceil((done + 1) * period / share)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _earliest_deadline_first(shares: Column, members: Column, period: Column) -> Column:
    """For each slot of a period, the index of the share whose sources have the turn.

    Sources with equal shares have equal deadlines and take turns, so only different shares
    are compared. There are few: those of n sources in 8 n slots are at most 4 times the root of n.
    """

    def step(state: Column, slot: Column) -> Column:
        waiting = F.transform(
            F.arrays_zip(state["done"].alias("done"), shares.alias("share"), members.alias("members")),
            lambda x, i: _once(
                F.floor(x["done"] / x["members"]),
                lambda block: F.when(
                    _release(block, x["share"], period) <= slot,
                    F.struct(_deadline(block, x["share"], period).alias("deadline"), i.alias("i")),
                ),
            ),
        )

        def taken(chosen: Column) -> Column:
            return F.struct(
                F.transform(state["done"], lambda n, i: F.when(i == chosen, n + 1).otherwise(n)).alias("done"),
                F.concat(state["slots"], F.array(chosen)).alias("slots"),
            )

        return _once(F.array_min(waiting)["i"], taken)

    def stretch(slots: Column, first: Column) -> Column:
        """The slots from ``first`` on, added to those before as an array of their own, so that few are copied."""
        last = F.least(first + STRETCH, period) - 1
        start = F.struct(slots["done"].alias("done"), F.lit([]).cast("array<int>").alias("slots"))
        done = F.aggregate(F.sequence(first, last), start, step)
        return _once(done, lambda d: F.struct(d["done"].alias("done"), F.concat(slots["slots"], F.array(d["slots"])).alias("slots")))

    none = F.struct(F.transform(shares, lambda _: F.lit(0).cast("long")).alias("done"), F.lit([]).cast("array<array<int>>").alias("slots"))
    firsts = F.sequence(F.lit(0).cast("long"), period - 1, F.lit(STRETCH).cast("long"))
    return F.aggregate(firsts, none, stretch, lambda state: F.flatten(state["slots"]))


def source_slots(sizes: DataFrame, weights: Mapping[str, float] | None = None, period: int = PERIOD) -> DataFrame:
    """(source, share, period, slots): each source's slots within a period.

    ``sizes`` has a row (source, size) for each source. ``weights`` gives target weights by
    source; sources that it leaves out get none of their own and share the least weight, one slot.
    Without it, weights follow the sizes to the power ``FLATTENING``. Every source gets a slot
    at least; with many sources the period grows to eight slots for each.
    """
    if weights is None:
        weight = F.pow(F.greatest(F.col("size"), F.lit(1)).cast("double"), F.lit(FLATTENING))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weight = F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(0.0)).cast("double")
    every = Window.partitionBy()
    exact = F.col("weight") / F.greatest(F.sum("weight").over(every), F.lit(1e-300)) * (F.col("period") - F.col("n"))
    rounded = (
        sizes.select("source", weight.alias("weight"), F.count("*").over(every).alias("n"))
        .withColumn("period", F.greatest(F.lit(period), 8 * F.col("n")).cast("long"))
        .withColumn("exact", exact)
        .withColumn("share", 1 + F.floor("exact"))
        .withColumn("spare", F.col("period") - F.sum("share").over(every))
        .withColumn("rank", F.row_number().over(every.orderBy(F.desc(F.col("exact") - F.floor("exact")), "source")))
    )
    # what rounding down leaves over goes to the largest remainders; a round gives each source one
    extra = F.floor((F.col("spare") - F.col("rank") + F.col("n")) / F.col("n"))
    shares = rounded.select("source", (F.col("share") + F.greatest(extra, F.lit(0))).alias("share"), "period")
    alike = Window.partitionBy("share")
    members = stored(
        shares.select("*", F.count("*").over(alike).alias("members"), (F.row_number().over(alike.orderBy("source")) - 1).alias("member")),
        "source-shares",
    )
    kinds = members.where("member = 0").groupBy("period").agg(F.sort_array(F.collect_list(F.struct("share", "members"))).alias("kinds"))
    order = _earliest_deadline_first(F.col("kinds.share"), F.col("kinds.members"), F.col("period"))
    turns = kinds.select("kinds", order.alias("order")).select("kinds", F.posexplode("order").alias("slot", "i"))
    turns = turns.select(F.col("kinds")[F.col("i")].alias("kind"), "slot").select("kind.*", "slot")
    turn = F.row_number().over(Window.partitionBy("share").orderBy("slot")) - 1
    turns = turns.select("share", "slot", (turn % F.col("members")).alias("member"))
    slots = F.sort_array(F.collect_list("slot")).alias("slots")
    return members.join(turns, ["share", "member"]).groupBy("source", "share", "period").agg(slots)


def _scheduled(rows: DataFrame, weights: Mapping[str, float] | None, block_chars: int, period: int) -> DataFrame:
    """``rows`` (doc_id, source, size, content and others) with start, block, share, period and slot."""
    chunks = 1 + rows.count() // CHUNK_ROWS
    # rows without an id are told apart by their texts
    key = F.xxhash64("doc_id", F.coalesce(F.col("doc_id"), F.col("content")), F.lit("order"))
    rows = rows.withColumn("key", key).drop("content").withColumn("chunk", F.pmod("key", F.lit(chunks)))
    loads = stored(rows.groupBy("source", "chunk").agg(F.sum("size").alias("load")), "source-loads")
    before = F.sum("load").over(Window.partitionBy("source").orderBy("chunk")) - F.col("load")
    starts = loads.select(F.col("source").alias("s"), F.col("chunk").alias("c"), before.alias("before"))
    sizes = loads.groupBy("source").agg(F.sum("load").alias("size"))
    slots = stored(source_slots(sizes, weights, period), "source-slots").withColumnRenamed("source", "of")

    within = Window.partitionBy("source", "chunk").orderBy("key", "doc_id", "size")
    block = F.floor(F.col("start") / block_chars)
    return (
        rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
        .withColumn("start", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("block", block)
        .join(slots, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("slot", F.floor(F.col("block") / F.col("share")) * F.col("period") + F.get("slots", (F.col("block") % F.col("share")).cast("int")))
        .drop("s", "c", "of", "before", "slots", "chunk", "key")
    )


def _measured(docs: DataFrame, *others: Column) -> DataFrame:
    """(doc_id, source, size, content) of ``docs``, with ``others``; content is a hash of texts without a doc_id."""
    text = F.col("text").cast("string")
    size = F.coalesce(F.length(text), F.lit(0)).cast("long")
    content = F.when(F.col("doc_id").isNull(), F.xxhash64(text))
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), content.alias("content"), *others)


def mixing_schedule(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS, period: int = PERIOD
) -> DataFrame:
    """When each document of ``docs`` (doc_id, source, text) has its turn in the mix.

    Each source's documents are put in a fixed shuffled order and cut into blocks of
    ``block_chars`` characters; a document belongs to the block in which it starts. The block
    after n others of its source may run from slot floor(n / w) and must have run before slot
    ceil((n + 1) / w), w being the source's target weight. Taking the earliest deadline first
    meets them all: while no source has run out, every source is less than one block away from
    its weight after any number of slots. Then the others go on in the same proportions.

    Returns a row for each row of ``docs``: doc_id, source, n_chars, start (characters of the
    source before it), block, release, deadline, slot. Null texts have no characters; rows
    without a source form a source of their own. Nothing is dropped or repeated.

    The order of slots repeats after ``period`` slots, and its table has only that much; by its size the planner
    broadcasts it or not. A source's running sum is taken in chunks, so a large source is spread over many tasks.
    """
    rows = _measured(docs)
    share, length = F.col("share"), F.col("period")
    return _scheduled(rows, weights, block_chars, period).select(
        "doc_id", "source", F.col("size").alias("n_chars"), "start", "block",
        _release(F.col("block"), share, length).alias("release"),
        _deadline(F.col("block"), share, length).alias("deadline"),
        "slot",
    )


def mixed(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS, period: int = PERIOD
) -> DataFrame:
    """The rows of ``docs`` with all their columns, in the order of ``mixing_schedule``.

    Written out, the files hold the mix from the first to the last.
    """
    planned = _scheduled(_measured(docs, F.struct("*").alias("row")), weights, block_chars, period)
    order = ["slot", "start", "doc_id"]
    return planned.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
