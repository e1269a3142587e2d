"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.tables import FILTER_SLOTS, stored

#: Characters of the normalised text that the prefix hash covers.
PREFIX_CHARS = 64


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+", "")


def exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, slots: int = FILTER_SLOTS, digests: bool = False
) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    ``docs`` needs doc_id and text; other columns are ignored. Of a group, the row with the
    longest original text stays, then the one with the smallest doc_id.

    Returns a row for each row of ``docs``: doc_id, keep_id (doc_id of the row that stays),
    group_size and kept. Null texts count as empty, and empty texts are equal to each other.
    Rows that share doc_id and text share their fate. A row without doc_id stays only if no
    row of its group has one.

    Lengths and prefix hashes of all rows are counted first. Only rows that share both with
    another row have their full text hashed. The groups that survive are sent to the tasks
    as a set of at most ``slots`` hashes. A row that falls in it by chance is hashed in vain,
    which changes no result. Texts are never shuffled.

    With ``digests``, all texts are hashed and text_sha256 is returned too: the SHA-256 of the
    text without white space, in lower-case hex.
    """
    bare = without_white_space(F.col("text"))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("n_chars"),
        bare.alias("bare"),
    ).select(
        "*",
        F.length("bare").alias("size"),
        F.xxhash64(F.substring("bare", 1, prefix_chars)).alias("head"),
    )
    slot = F.pmod(F.xxhash64("size", "head"), F.lit(slots))
    shared = rows.groupBy("size", "head").count().where("count > 1").select(slot.alias("slot"))
    shared = stored(shared.distinct(), "shared-prefixes")

    digest = F.sha2("bare", 256)
    hashed = rows.join(F.broadcast(shared), slot == shared["slot"], "left").select(
        "doc_id", "n_chars", "size", "head", F.when(F.col("slot").isNotNull(), digest).otherwise("").alias("full"),
        *[digest.alias("text_sha256")] * digests,
    )
    hashed = stored(hashed, "text-hashes")
    group = ["size", "head", "full"]
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id")))
    groups = hashed.groupBy(*group).agg(best.alias("best"), F.count("*").alias("group_size"))
    # only groups of several rows are looked up; stored, so that the join can broadcast them or split a large group
    groups = stored(groups.where("group_size > 1"), "equal-texts")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(-F.col("best.id"))
    return hashed.join(groups, group, "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.col("doc_id").isNull() & keep.isNull()).alias("kept"),
        *["text_sha256"] * digests,
    )
