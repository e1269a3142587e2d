"""Language-model scores of texts by context-tree weighting, beside a word-frequency baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.context_tree import DEPTH, byte_code_lengths, coded, grams
from barscope.llm.shingles import words_of
from barscope.llm.tables import slices, stored

#: Bytes with their contexts at most whose code lengths are sent to every task; those of the others are joined.
COMMON_CODES = 1 << 19

#: Words at most whose counts are sent to every task; counts of the others are joined.
COMMON_WORDS = 1 << 19

#: Bytes of text that are scored together. Each takes about a hundred bytes of memory meanwhile.
SCORED_BYTES = 500_000

#: Added to every word's count in the baseline.
SMOOTHING = 0.1

_END_WORD = xxhash.xxh3_64_intdigest(b"\n")
_WORD, _GRAM = 0, 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A text's tokens as signed 64-bit hashes: its words, then an end."""
    return np.array([*map(xxhash.xxh3_64_intdigest, words), _END_WORD], np.uint64).view(np.int64)


def corpus_counts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(kind, key, n, learned): how often each token (kind 0) and each byte with its context (kind 1) occurs.

    ``docs`` has text and held_out. ``learned`` counts only texts that are not held out; tokens are counted in no others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = batch.column(1).to_pylist()
            for learned in (True, False):
                texts = [words_of(t.as_py()) for t, h in zip(batch.column(0), held, strict=True) if h != learned]
                if not texts:
                    continue
                found = {_GRAM: grams([coded(t, depth) for t in texts], depth)[0].view(np.int64)}
                if learned:
                    found[_WORD] = np.concatenate([word_hashes(t) for t in texts])
                for kind, keys in found.items():
                    keys, n = np.unique(keys, return_counts=True)
                    columns = [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(n, pa.int64()), pa.array(n * learned, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "n", "learned"])

    counted = docs.select(F.col("text").cast("string"), "held_out").mapInArrow(count, "kind byte, key long, n long, learned long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def frequent(table: DataFrame, most: int) -> DataFrame:
    """The rows of ``table`` with the largest ``n``, at most ``most`` of them; rows of about equal ``n`` go together."""
    size = F.floor(F.log2("n") * 16)
    sizes = table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # a thousand rows at most
    least, total = None, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return table.where(size >= least if least is not None else F.lit(False))


def _by_key(table: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The keys of ``table`` in order, and their values in ``column``."""
    rows = table.select("key", column).toArrow()
    keys, values = (rows.column(c).to_numpy() for c in ("key", column))
    order = np.argsort(keys)
    return keys[order], values[order]


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def language_model_scores(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    common_codes: int = COMMON_CODES,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """How probable each text of ``docs`` (doc_id, text) is under a model of the others.

    The model learns from the rows for which ``held_out`` is false. A text is the sequence of
    its words (between ASCII white space, A-Z in lower case) and an end; null counts as empty.

    Returns a row for each row of ``docs``: doc_id, held_out, n_tokens, n_bytes as coded, score
    (log10 probability by context-tree weighting), bits_per_byte (its code length per byte),
    and for the word-frequency baseline n_known (tokens that the training texts have), train_tokens
    and base_score. Without training texts every bit has probability one half, and base_score is null.

    The tree has every context of the training texts. The code lengths of the most common bytes with
    their contexts are sent to every task, and so are the counts of the most common words; the
    others are joined.
    """
    spark = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    counts = stored(corpus_counts(docs.select("text", held.alias("held_out")), depth), "corpus-counts")
    codes = stored(byte_code_lengths(counts.where(F.col("kind") == _GRAM), depth), "code-lengths")
    common_bits = spark.sparkContext.broadcast(_by_key(frequent(codes, common_codes), "bits"))
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    known, n = _by_key(frequent(words, common_words), "n")
    common = spark.sparkContext.broadcast((known, np.log10(n + SMOOTHING)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = common.value
        for batch in slices(batches, column=2, most=SCORED_BYTES):
            texts = [words_of(t.as_py()) for t in batch.column(2)]
            data = [coded(t, depth) for t in texts]
            keys, owner = grams(data, depth)
            keys = keys.view(np.int64)
            at, found = _lookup(common_bits.value[0], keys)
            bits = np.bincount(owner[found], common_bits.value[1][at[found]], len(texts))
            ends = np.r_[0, np.cumsum(np.bincount(owner[~found], minlength=len(texts)))]
            rare_codes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[~found]))
            n_known, sums, rare = [], [], []
            for text in texts:
                hashes = word_hashes(text)
                at, found = _lookup(known, hashes)
                n_known.append(int(found.sum()))
                sums.append(float(logs[at[found]].sum()))
                rare.append(hashes[~found])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1),
                    pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array([len(d) - depth for d in data], pa.int64()),
                    pa.array(bits, pa.float64()), rare_codes,
                    pa.array(n_known, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.int64())),
                ],
                ["doc_id", "held_out", "n_tokens", "n_bytes", "bits", "rare_codes", "n_common", "common", "rare"],
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_bytes long, bits double, rare_codes array<long>, "
        "n_common long, common double, rare array<long>"
    )
    rows = docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), F.col("text").cast("string")).mapInArrow(score, schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")

    smoothed = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    others = rows.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    others = others.groupBy("row").agg(F.count("n").alias("n_other"), F.sum(smoothed).alias("other"))
    longer = rows.select("row", F.explode("rare_codes").alias("key")).join(codes.select("key", F.col("bits").alias("more")), "key")
    longer = longer.groupBy("row").agg(F.sum("more").alias("more"))
    bits = F.col("bits") + F.coalesce("more", F.lit(0.0))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("train_tokens"), F.count("*").alias("distinct")).first()
    unit = F.log10(F.lit(total["train_tokens"] + SMOOTHING * (total["distinct"] + 1)))
    base = F.col("common") + F.coalesce("other", F.lit(0.0)) - F.col("n_tokens") * unit
    return rows.join(others, "row", "left").join(longer, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_bytes", (-bits * math.log10(2)).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
        (F.col("n_common") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(total["train_tokens"]).cast("long").alias("train_tokens"),
        F.when(F.lit(total["train_tokens"] > 0), base).alias("base_score"),
    )
