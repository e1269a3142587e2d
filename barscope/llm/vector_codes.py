"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.neighbour_tree import NeighbourTree
from barscope.llm.tables import stored

#: Equal parts of a vector, and entries of each part's codebook (256 at most).
PARTS, ENTRIES = 16, 64

#: Times that the codebooks are fitted to the vectors.
ROUNDS = 2

#: A component is stored as the whole number of such steps below it.
STEPS_PER_UNIT = 256

#: Components of this size or more are left out: squared distances would not fit 64 bits.
LARGEST = 1e6


def _codable(vector: Column, parts: int) -> Column:
    size = F.size(vector)
    whole = F.forall(vector, lambda x: F.abs(x) < LARGEST)
    return F.coalesce((size > 0) & (size % parts == 0) & whole, F.lit(False))


def _steps(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors (rows of equal length) as integers: (row, part, position)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * STEPS_PER_UNIT).astype(np.int64).reshape(len(column), parts, -1)


def _refitted(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean, rounded down, of the parts that it is nearest to.

    Tasks return sums only, one number for each component of the codebooks and one for each entry.
    """
    parts, entries, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast([NeighbourTree(book) for book in codebooks])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, width + 1, entries), np.int64)
        for batch in batches:
            steps = _steps(batch.column(0), parts)
            for p, tree in enumerate(shared.value):
                code, _ = tree.nearest(steps[:, p])
                for k, weights in enumerate([*steps[:, p].T, None]):
                    totals[p, k] += np.bincount(code, weights, entries).astype(np.int64)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * (width + 1) * entries, np.int64)
    totals[sums.column("cell").to_numpy()] = sums.column("total").to_numpy()
    totals = totals.reshape(parts, width + 1, entries).transpose(0, 2, 1)
    used = totals[:, :, -1:]
    return np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), codebooks)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """A code of ``parts`` bytes for every vector of ``vectors`` (vec_id, embedding, label).

    Components become integers, in steps of 1/256, and all else is integer arithmetic. The codebook
    of a part starts as that part of the ``entries`` vectors with the smallest vec_id. In each round
    every part goes to its nearest entry, of equally near ones the first, and every entry to the mean of its parts,
    rounded down. A tree over each codebook finds the nearest entry without looking at all of them.

    Returns vec_id, label, code (hexadecimal, two digits a part), error (squared distance from the entries),
    label_error (the errors of all vectors with that label; null is a label too) and
    codebooks_sha256 (of all entries' components, joined by commas).

    Left out are vectors that are null or empty, hold a component that is null, not finite or a million or
    more, can't be cut into equal parts, or differ in length from the one with the smallest vec_id. Rows without a vec_id
    are coded and come last in the choice of first entries; repeated rows are all coded. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    rows = rows.where(_codable(F.col("vector"), parts))
    least = [F.asc_nulls_last("vec_id"), F.asc("vector")]
    length = F.size("vector")
    first = rows.orderBy(*least).select(length.alias("length")).first()
    schema = "vec_id long, label long, code string, error long"
    if first is None:
        return rows.sparkSession.createDataFrame([], schema + ", label_error long, codebooks_sha256 string")
    rows = rows.where(length == first.length)
    start = rows.orderBy(*least).limit(entries).select("vector").toArrow().column("vector").combine_chunks()
    codebooks = _steps(start, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _refitted(rows, codebooks)
    trees = rows.sparkSession.sparkContext.broadcast([NeighbourTree(book) for book in codebooks])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column(2), parts)
            found = [tree.nearest(steps[:, p]) for p, tree in enumerate(trees.value)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = np.sum([squares for _, squares in found], axis=0)
            names = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), names, pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    coded = stored(rows.mapInArrow(encode, schema), "vector-codes")
    # a stored table on both sides: the planner knows its size, and can split a label that holds many rows
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
