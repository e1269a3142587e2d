"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.components import components
from barscope.llm.shingles import SHINGLE_WORDS, circulant_signature, shingle_set
from barscope.llm.tables import possible_matches, stored

#: 32 bands of 4 coordinates: a pair at similarity 0.75 shares no band once in 190,000 times.
BANDS, ROWS = 32, 4

#: Shingles that one verification task holds of each of its two parts of a cluster.
TASK_SHINGLES = 2_000_000


def sketches(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, digest, bands) of every document.

    ``digest`` names the shingle set: documents with equal sets share it. It is null, as is
    ``bands``, without words or without a doc_id.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            counts, digests, bands = [], [], []
            for doc_id, text in zip(ids.to_pylist(), batch.column(1), strict=True):
                shingles = shingle_set(text.as_py(), width)
                counts.append(len(shingles))
                if len(shingles) and doc_id is not None:
                    rows = circulant_signature(shingles, BANDS * ROWS).reshape(BANDS, ROWS)
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), k) for k, r in enumerate(rows)])
                else:
                    digests.append(None)
                    bands.append(None)
            flat = np.array([x for b in bands if b for x in b], np.uint64).view(np.int64)
            offsets = np.cumsum([0, *(BANDS if b else 0 for b in bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), lists],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, schema)


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets with 100 * intersection >= percent * union, enough to join all that are joined.

    The set with the most widely shared members is compared with all others. Those it is
    linked with form one group; every set outside that group is then compared with all.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owner = np.concatenate(sets)[order], owner[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    holders = np.diff(np.r_[first, len(values)])
    run = np.empty(len(values), np.int64)
    run[order] = np.repeat(np.arange(len(first)), holders)
    runs = np.split(run, np.cumsum(sizes)[:-1])

    def partners(i: int) -> np.ndarray:
        shared = runs[i][holders[runs[i]] > 1]
        lengths = holders[shared]
        if not len(shared):
            return np.empty(0, np.int64)
        at = np.arange(lengths.sum()) + np.repeat(first[shared] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
        common = np.bincount(owner[at], minlength=len(sets))
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        linked[i] = False
        return np.flatnonzero(linked)

    centre = int(np.argmax([holders[r].sum() for r in runs]))
    group = partners(centre)
    links = [(centre, int(j)) for j in group]
    outside = np.ones(len(sets), bool)
    outside[group] = outside[centre] = False
    for i in np.flatnonzero(outside):
        links += [(int(i), int(j)) for j in partners(i) if j > i or not outside[j]]
    return links


def _spanning(n: int, links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """A subset of ``links``, fewer than n, that joins the same members."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for i, j in links:
        a, b = root(i), root(j)
        if a != b:
            parent[a] = b
            kept.append((i, j))
    return kept


def _verified(docs: DataFrame, clusters: DataFrame, width: int, percent: int, task_shingles: int) -> DataFrame:
    """Links (a, b) that hold on full shingle sets, for clusters (node, n_shingles, component).

    Small clusters share tasks. A large one is split into parts, and each pair of parts is a
    task of its own, so that no task grows with the cluster.
    """
    load = clusters.groupBy("component").agg(F.sum("n_shingles").alias("load"))
    total = load.agg(F.sum("load")).first()[0] or 0
    shared_tasks = 1 + total // task_shingles
    parts = F.ceil(F.col("load") / task_shingles)
    part = F.pmod(F.xxhash64("node"), parts)
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: j != part),
        lambda j: F.struct(F.col("component").alias("c"), F.least(part, j).alias("i"), F.greatest(part, j).alias("j")),
    )
    alone = F.struct(
        F.lit(None).cast("long").alias("c"), F.pmod(F.xxhash64("component"), F.lit(shared_tasks)).alias("i"), F.lit(0).cast("long").alias("j")
    )
    tasks = clusters.join(load, "component").select(
        "node", "component", F.explode(F.when(parts > 1, pairs).otherwise(F.array(alone))).alias("task")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    texts = possible_matches(texts, F.col("node"), clusters.select("node"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        names, nodes = table.column("component").to_numpy(), table.column("node").to_numpy()
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        out = []
        for start, end in zip(starts, [*starts[1:], len(names)], strict=True):
            sets = [shingle_set(t.as_py(), width) for t in table.column("text").slice(start, end - start)]
            links = _spanning(len(sets), similar_pairs(sets, percent)) if len(sets) > 1 else []
            out += [(nodes[start + i], nodes[start + j]) for i, j in links]
        a, b = zip(*out, strict=True) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = texts.join(tasks, "node").select("task", "component", "node", "text")
    return rows.groupBy("task").applyInArrow(lambda table: verify(table.select(["component", "node", "text"])), "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = 75, task_shingles: int = TASK_SHINGLES
) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents are linked when
    the Jaccard similarity of their sets of ``width``-word shingles is at least ``percent``
    in a hundred. A document with fewer words counts as one shingle; one without words
    (null, empty or white space) is linked with nothing.

    Returns a row for each row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach, its own included) and kept (doc_id = component_id). Rows without
    doc_id are kept, with a null component_id. Rows that share a doc_id count as one document.

    Documents with equal sets are first reduced to one. Documents that agree on a band of
    MinHash coordinates fall in one cluster, and inside a cluster every link is decided on
    full sets.
    """
    found = stored(sketches(docs, width), "sketches")
    sets = found.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    sets = stored(sets, "shingle-sets")
    members = sets.select("node", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    shared = members.join(leaders.where("leader < last").select("band", "leader"), "band")
    clusters = components(shared.select("node", "leader"))
    clusters = stored(clusters.join(sets.select("node", "n_shingles"), "node"), "clusters")
    links = stored(_verified(docs, clusters, width, percent, task_shingles), "links")
    groups = components(links)
    named = sets.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
