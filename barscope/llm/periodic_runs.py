"""Periodic runs of words in texts: stretches that repeat the same few words again and again."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.tables import slices

#: A run has this many words at least, and repeats its period this many times at least.
LEAST_WORDS, LEAST_TIMES = 6, 4

#: A smaller class of suffixes up to this size is put into a larger one place by place.
FEW = 16

Run = tuple[int, int, int]


def _ranks(codes: np.ndarray, shared: int) -> list[np.ndarray]:
    """Ranks of all positions by the 1, 2, 4... words from there on, until no two are alike.

    Each array has one more place, for the end of the text, ranked 0. Returns none if no
    ``shared`` words occur twice.
    """
    n = len(codes)
    ranks = [np.append(codes + 1, 0)]
    width = 1
    while True:
        after = np.zeros(n + 1, np.int64)
        after[: max(n - width, 0)] = ranks[-1][width:n]
        _, place = np.unique(ranks[-1][:n] * (n + 2) + after[:n], return_inverse=True)
        ranks.append(np.append(place + 1, 0))
        width *= 2
        if place.max() == n - 1:
            return ranks if width > shared else []


def _edges(ranks: list[np.ndarray], shared: int) -> list[tuple[int, int, int]]:
    """Neighbours in the order of suffixes that share ``shared`` words or more: (words, i, j), longest first."""
    order = np.argsort(ranks[-1][:-1])
    i, j = order[:-1], order[1:]
    common = np.zeros(len(i), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        common += (ranks[k][i + common] == ranks[k][j + common]) * (1 << k)
    best = np.argsort(-common, kind="stable")
    best = best[common[best] >= shared]
    return list(zip(common[best].tolist(), i[best].tolist(), j[best].tolist(), strict=True))


def runs_of(words: list[bytes], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[Run]:
    """All runs (start, length, period) of a word sequence, by start and period.

    A run is a stretch of ``least_words`` words or more in which words a smallest period apart are
    equal, ``least_times`` periods long or longer, that can't be extended either way.

    Suffixes are united in classes that share ever fewer words. Where two positions become neighbours in
    their class, the distance between them is a smallest period; if it fits into the shared words
    often enough, and the words before the two differ, a run starts at the first one.
    """
    shared = min(max(least_words - p, (least_times - 1) * p) for p in range(1, least_words + 1))
    if len(words) <= shared:
        return []
    known: dict[bytes, int] = {}
    codes = [known.setdefault(w, len(known)) for w in words]
    if len(known) == len(codes) or not (ranks := _ranks(np.array(codes, np.int64), shared)):
        return []
    parent = list(range(len(codes)))
    places: dict[int, list[int]] = {}
    runs = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for common, i, j in _edges(ranks, shared):
        a, b = root(i), root(j)
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        if len(small) <= FEW:
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        places[a] = large
        last = len(small) - 1
        for k, x in enumerate(small):
            at = bisect_left(large, x)
            pairs = []
            if at and (k == 0 or large[at - 1] != small[k - 1]):
                pairs.append((large[at - 1], x))
            if at + 1 < len(large) and (k == last or large[at + 1] != small[k + 1]):
                pairs.append((x, large[at + 1]))
            for start, again in pairs:
                period = again - start
                if period * (least_times - 1) <= common and period + common >= least_words:
                    if not start or codes[start - 1] != codes[again - 1]:
                        runs.append((start, period + common, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` but for those that a run holds after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]


SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The periodic runs of every text of ``docs`` (doc_id, text), and the text without their repeats.

    Words are what stands between ASCII white space. Returns a row for each row of ``docs``: doc_id, runs (start and
    length in words, period; see ``runs_of``) and collapsed: all words but those that some run holds after
    its first period, joined by single blanks. Null, empty and blank texts have no runs and an empty ``collapsed``.
    Every text is taken whole by the task that reads it; nothing is shuffled.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column=1):
            found, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = runs_of(words, least_words, least_times)
                found.append(runs)
                texts.append(b" ".join(without_repeats(words, runs)))
            flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, fields), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    text = F.col("text").cast("string").cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(find, SCHEMA)
