"""Quality rules: fixed limits, and an isolation forest over rule statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barscope.llm.shingles import windows
from barscope.llm.tables import stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

#: Trees of the forest, and clean labelled documents that each has at least, if there are so many.
TREES, TREE_ROWS = 200, 256

#: Path lengths are rounded to so many decimals, so that a table of all that occur stays small.
LENGTH_DECIMALS = 3

#: Share of the clean labelled documents that the calibrated threshold may reject.
CLEAN_LOSS = 0.001

STATISTICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits"
]

_UPPER = bytes(range(65, 91))
_WHITE_SPACE = " \t\n\v\f\r"


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    found = windows(words, WINDOW_WORDS) if len(words) >= WINDOW_WORDS else np.empty(0, np.uint64)
    _, at, times = np.unique(found, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[at] > 1)
    np.add.at(repeated, starts, 1)
    np.add.at(repeated, starts + WINDOW_WORDS, -1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, _WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int((np.cumsum(repeated) > 0).sum()),
        len(lines),
        len(data) - len(data.translate(None, _UPPER)),
        text.count("!") + text.count("?"),
        len(data) - len(data.translate(None, b"0123456789")),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, ``STATISTICS``) of every row of ``docs`` (doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema)


def features(statistics: np.ndarray) -> np.ndarray:
    """What the forest splits on: rates that do not depend on a text's length."""
    words, chars, symbols, dup_lines, repeated, lines, upper, marks, digits = statistics.T.astype(float)
    words, chars, lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.column_stack([
        chars / words, symbols / words, dup_lines / lines, repeated / words, upper / chars, marks / words, digits / chars
    ])


def grown_tree(rows: np.ndarray, seed: int) -> np.ndarray:
    """The nodes (feature, low, split, high, left, right, path length) of a tree of random splits of ``rows``."""
    nodes: list[list[float]] = []
    _grow(rows, 0, int(np.ceil(np.log2(max(min(len(rows), TREE_ROWS), 2)))), nodes, np.random.default_rng(seed))
    return np.array(nodes)


def _grow(rows: np.ndarray, depth: int, most: int, nodes: list[list[float]], random: np.random.Generator) -> int:
    """Adds a node and those below; returns its number."""
    at = len(nodes)
    low, high = rows.min(axis=0), rows.max(axis=0)
    feature = int(random.integers(rows.shape[1]))
    split = random.uniform(low[feature], high[feature])
    nodes.append([feature, low[feature], split, high[feature], -1, -1, depth + _expected_path(len(rows))])
    if depth < most and len(rows) > 1:
        left = rows[:, feature] <= split
        for column, part in ((4, rows[left]), (5, rows[~left])):
            if len(part):
                nodes[at][column] = _grow(part, depth + 1, most, nodes, random)
    return at


class IsolationForest:
    """Trees of random splits; a row that few splits set apart is an anomaly.

    A row outside the range of a node's own rows is set apart at that node.
    """

    def __init__(self, trees: list[np.ndarray]):
        self.trees = trees

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that set each row apart."""
        total = np.zeros(len(rows))
        for nodes in self.trees:
            active, at, depth = np.arange(len(rows)), np.zeros(len(rows), np.int64), 0
            while len(active):
                node = nodes[at]
                value = rows[active, node[:, 0].astype(np.int64)]
                outside = (value < node[:, 1]) | (value > node[:, 3])
                below = np.where(value <= node[:, 2], node[:, 4], node[:, 5]).astype(np.int64)
                leaf = ~outside & (below < 0)
                total[active[outside]] += depth
                total[active[leaf]] += node[leaf, 6]
                on = ~outside & ~leaf
                active, at, depth = active[on], below[on], depth + 1
        return total / len(self.trees)


def _expected_path(n: int) -> float:
    """Mean path length of a random search tree with ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grown_forest(clean: DataFrame) -> IsolationForest | None:
    """A forest of all rows of ``clean`` (doc_id, ``STATISTICS``); none without a row.

    The rows are dealt out to the trees, each to as many as it takes to give every tree ``TREE_ROWS``. Trees grow
    in tasks of their own, and no deeper with more rows, so the forest's size is bounded.
    """
    rows = clean.count()
    if not rows:
        return None
    turns = min(TREES, math.ceil(TREES * TREE_ROWS / rows))
    order = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(F.xxhash64("doc_id", t), t.alias("tree"))))
    dealt = clean.select(F.explode(F.slice(order, 1, turns)["tree"]).alias("tree"), "doc_id", *STATISTICS)

    def grow(group: pa.Table) -> pa.Table:
        tree = group.column("tree")[0].as_py()
        group = group.sort_by([(c, "ascending") for c in ("doc_id", *STATISTICS)])  # the same tree in every run
        nodes = grown_tree(features(_matrix(group)), seed=tree)
        return pa.table({"tree": pa.array([tree], pa.int32()), "nodes": pa.array([nodes.ravel()], pa.list_(pa.float64()))})

    trees = dealt.groupBy("tree").applyInArrow(grow, "tree int, nodes array<double>").orderBy("tree").collect()  # at most TREES rows
    return IsolationForest([np.array(t.nodes).reshape(-1, 7) for t in trees])


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in STATISTICS])


def least_path(judged: DataFrame) -> float:
    """The path length below which a row is rejected, from all rows of ``judged`` (path_length, clean)."""
    counts = judged.groupBy("path_length").agg(F.count_if("clean").alias("clean"), F.count_if(~F.col("clean")).alias("other"))
    counts = counts.orderBy("path_length").toArrow()  # a few ten thousand rounded lengths at most
    lengths, clean, other = (counts.column(c).to_numpy() for c in ("path_length", "clean", "other"))
    least = lengths[np.searchsorted(np.cumsum(clean), int(CLEAN_LOSS * (clean.sum() - 1)), side="right")]
    if not other.any():
        return float(least)
    # of the thresholds that lose so few clean rows, the one farthest from both sides
    return float(least + np.max(lengths[(other > 0) & (lengths < least)], initial=lengths[0])) / 2


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) are fit for training.

    A document with fewer than ``MIN_WORDS`` words, or with more than ``MAX_REPEATED_PERCENT``
    in a hundred of them in repeated windows, fails the base rules. The others are kept unless
    the forest sets them apart more quickly than nearly all clean documents. It is grown
    and calibrated on all rows of ``labels`` (doc_id, quality: 1 clean, 0 not) that pass the base rules.
    Without a clean labelled row the base rules decide alone.

    Returns a row for each row of ``docs``: doc_id, ``STATISTICS``, base_failed, path_length
    (null without a forest) and kept. Null texts count as empty and fail.
    """
    rows = stored(document_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    marked = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marked = marked.agg(F.min("quality").alias("quality")).join(rows.where("not base_failed"), "doc_id")
    marked = stored(marked.select("doc_id", (F.col("quality") > 0).alias("clean"), *STATISTICS), "labelled-statistics")
    forest = grown_forest(marked.where("clean"))
    if forest is None:
        return rows.select("*", F.lit(None).cast("double").alias("path_length"), (~F.col("base_failed")).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths = shared.value.path_lengths(features(_matrix(batch))).round(LENGTH_DECIMALS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths)], [*batch.schema.names, "path_length"])

    def judged(table: DataFrame) -> DataFrame:
        return table.mapInArrow(judge, T.StructType([*table.schema, T.StructField("path_length", T.DoubleType())]))

    least = least_path(judged(marked))
    return judged(rows).withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= least))
