"""Text quality from a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.tables import slices

#: Labelled documents at most that the network learns from, and the longest text among them in bytes.
LABELLED_ROWS, LABELLED_BYTES = 4096, 16_384

#: Numbers that stand for a byte, filters, and patterns of a chunk.
BYTE_SIZE, FILTERS, PATTERNS = 8, 32, 24

#: A filter looks at so many bytes, every so many bytes.
WINDOW, STEP = 8, 4

#: Windows of a block; two neighbouring blocks make a chunk, so chunks overlap by half.
BLOCK = 8

#: Blocks of a text that are computed at once.
PIECE_BLOCKS = 4096

EPOCHS, BATCH, RATE, DECAY = 6, 32, 0.004, 1e-4

Weights = dict[str, np.ndarray]


def _windows(text: bytes) -> np.ndarray:
    """All windows of a text, in whole blocks; the last one is filled up with zeros."""
    blocks = 1 + max(0, -(-(len(text) - WINDOW) // STEP)) // BLOCK
    data = np.zeros((blocks * BLOCK - 1) * STEP + WINDOW, np.uint8)
    data[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, WINDOW)[::STEP]


def _pieces(text: bytes) -> list[bytes]:
    """A text in pieces that have one block in common, so that together they have the text's chunks."""
    stride, size = (PIECE_BLOCKS - 1) * BLOCK * STEP, (PIECE_BLOCKS * BLOCK - 1) * STEP + WINDOW
    return [text[at : at + size] for at in range(0, max(len(text) - size + stride, 1), stride)]


class Activations:
    """What the layers make of some texts, down to ``patterns``: the strongest match of each pattern in each text."""

    def __init__(self, w: Weights, texts: list[bytes]):
        windows = [_windows(t) for t in texts]
        self.blocks = np.array([len(x) // BLOCK for x in windows])
        self.starts = np.cumsum(self.blocks) - self.blocks
        self.windows = np.concatenate(windows)
        self.filtered = (w["bytes"][self.windows].reshape(len(self.windows), -1) @ w["filters"]).reshape(-1, BLOCK, FILTERS)
        strongest = self.filtered.max(axis=1)
        # a chunk is a block with the next one; the last block goes with the one before it
        self.partner = np.arange(len(strongest)) + 1
        last = self.starts + self.blocks - 1
        self.partner[last] = np.maximum(last - 1, self.starts)
        self.chunks = np.maximum(np.maximum(strongest, strongest[self.partner]) + w["filter_bias"], 0)
        self.matches = self.chunks @ w["patterns"] + w["pattern_bias"]
        self.patterns = np.maximum.reduceat(self.matches, self.starts)


def _logit(w: Weights, patterns: np.ndarray) -> np.ndarray:
    return np.maximum(patterns, 0) @ w["verdict"] + w["verdict_bias"]


def _gradients(w: Weights, texts: list[bytes], wanted: np.ndarray, importance: np.ndarray) -> Weights:
    """Gradients of the weighted log loss. Through a maximum they go only to where it was reached."""
    x = Activations(w, texts)
    off = ((1 / (1 + np.exp(-_logit(w, x.patterns))) - wanted) * importance / len(texts)).astype(np.float32)
    to_pattern = np.outer(off, w["verdict"]) * (x.patterns > 0)
    spans = zip(x.starts, x.starts + x.blocks, strict=True)
    chunk = np.stack([a + x.matches[a:b].argmax(axis=0) for a, b in spans])
    seen = x.chunks[chunk]
    to_filter = to_pattern[:, :, None] * w["patterns"].T * (seen > 0)
    text, pattern, filter_ = np.nonzero(to_filter)
    share, block = to_filter[text, pattern, filter_], chunk[text, pattern]
    both = np.concatenate([x.filtered[block, :, filter_], x.filtered[x.partner[block], :, filter_]], axis=1)
    at = both.argmax(axis=1)
    window = x.windows[np.where(at < BLOCK, block, x.partner[block]) * BLOCK + at % BLOCK]
    shares = np.zeros((len(share), FILTERS), np.float32)
    shares[np.arange(len(share)), filter_] = share
    to_bytes = (shares @ w["filters"].T).reshape(-1, BYTE_SIZE)
    return {
        "bytes": np.stack([np.bincount(window.ravel(), column, 256) for column in to_bytes.T], axis=1),
        "filters": w["bytes"][window].reshape(len(share), WINDOW * BYTE_SIZE).T @ shares,
        "filter_bias": to_filter.sum(axis=(0, 1)),
        "patterns": np.einsum("tp,tpf->fp", to_pattern, seen),
        "pattern_bias": to_pattern.sum(axis=0),
        "verdict": np.maximum(x.patterns, 0).T @ off,
        "verdict_bias": off.sum(),
    }


def train(texts: list[bytes], good: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> Weights | None:
    """A network that tells ``good`` texts from the others, both kinds counting the same; none without texts."""
    if not texts:
        return None
    random = np.random.default_rng(seed)
    shapes = {
        "bytes": (256, BYTE_SIZE), "filters": (WINDOW * BYTE_SIZE, FILTERS), "filter_bias": (FILTERS,),
        "patterns": (FILTERS, PATTERNS), "pattern_bias": (PATTERNS,), "verdict": (PATTERNS,), "verdict_bias": (),
    }
    scale = {"bytes": 0.5} | {k: shapes[k][0] ** -0.5 for k in ("filters", "patterns", "verdict")}
    w = {k: (scale.get(k, 0) * random.standard_normal(shape)).astype(np.float32) for k, shape in shapes.items()}
    mean, spread = ({k: np.zeros(shape, np.float32) for k, shape in shapes.items()} for _ in range(2))
    wanted = good.astype(np.float32)
    importance = np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)).astype(np.float32)
    steps = epochs * -(-len(texts) // BATCH)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(texts), BATCH):
            rows = order[start : start + BATCH]
            step += 1
            rate = RATE * min(1, 2 * (1 - step / steps))
            for k, g in _gradients(w, [texts[i] for i in rows], wanted[rows], importance[rows]).items():
                g = g + DECAY * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
                w[k] = np.asarray(w[k] - rate * change, np.float32)
    return w


def probabilities(w: Weights, texts: list[bytes]) -> np.ndarray:
    """The network's probability for each whole text."""
    pieces = [_pieces(t) for t in texts]
    flat = [p for group in pieces for p in group]
    found, start, held = [], 0, 0
    for end, piece in enumerate(flat, 1):
        held += len(piece)
        if held >= PIECE_BLOCKS * BLOCK * STEP or end == len(flat):
            found.append(Activations(w, flat[start:end]).patterns)
            start, held = end, 0
    counts = [len(group) for group in pieces]
    strongest = np.maximum.reduceat(np.concatenate(found), np.cumsum(counts) - counts)
    return 1 / (1 + np.exp(-_logit(w, strongest).astype(float)))


def labelled_texts(docs: DataFrame, labels: DataFrame, learned_from: Column, rows: int, longest: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``rows`` labelled texts, none longer than ``longest`` bytes, and whether each is good.

    Ids are chosen in an order that depends on nothing but themselves, before any text is fetched.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.where(learned_from & (F.octet_length(text) <= longest)).select(F.col("doc_id").cast("long"))
    marked = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marked = marked.agg(F.min("quality").alias("quality")).join(narrow, "doc_id", "left_semi")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = docs.sparkSession.createDataFrame(chosen.toArrow()).withColumnRenamed("doc_id", "chosen")
    found = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text")).where(F.octet_length("text") <= longest)
    found = found.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).limit(rows).select("doc_id", "text", "quality")
    # in a fixed order, so that the same documents give the same network
    table = found.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table.column("text").to_pylist(), table.column("quality").to_numpy().astype(float) > 0


def quality_scores(
    docs: DataFrame, labels: DataFrame, learned_from: Column, labelled_rows: int = LABELLED_ROWS, labelled_bytes: int = LABELLED_BYTES
) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is to be marked as good.

    The network learns from at most ``labelled_rows`` documents of at most ``labelled_bytes`` bytes for which
    ``learned_from`` is true and ``labels`` (doc_id, quality: 1 good, 0 not) has a mark; of two marks the
    lower one counts. Filters match short strings of bytes; patterns are made of the strongest matches
    in a chunk, and chunks overlap and cover the whole text. Only the strongest match of each
    pattern in the text counts for its probability.

    Returns a row for each row of ``docs``: doc_id, score (0 to 1) and predicted (1 from 0.5 on, else 0).
    Null texts count as empty and are scored like any other. Without a labelled document all scores are 0.5.
    """
    texts, good = labelled_texts(docs, labels, learned_from, labelled_rows, labelled_bytes)
    network = docs.sparkSession.sparkContext.broadcast(train(texts, good))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column=1):
            texts = [t.as_py() or b"" for t in batch.column(1)]
            scores = probabilities(network.value, texts) if network.value else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(judge, "doc_id long, score double, predicted int")
