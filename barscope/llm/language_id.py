"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.tables import slices

#: N-grams of one to so many bytes are counted.
LONGEST_GRAM = 3

#: Numbers that n-grams are hashed to.
FEATURES = 8192

#: Bits of a codeword for each doubling of the number of languages, once there are many.
BITS_PER_DOUBLING = 10

#: A prediction whose best two codewords are closer than this in mean loss is ambiguous.
AMBIGUOUS_MARGIN = 0.05

UNKNOWN = "und"

_WHITE = bytes([32]) * 33 + bytes(range(33, 65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class CodedClassifiers(NamedTuple):
    """A codeword (1 or -1 per bit) for each language, and each bit's weights of all features."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """How often each feature occurs in each text, in lower case and with white space as blanks."""
    data = np.frombuffer(b"".join(b" " + t.translate(_WHITE) + b" " for t in texts), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    total = np.zeros(len(texts) * FEATURES, np.int64)
    code = np.zeros(len(data), np.int64)
    for size in range(1, LONGEST_GRAM + 1):
        code = code[: len(data) - size + 1] * 256 + data[size - 1 :]
        whole = owner[size - 1 :] == owner[: len(code)]
        feature = ((code + size) * 0x9E3779B1 >> 7) % FEATURES
        total += np.bincount((owner[: len(code)] * FEATURES + feature)[whole], minlength=len(total))
    return total.reshape(len(texts), FEATURES)


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """A codeword for each of ``n`` languages: all ways to split a few, random ways to split many."""
    if n <= 6:
        splits = np.arange(1 << max(n - 1, 0))[1:]
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
    else:
        random = np.random.default_rng(seed)
        tries = [random.integers(0, 2, (n, int(np.ceil(BITS_PER_DOUBLING * np.log2(n))))) for _ in range(50)]
        apart = [min((t[i] != t[j]).sum() for i in range(n) for j in range(i)) for t in tries]
        bits = tries[int(np.argmax(apart))]
    return 2 * bits - 1


def train(docs: DataFrame) -> CodedClassifiers:
    """Classifiers that learn from all rows of ``docs`` (text, lang) with a text and a language.

    For each bit of the codewords, a naive Bayes classifier tells the languages that have it
    from the others, every language counting the same. N-grams are summed by language before the
    shuffle; one row for each language and feature reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            languages = np.array(batch.column(1).to_pylist(), object)
            texts = [t.as_py() for t in batch.column(0)]
            for start in range(0, len(texts), 256):
                counts = gram_counts(texts[start : start + 256])
                for language in set(languages[start : start + 256]):
                    own = counts[languages[start : start + 256] == language].sum(axis=0)
                    sums[language] = sums.get(language, 0) + own
        for language, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "feature", "n"])

    rows = docs.select(F.col("text").cast("string").cast("binary"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    sums = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages, at = np.unique(sums.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    counts = np.zeros((len(languages), FEATURES))
    counts[at, sums.column("feature").to_numpy()] = sums.column("n").to_numpy()
    chances = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True) if len(languages) else counts
    code = codewords(len(languages))
    weights = [np.log(chances[bit > 0].mean(axis=0) / chances[bit < 0].mean(axis=0)) for bit in code.T]
    return CodedClassifiers(languages.tolist(), code, np.array(weights).reshape(-1, FEATURES).T)


def decode(margins: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Mean logistic loss of each row's margins against each codeword."""
    bits = max(code.shape[1], 1)
    return np.stack([np.logaddexp(0, -margins * word).sum(axis=1) / bits for word in code], axis=1)


def predicted_languages(docs: DataFrame, learned_from: Column) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text, lang).

    Only the texts and languages of rows for which ``learned_from`` is true are learned from; the
    prediction of a row depends on nothing but its text. Each bit's margin is weighted by the
    logistic loss, and the codeword with the least loss wins.

    Returns a row for each row of ``docs``: doc_id, lang_pred, score (0 to 1, how much likelier the
    winner is than the others) and ambiguous (the second codeword was about as close).
    Null texts, texts without a letter, and all texts if there was nothing to learn from are ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(learned_from)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, code, weights = model.value
        for batch in slices(batches, column=1):
            texts = [t.as_py() or b"" for t in batch.column(1)]
            lettered = np.array(batch.column(2).to_pylist(), bool) & bool(languages)
            names, scores, close = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            for start in range(0, len(texts), 256):
                rows = np.arange(start, min(start + 256, len(texts)))[lettered[start : start + 256]]
                if not len(rows):
                    continue
                counts = gram_counts([texts[i] for i in rows])
                margins = counts @ weights / np.sqrt(counts.sum(axis=1, keepdims=True))
                losses = decode(margins, code)
                order = np.sort(losses, axis=1)
                for i, best in zip(rows, losses.argmin(axis=1), strict=True):
                    names[i] = languages[best]
                scores[rows] = 1 / np.exp(order[:, :1] - order).sum(axis=1)
                if len(languages) > 1:
                    close[rows] = order[:, 1] - order[:, 0] < AMBIGUOUS_MARGIN
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(scores), pa.array(close)], ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
