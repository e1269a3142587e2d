"""Context-tree weighting over bytes: code lengths of texts under a model of the whole corpus.

A text is coded byte by byte, each byte as eight binary decisions. A decision is predicted
from the up to ``depth`` bytes before it and the bits of its byte so far. Every context of every
length keeps a Krichevsky-Trofimov estimate, and the estimates of all lengths are
mixed with the weights that context-tree weighting gives them on the training texts.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.tables import stored

DEPTH = 5

#: Ends a text, and fills the context before its first byte.
END = 10

_BYTE = np.uint64(8)


def coded(words: list[bytes], depth: int) -> bytes:
    """A text as it is coded: words with one blank between them and an end, after an empty context."""
    return bytes([END]) * depth + b" ".join(words) + bytes([END])


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each coded byte of ``texts``, itself with its context as one number; and the number's text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    codes = np.zeros(max(len(data) - depth, 0), np.uint64)
    for k in range(depth + 1):
        codes <<= _BYTE
        codes |= data[k : len(codes) + k]
    owner = np.repeat(np.arange(len(texts)), sizes)[depth:]
    inside = np.ones(len(codes), bool)
    for start in np.cumsum(sizes)[:-1]:
        inside[start - depth : start] = False
    return codes[inside], owner[inside]


def _log_gamma(x: Column) -> Column:
    """Log gamma of positive numbers: Stirling's series, eight steps up."""
    y = x + 8
    steps = F.log(reduce(operator.mul, [x + k for k in range(8)]))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - steps


def _own(zeros: Column, ones: Column) -> Column:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    log = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)
    return F.when(zeros + ones > 0, log).otherwise(0.0)


def _ending(length: int) -> Column:
    """The decision ``node`` after only the last ``length`` bytes of its context."""
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1))


def byte_code_lengths(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, n, bits): the code length of each byte after its context, under the weighted tree of all contexts.

    ``counts`` has a row (key, n, learned) for each byte with its context: how often it occurs, and how
    often in the training texts. Where these lack a context, the mixture ends at the longest they have.

    Every length of context is a table of its own, made from the next longer one by an aggregation
    and completed from the next shorter one by a join, so the tree may be larger than any memory.
    A node has 256 longer contexts at most, so no key is hot.
    """
    decisions = counts.select("key", "n", "learned", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")).select(
        "key", "n", "learned",
        F.expr("(key & ~255L) | shiftright((key & 255L) | 256L, 8 - i)").alias("node"),
        F.expr("shiftright(key, 7 - i) & 1L").alias("bit"),
    )

    # upwards: how much better a node's own estimate did than its longer contexts
    zeros, ones = F.col("zeros"), F.col("ones")
    level = decisions.groupBy("node").agg(
        F.sum(F.col("learned") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("learned") * F.col("bit")).alias("ones")
    )
    level = level.select("*", F.lit(math.inf).alias("gain"), _own(zeros, ones).alias("weighted"))
    levels = [stored(level, "contexts")]
    for length in range(depth - 1, -1, -1):
        level = levels[-1].groupBy(_ending(length).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer")
        )
        gain = F.col("own") - F.col("longer")
        both = F.greatest("own", "longer") + F.log1p(F.exp(-F.abs(gain))) - math.log(2)
        level = level.withColumn("own", _own(zeros, ones)).select("node", "zeros", "ones", gain.alias("gain"), both.alias("weighted"))
        levels.append(stored(level, "contexts"))

    # downwards: the mixture as it stands if a context ends at the node
    estimate, share = (ones + 0.5) / (zeros + ones + 1), 1 / (1 + F.exp(-F.col("gain")))
    known, left = F.col("known"), F.col("left")
    above = None
    for length, level in enumerate(reversed(levels)):
        if above is None:
            level = level.select("*", F.lit(0.0).alias("known"), F.lit(1.0).alias("left"), F.lit(0.5).alias("chance"))
        else:
            level = level.withColumn("shorter", _ending(length - 1)).join(above.withColumnRenamed("node", "shorter"), "shorter")
        above = level.select(
            "node", (known + left * share * estimate).alias("known"), (left * (1 - share)).alias("left"),
            F.when(zeros + ones > 0, known + left * estimate).otherwise(F.col("chance")).alias("chance"),
        )
    bits = -F.log2(F.when(F.col("bit") == 1, F.col("chance")).otherwise(1 - F.col("chance")))
    return decisions.join(above.select("node", "chance"), "node").groupBy("key", "n").agg(F.sum(bits).alias("bits"))
