import hashlib
from fractions import Fraction

import numpy as np
import pytest

from barscope.llm.periodic_runs import periodic_runs, runs_of, without_repeats
from barscope.llm.queries import repeat_digests


def all_runs(words, least_words, least_times):
    """Every stretch that keeps a period, can't be extended and has no smaller period."""
    found = []
    for period in range(1, len(words)):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + period
                part = words[start : start + length]
                smallest = next(p for p in range(1, length + 1) if all(part[k] == part[k + p] for k in range(length - p)))
                if smallest == period and length >= max(least_words, least_times * period):
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def some_words(random):
    letters = [b"a", b"b", b"c"][: random.integers(1, 4)]
    words = []
    while len(words) < random.integers(1, 120):
        part = [letters[k] for k in random.integers(0, len(letters), random.integers(1, 8))]
        words += part * int(random.integers(1, 9))
    return words


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_all_stretches(least):
    random = np.random.default_rng(sum(least))
    for _ in range(400):
        words = some_words(random)
        assert runs_of(words, *least) == all_runs(words, *least)


def test_long_repeats():
    assert runs_of([b"x"] * 30_000) == [(0, 30_000, 1)]
    words = [b"%d" % (i % 7001) for i in range(30_000)]
    assert runs_of(words) == [(0, 30_000, 7001)]


ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "a " * 9), (4, "a " * 9), (None, "b\x0bc " * 5), (5, "é" * 5000), (6, "one two three"),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, runs string")
    got = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {
        (1, (), ""), (2, (), ""), (3, (), ""), (4, ((0, 9, 1),), "a"), (None, ((0, 10, 2),), "b c"), (5, (), "é" * 5000), (6, (), "one two three"),
    }
    assert periodic_runs(docs.where("false")).collect() == []


def test_digests_match_their_definition(spark):
    random = np.random.default_rng(3)
    texts = [some_words(random) for _ in range(60)] + [[]]
    docs = spark.createDataFrame([(i, b" \n".join(w).decode()) for i, w in enumerate(texts)], "doc_id long, text string")
    sha = lambda x: hashlib.sha256(x).hexdigest()
    for row in repeat_digests(docs).collect():
        words = texts[row.doc_id]
        runs = all_runs(words, 6, 4)
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        held = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in held]
        assert tuple(row) == (
            row.doc_id, len(runs), *top, runs and 1000 * top[1] // top[2] or None,
            sha("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()), sha(b" ".join(w for i, w in enumerate(words) if i not in held)),
        )
