import hashlib
from collections import defaultdict

import numpy as np
import pytest

from barscope.llm.neighbour_tree import NeighbourTree
from barscope.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(entries, query):
    squares = [sum((int(a) - int(b)) ** 2 for a, b in zip(e, query)) for e in entries]
    return squares.index(min(squares)), min(squares)


@pytest.mark.parametrize("count, spread", [(1, 5), (7, 2), (64, 3), (64, 400), (300, 20), (200, 1)])
def test_tree_finds_the_first_of_the_nearest_entries(count, spread):
    random = np.random.default_rng(count + spread)
    entries = random.integers(-spread, spread + 1, (count, 4))
    queries = np.concatenate([random.integers(-2 * spread, 2 * spread + 1, (400, 4)), entries])
    found, squares = NeighbourTree(entries).nearest(queries)
    assert [*zip(found.tolist(), squares.tolist())] == [nearest(entries, q) for q in queries]


def expected(rows, parts, entries, rounds):
    """The definition, step by step, in Python's own integers."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    steps = {r[0]: [int(np.floor(256 * float(x))) for x in r[1]] for r in kept}
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(steps[r[0]])[p] for r in kept[:entries]] for p in range(parts)]
    codes = lambda: {i: [nearest(books[p], x) for p, x in enumerate(cut(v))] for i, v in steps.items()}
    for _ in range(rounds):
        found = codes()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(steps[i])[p] for i, c in found.items() if c[p][0] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    errors, by_label = {}, defaultdict(int)
    for (i, c), r in zip(codes().items(), kept):
        errors[i] = ("".join(f"{k:02x}" for k, _ in c), sum(d for _, d in c))
        by_label[r[2]] += errors[i][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(r[0], *errors[r[0]], by_label[r[2]], digest) for r in kept}


@pytest.mark.parametrize("count", [3, 90])
def test_codes_match_the_definition(spark, count):
    random = np.random.default_rng(count)
    rows = [(int(i), np.round(random.normal(0, 0.1, 8), 2).astype(np.float32).tolist(), int(i) % 3 or None, "x") for i in random.permutation(count)]
    rows += [(900, None, 1, None), (901, [None] * 8, 1, None), (902, [float("nan")] + [0.0] * 7, 1, None), (903, [float("inf")] * 8, 1, None), (904, [], 1, None)]
    rows += [(1000 + i, rows[0][1], 7, None) for i in range(5)]
    got = vector_codes(spark.createDataFrame(rows, SCHEMA), parts=4, entries=16).drop("label")
    assert {tuple(r) for r in got.collect()} == expected(rows, 4, 16, 2)


def test_vectors_of_other_lengths_are_left_out_and_repeated_rows_stay(spark):
    rows = [(1, [0.5] * 4, None, None), (1, [0.5] * 4, None, None), (2, [0.5] * 8, None, None), (3, [0.5] * 3, None, None), (None, [0.25] * 4, None, None)]
    got = vector_codes(spark.createDataFrame(rows, SCHEMA), parts=2, entries=1, rounds=0).collect()
    assert sorted((r.vec_id or 0, r.code, r.error, r.label_error) for r in got) == [(0, "0000", 4 * 64**2, 4 * 64**2), (1, "0000", 0, 4 * 64**2), (1, "0000", 0, 4 * 64**2)]


def test_empty_table(spark):
    got = vector_codes(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["vec_id", "label", "code", "error", "label_error", "codebooks_sha256"] and not got.collect()
