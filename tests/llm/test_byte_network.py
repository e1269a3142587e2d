import numpy as np
from pyspark.sql import functions as F

from barscope.llm import byte_network
from barscope.llm.byte_network import probabilities, quality_scores, train

WORDS = "the quick brown fox jumps over some lazy dogs while old men sit in green fields and talk".split()


def texts(count, seed=1):
    """Made-up texts; every third one is littered with marks."""
    random = np.random.default_rng(seed)
    good = np.arange(count) % 3 > 0
    found = [" ".join(random.choice(WORDS, random.integers(8, 60))) for _ in good]
    return [(t if g else t.replace(" ", "$$ ")).encode() for t, g in zip(found, good)], good


def test_network_learns_and_sees_the_whole_text(monkeypatch):
    network = train(*texts(900))
    held_out, good = texts(300, seed=2)
    scores = probabilities(network, held_out)
    assert ((scores >= 0.5) == good).mean() > 0.97
    clean = b" ".join(t for t, g in zip(held_out, good) if g)
    alone, with_bad_end = probabilities(network, [clean, clean + b" " + held_out[0]])
    assert with_bad_end < alone
    monkeypatch.setattr(byte_network, "PIECE_BLOCKS", 5)
    in_pieces = probabilities(network, [*held_out, b"", clean])
    monkeypatch.undo()
    np.testing.assert_allclose(in_pieces, probabilities(network, [*held_out, b"", clean]), atol=1e-5)


def test_gradients_point_where_the_loss_grows():
    some, good = texts(40)
    network = {k: v.astype(float) for k, v in train(some, good, epochs=1).items()}
    weight = np.ones(len(some))

    def loss(w):
        logits = byte_network._logit(w, byte_network.Activations(w, some).patterns)
        return np.logaddexp(0, np.where(good, -logits, logits)).mean()

    found = byte_network._gradients(network, some, good.astype(float), weight)
    random = np.random.default_rng(0)
    for name, value in network.items():
        direction = random.standard_normal(value.shape)
        step = 1e-6
        slope = (loss(network | {name: value + step * direction}) - loss(network | {name: value - step * direction})) / (2 * step)
        np.testing.assert_allclose((found[name] * direction).sum(), slope, rtol=1e-3, atol=1e-6)


def test_odd_rows_and_labels(spark):
    some, good = texts(300)
    rows = [(i, t.decode(), "x") for i, t in enumerate(some)]
    rows += [(5, "again", "x"), (None, "no id", None), (900, None, None), (901, "", None), (902, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([*((i, int(g)) for i, g in enumerate(good)), (1, None), (None, 1), (2, 1), (7777, 0)], "doc_id long, quality int")
    got = quality_scores(docs, labels, F.col("doc_id") % 2 == 0)
    found = [tuple(r) for r in got.collect()]
    assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(0 <= s <= 1 and p == (s >= 0.5) for _, s, p in found)
    by_id = {i: s for i, s, _ in found}
    assert by_id[900] == by_id[901]
    odd = [i for i in range(300) if i % 2]
    assert np.mean([(by_id[i] >= 0.5) == good[i] for i in odd]) > 0.9
    assert {r.score for r in quality_scores(docs, labels.where("false"), F.lit(True)).collect()} == {0.5}
    assert quality_scores(docs.where("false"), labels, F.lit(True)).collect() == []
