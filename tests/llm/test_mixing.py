"""The mix of sources: whole, and less than a block away from its weights at any time."""

from collections import Counter

from barscope.llm.mixing import mixed, mixing_schedule, source_slots

SCHEMA = "doc_id long, text string, source string, slot string, share long"


def test_every_prefix_of_a_period_is_within_one_block_of_the_weights(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 50), (None, 7), ("c", 0)], "source string, size long")
    for weights in (None, {"a": 0.61, "b": 0.3, "c": 0.09}, {}):
        rows = source_slots(sizes, weights, 128).collect()
        assert sum(r.share for r in rows) == 128 and all(len(r.slots) == r.share for r in rows)
        assert sorted(t for r in rows for t in r.slots) == list(range(128))
        for r in rows:
            for slot in range(129):
                assert abs(sum(t < slot for t in r.slots) - slot * r.share / 128) < 1
        if weights:
            shares = {r.source: r.share for r in rows}
            assert all(abs(shares[s] / 128 - w) <= 4 / 128 for s, w in weights.items())


def test_more_sources_than_slots(spark):
    rows = source_slots(spark.range(40).selectExpr("string(id) source", "id size"), None, 16).collect()
    assert {r.period for r in rows} == {320} and sum(r.share for r in rows) == 320


def test_schedule_keeps_all_rows_and_its_deadlines(spark):
    rows = [(i, "w" * (i % 40), ["a", "a", "a", "b", None][i % 5], "x", i) for i in range(400)]
    rows += [(1000, None, "b", None, None), (1001, "z" * 5000, "b", "x", 0), rows[7]]  # no text, a long one, a repeated row
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing_schedule(docs, block_chars=100, period=64).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert all(r.release <= r.slot < r.deadline for r in got)
    for source in ("a", "b", None):
        own = sorted((r.start, r.n_chars) for r in got if r.source == source)
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))  # cut from one stream without gaps
    done = mixed(docs, block_chars=100, period=64)
    assert done.columns == docs.columns
    assert Counter(map(tuple, done.collect())) == Counter(rows)
    slots = {r.doc_id: r.slot for r in got}
    order = [slots[r.doc_id] for r in done.collect()]
    assert order == sorted(order)


def test_no_rows(spark):
    assert mixing_schedule(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_thousands_of_sources_keep_to_their_weights(spark):
    """As many as web domains may be, of very different sizes."""
    count = 3000
    sizes = spark.range(count).selectExpr("'s' || id source", "bigint(1e9 / (id + 1)) size")
    rows = source_slots(sizes).collect()
    period = rows[0].period
    assert len(rows) == count and sorted(t for r in rows for t in r.slots) == list(range(period))
    for r in rows:
        for k, slot in enumerate(r.slots):  # a source is farthest from its weight just before and after its slots
            assert slot * r.share / period - k < 1 and k + 1 - (slot + 1) * r.share / period < 1
