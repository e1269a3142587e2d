"""Exact and near duplicates against brute force over small made-up texts."""

import hashlib
import random
import re

import pytest

from barscope.llm.components import _pointed_at_least, components
from barscope.llm.exact_dedup import exact_duplicates
from barscope.llm.near_dedup import near_duplicates
from barscope.llm.tables import stored

SCHEMA = "doc_id long, text string, kept string, component long"


def texts(seed=3, families=12):
    """Made-up documents: copies with a few words changed, chains of them, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    out = [None, "", " \n\t ", "one two", "One  TWO", "one two three", "a b c d e f"]
    for _ in range(families):
        base = [word() for _ in range(rng.choice([6, 40, 90, 400]))]
        for _ in range(rng.randint(1, 7)):
            base = base[:]
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = word()
            out.append(rng.choice([" ", "\n", "  "]).join(base))
        out.append(out[-1])
    rng.shuffle(out)
    return [(i * 3 + 1, t, "x", i) for i, t in enumerate(out)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_reachable(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_near_duplicates_equal_brute_force(spark):
    rows = texts()
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = smallest_reachable(sets, links)
    docs = spark.createDataFrame(rows, SCHEMA)
    want = {i: (len(sets[i]), least[i], least[i] == i) for i in sets}
    for task_shingles in (2_000_000, 150):  # the second splits clusters over tasks
        got = near_duplicates(docs, task_shingles=task_shingles).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want
    assert len(links) > 20


def test_near_duplicates_of_no_rows_null_ids_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "a b c d e f g"
    rows = [(None, text, "", 0), (5, text, "", 0), (5, text, "", 0), (9, text, "", 0)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(3, None), (4, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 230)}


@pytest.fixture()
def wary_planner(spark):
    """Settings under which a few thousand equal keys already count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_split_a_large_group_of_copies(spark, wary_planner):
    docs = spark.range(60_000).selectExpr("id doc_id", "if(id % 3 = 0, 'the same', 'text ' || id) text").repartition(8)
    assert "skew=true" in final_plan(exact_duplicates(docs))
    links = stored(spark.range(60_000).selectExpr("if(id % 3 = 0, 7, id) u", "id * 3 v").repartition(8), "links")
    assert "skew=true" in final_plan(_pointed_at_least(links))


def test_exact_duplicates_equal_brute_force(spark):
    rows = texts(seed=5) + [(-4, "o n e t w o", "x", 0), (1000, "x" * 50_000, "x", 0), (1001, "x " * 50_000, "x", 0)]
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).digest(), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    for slots in (1 << 20, 3):  # with three slots, all rows are hashed
        got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), slots=slots).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exact_duplicates_of_rows_without_or_with_equal_doc_id(spark):
    rows = [(None, "a", "", 0), (None, "b", "", 0), (2, "a", "", 0), (3, "c", "", 0), (3, " d", "", 0)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), digests=True).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(0, 0, 1, True, "b"), (0, 2, 2, False, "a"), (2, 2, 2, True, "a"), (3, 3, 1, True, "c"), (3, 3, 1, True, "d")]
    assert {(r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept, r.text_sha256) for r in got} == {(*w[:4], digest(w[4])) for w in want}
