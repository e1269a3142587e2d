"""Chat formatting: exact round trips, and the ranking of branches."""

import pytest
from pyspark.sql import functions as F

from barscope.llm.chat import as_reply_chain, formatted_conversations, learned_texts, read_turns

# made-up turns whose texts look like control strings, escaped ones, or nothing
ODD = ["<|end|>", "<\\|end|>", "<", "|>", "<\\\\|text|>\\", "", None, "a\n<|turn|>user<|text|>b", "é<|", "$1 \\1"]


def read_back(df):
    df = df.select("*", read_turns(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    return {(r.conv_id, r.leaf): ([(t.role, t.text) for t in r.turns], r.learned, r.n_turns) for r in df.collect()}


def test_odd_texts_come_back_whole(spark):
    rows = [(c, t, ["user", "assistant", None, "<|x"][(t + c) % 4], ODD[(t * 7 + c) % len(ODD)]) for c in range(9) for t in range(c * 3 + 1)]
    rows += [(50, 2, "assistant", "same"), (50, 2, "assistant", "same"), (50, None, "user", "first"), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = read_back(formatted_conversations(as_reply_chain(turns)))
    for c in [*range(9), 50]:
        own = sorted((r for r in rows if r[0] == c), key=lambda r: (r[1] is not None, r[1] or 0))
        ((said, learned, n),) = [v for (conv, _), v in got.items() if conv == c]
        assert said == [(r or "", t or "") for _, _, r, t in own] and n == len(own)
        assert learned == [t or "" for _, _, r, t in own if r == "assistant"]


def test_best_branches_of_a_tree(spark):
    #        1 - 2 - 3      and a second root 9; branch 1-4 scores best, then 1-2-5
    rows = [(1, None, 0.0), (2, 1, 0.5), (3, 2, -1.0), (4, 1, 0.9), (5, 2, 0.4), (9, None, 0.1)]
    nodes = spark.createDataFrame([(7, n, p, "user", f"t{n}", s) for n, p, s in rows], "conv_id long, node long, parent long, role string, text string, score double")
    got = read_back(formatted_conversations(nodes, branches=2))
    assert {leaf: [t for _, t in said] for (_, leaf), (said, _, _) in got.items()} == {4: ["t1", "t4"], 5: ["t1", "t2", "t5"]}


def test_circles_are_refused_and_no_rows_give_none(spark):
    schema = "conv_id long, node long, parent long, role string, text string, score double"
    with pytest.raises(ValueError):
        formatted_conversations(spark.createDataFrame([(1, 1, 2, "", "", 0.0), (1, 2, 1, "", "", 0.0)], schema)).collect()
    assert formatted_conversations(spark.createDataFrame([], schema)).count() == 0


def test_turns_without_a_conversation_id_form_one(spark):
    # made-up turns
    turns = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (7, 1, "user", "bye")]
    nodes = as_reply_chain(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r.n_turns for r in formatted_conversations(nodes).collect()}
    assert got == {None: 2, 7: 1}
