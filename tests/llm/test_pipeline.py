"""The corpus pipeline over small tables, and over rows with nulls, repeats and extra columns."""

import os
import random
import re

import corpus_pipeline
from barscope.llm.mixing import mixed
from pyspark.sql import functions as F


def test_stages_drop_copies_and_keep_the_rest(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.withColumns({"slot": F.lit("x"), "bare": F.lit(1), "n": F.lit(2), "size": F.lit(None).cast("string"), "row": F.lit(0)})
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    sizes = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = {r.doc_id: r.text for r in docs.collect()} if k < 4 else {}, docs.columns
        stage(spark, docs, root).write.parquet(f"{tmp_out}/{k}")
        docs = spark.read.parquet(f"{tmp_out}/{k}")
        if k < 4:
            rows = docs.collect()
            assert docs.columns == columns and {r.doc_id for r in rows} <= before.keys()
            sizes.append(len(rows))
        if name == "exact copies":
            assert sorted(bare(r.text) for r in rows) == sorted({bare(t) for t in before.values()})
    assert 1000 > sizes[0] > sizes[1] > sizes[2] == sizes[3] > 700
    assert docs.select("doc_id").distinct().count() == sizes[3]


def test_no_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_rows_are_judged_by_themselves(spark, data_dir, tmp_out):
    """A table loaded twice, rows without an id, and different texts under one id."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) + "."
    one, two, three, four = (text() for _ in range(4))
    junk = "spam " * 80
    rows = [(1, one), (1, one), (1, two), (None, one), (None, one), (None, three), (None, junk), (2, junk), (2, four), (3, four + " end"), (2, one)]
    # ids without a label, so that the fixed rules alone judge the quality
    docs = spark.createDataFrame([(i and 10**9 + i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    root = os.path.join(data_dir, "sf0.001")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, root).write.parquet(f"{tmp_out}/{k}")
        docs = spark.read.parquet(f"{tmp_out}/{k}")
        left = sorted(r.text[:50] for r in docs.collect())
        wanted = {"quality rules": [t for _, t in rows if t != junk], "exact copies": [one, two, three, four, four]}
        assert left == sorted(t[:50] for t in wanted.get(name, [one, two, three, four]))


def test_sequences_keep_to_the_source_weights(spark, tmp_out):
    """The small sources run out early, and the files after that are the largest."""
    rng = random.Random(5)
    texts = {"a": lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300)), "b": lambda: "ba " * 100, "c": lambda: "ka " * 100}
    sources = ["a"] * 2400 + ["b"] * 300 + ["c"] * 300
    docs = spark.createDataFrame([(i, texts[s](), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed(docs, {"a": 0.5, "b": 0.25, "c": 0.25}, block_chars=1000, period=16).write.parquet(f"{tmp_out}/mix")
        packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_out}/mix"), "")
        pieces = packed.where("start = 0").select("doc_id", "sequence_id", "offset").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = [sources[r.doc_id] for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset))]
    assert len(order) == len(sources)
    for n in range(0, 1000, 50):
        assert abs(order[:n].count("b") - n / 4) < 40 and abs(order[:n].count("c") - n / 4) < 40
