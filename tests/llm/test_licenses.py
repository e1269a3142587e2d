"""License notices by patience alignment."""

import random

from pyspark.sql import functions as F

from barscope.llm.licenses import TEMPLATES, license_notices, patience_alignment

SCHEMA = "doc_id long, text string, license string, coverage long"


def test_alignment_is_increasing_and_finds_moved_and_changed_words():
    template = "a b c d e f g h".split()
    assert patience_alignment(template, template) == [(i, i) for i in range(8)]
    assert patience_alignment("x a b c new d f g h".split(), template) == [(1, 0), (2, 1), (3, 2), (5, 3), (6, 5), (7, 6), (8, 7)]
    assert patience_alignment([], template) == patience_alignment(template, []) == []
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices("abcdef", k=rng.randint(0, 12)) for _ in range(2))
        pairs = patience_alignment(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_every_template_is_found_in_long_texts_and_clean_texts_have_none(spark):
    filler = "the work is under the lake and any person may go to the version of it " * 40
    rows, want = [], {}
    for i, (name, text) in enumerate((n, t) for n, texts in TEMPLATES.items() for t in texts):
        rows.append((i, f"{filler}\n{text.upper()}\n{filler}", "x", 0))
        want[i] = [(name, 1.0)]
    mit = TEMPLATES["MIT"][1].replace("free of charge", "at no cost").replace("sublicense, ", "")
    rows += [(100, mit, "", 0), (101, filler, "", 0), (102, None, "", 0), (103, "", "", 0), (104, f"{TEMPLATES['MIT'][0]}\n{TEMPLATES['MIT'][0]}", None, None)]
    found = {}
    for r in license_notices(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id", "first_word").collect():
        found.setdefault(r.doc_id, []).append((r.license, r.coverage))
    assert {i: found.get(i) for i in want} == want
    assert found[100][0][0] == "MIT" and 0.9 < found[100][0][1] < 1 and len(found[100]) == 1
    assert found[104] == [("MIT", 1.0)] * 2
    assert not {101, 102, 103} & found.keys()
    assert license_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_notice_needs_the_words_that_name_its_license(spark):
    want = {
        "Released under the BSD License.": ["BSD"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "It was released under the new license.": [],
        "Released under the old license. Released under the MIT License.": ["MIT"],
        "Licensed under the MIT License.": ["MIT"],
    }
    docs = spark.createDataFrame([(i, text, "", 0) for i, text in enumerate(want)], SCHEMA)
    found = [(r.doc_id, r.license) for r in license_notices(docs).collect()]
    assert {text: [name for k, name in found if k == i] for i, text in enumerate(want)} == want


def test_every_notice_line_of_the_documents_is_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    line = r"(?i)(licensed under|released under|all rights reserved)[^\n]*\s*$"
    ending = {r.doc_id for r in docs.where(F.col("text").rlike(line)).select("doc_id").collect()}
    found = {r.doc_id: r.license for r in license_notices(docs).collect()}
    assert ending and ending <= found.keys()
    assert "All-Rights-Reserved" in found.values()
