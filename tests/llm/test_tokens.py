"""Token counts and packing against the tokenizers library, text by text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from barscope.llm.encoding import tokenizer_path
from barscope.llm.packing import packed, piece_digests
from barscope.llm.token_counts import token_counts

# made up: blanks in runs and at the ends, special strings, combining marks, other scripts
ODD = [None, "", " ", "  a  b ", "a\n\n b \n\nc", "x<|endoftext|>y <|endoftext|> z", "é ́a", "it's DON'T 'll", "日本語 テスト", "a b　c",
       "\t tab\tbed \r\n", "Σας ΣΑΣ", "🙂🙂 🙂", "1234 56 7", "long " * 3000]
SCHEMA = "doc_id long, text string, ids string, n_tokens long"


def documents(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("text").collect()
    texts = ODD + [r.text for r in rows]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3), texts


@pytest.mark.parametrize("name, one_blank", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_counts_equal_the_library_and_are_stored_once(spark, data_dir, tmp_out, name, one_blank):
    docs, texts = documents(spark, data_dir)
    library, cache = Tokenizer.from_file(tokenizer_path(name)), f"{tmp_out}/cache"
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    for _ in range(2):
        got = token_counts(docs, tokenizer_path(name), cache, one_blank).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() <= len(set(texts))
    other = token_counts(docs, tokenizer_path("byte_bpe_50k.json" if one_blank else "word_bpe_49k.json"), cache, one_blank)
    assert {r.doc_id: r.n_tokens for r in other.collect()} != {i: n for i, (_, n) in want.items()}  # no count of another version is taken


def test_rows_that_share_a_doc_id_or_have_none(spark, tmp_out):
    rows = [(7, "one"), (7, "one two three"), (None, "four five"), (None, "six"), (None, None), (7, "one")]
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path("word_bpe_49k.json"), f"{tmp_out}/cache")
    want = [(i, len(t or ""), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    order = lambda r: (r[0] is None, *r[1:])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)


def test_packed_ids_are_the_documents(spark, data_dir):
    docs, texts = documents(spark, data_dir)
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packed(docs, path, end_id=1).collect()
    whole, rows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(whole.setdefault(p.doc_id, []))
        whole[p.doc_id] += ids
        rows.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert whole == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert all(p.doc_tokens == len(whole[p.doc_id]) for p in pieces)
    sizes = []
    for row in rows.values():
        row.sort()
        assert [o for o, _ in row] == [sum(n for _, n in row[:k]) for k in range(len(row))]
        sizes.append(sum(n for _, n in row))
    assert max(sizes) <= 2048
    assert sum(2048 - n for n in sizes) < 0.03 * sum(sizes)


def test_no_rows(spark, tmp_out):
    none = spark.createDataFrame([], SCHEMA)
    assert piece_digests(packed(none, tokenizer_path("byte_bpe_50k.json"), 1)).count() == 0
    assert token_counts(none, tokenizer_path("word_bpe_49k.json"), f"{tmp_out}/cache").count() == 0
