"""Scores, languages and quality verdicts: baselines by brute force, and held-out accuracy."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from barscope.llm.context_tree import byte_code_lengths, coded, grams
from barscope.llm.language_id import predicted_languages
from barscope.llm.lm_scoring import language_model_scores
from barscope.llm.quality import STATISTICS, grown_forest, least_path, quality_verdicts, text_statistics

SCHEMA = "doc_id long, text string, lang string, score string, held_out long"


def held_out():
    return F.col("doc_id") % 4 == 2


def made_up(seed=1, n=240):
    """Texts of made-up languages, each with its own syllables."""
    rng = random.Random(seed)
    syllables = {"aa": "ba be bi bo bu ka ke".split(), "bb": "ta te ti ka ke gra gre".split(), "cc": "ñu ño ši ša ka ta".split()}
    rows = []
    for i in range(n):
        lang = rng.choice(list(syllables))
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(rng.choice([3, 30, 200]))]
        rows.append((i, " ".join(words).capitalize(), lang, "x", 0))
    return rows


def log10_chances(spark, texts, asked, depth):
    """Log10 probability of each of the codes ``asked`` under the tree of ``texts``."""
    learned = Counter(grams([coded(t.split(), depth) for t in texts], depth)[0].tolist())
    rows = [(code, 1, learned[code]) for code in {*learned, *asked}]
    got = byte_code_lengths(spark.createDataFrame(rows, "key long, n long, learned long"), depth).collect()
    assert len(got) == len(rows)
    bits = {r.key: r.bits for r in got}
    return [-bits[code] * math.log10(2) for code in asked]


def test_next_byte_chances_sum_to_one(spark):
    contexts = (b"\n\n\n", b"abr", b"xbr", b"zzz")
    codes = [int.from_bytes(context + bytes([b]), "big") for context in contexts for b in range(256)]
    chances = log10_chances(spark, [b"abracadabra abra", b"cadabra", b"\xff\x00 ab"], codes, 3)
    for k in range(len(contexts)):
        assert math.isclose(sum(10**x for x in chances[256 * k : 256 * (k + 1)]), 1, rel_tol=1e-5)


def test_tree_equals_sequential_context_tree_weighting(spark):
    """Chances from counts equal those of the plain recursion over nodes seen in training."""
    depth, texts = 2, [b"ab ab aab b", b"ba ab"]
    data = [coded(t.split(), depth) for t in texts]
    steps = [(t[i - depth : i], t[i]) for t in data for i in range(depth, len(t))]
    nodes = {}
    for context, byte in steps:
        for k in range(8):
            so_far, bit = (byte | 256) >> (8 - k), byte >> (7 - k) & 1
            for d in range(depth + 1):
                nodes.setdefault((context[depth - d :], so_far), [0, 0])[bit] += 1
    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    children = lambda s, p: [c for c in nodes if len(c[0]) == len(s) + 1 and c[0][1:] == s and c[1] == p] if len(s) < depth else []

    def weighted(s, p):
        below = children(s, p)
        return np.logaddexp(kt(*nodes[s, p]), sum(weighted(*c) for c in below)) - math.log(2) if below else kt(*nodes[s, p])

    def one(context, p, d=0):
        s = context[depth - d :]
        a, b = nodes[s, p]
        own = (b + 0.5) / (a + b + 1)
        if d == depth or (context[depth - d - 1 :], p) not in nodes:
            return own
        share = 1 / (1 + math.exp(sum(weighted(*c) for c in children(s, p)) - kt(a, b)))
        return share * own + (1 - share) * one(context, p, d + 1)

    asked = [*{*steps, (b"bb", ord("a")), (b"\nb", ord(" "))}]
    chances = log10_chances(spark, texts, [int.from_bytes(context + bytes([byte]), "big") for context, byte in asked], depth)
    for (context, byte), got in zip(asked, chances, strict=True):
        want = 0.0
        for k in range(8):
            chance = one(context, (byte | 256) >> (8 - k))
            want += math.log10(chance if byte >> (7 - k) & 1 else 1 - chance)
        assert math.isclose(got, want, rel_tol=1e-5)


def test_scores_beat_word_counts_on_held_out_texts(spark):
    rows = made_up() + [(1002, None, None, None, None), (1006, " \n", "aa", "x", 0), (1010, "neverseen word", "aa", "x", 0), (1014, "ka " * 30_000, "aa", "x", 0)]
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, *_ in rows}
    counts = Counter(w for i, t in tokens.items() if i % 4 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scores = []
    for common in (1 << 19, 3):  # the second joins nearly all word counts and code lengths
        got = {r.doc_id: r for r in language_model_scores(docs, held_out(), common_codes=common, common_words=common).collect()}
        scores.append([got[i].score for i in sorted(got)])
        assert got.keys() == tokens.keys()
        for i, t in tokens.items():
            want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
            assert math.isclose(got[i].base_score, want, rel_tol=1e-9)
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
    assert np.allclose(*scores, rtol=1e-9)
    held = [r for r in got.values() if r.held_out and r.n_tokens > 20 and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_rare_contexts_count_however_many_there_are(spark):
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))  # over 200,000 contexts, nearly all of them once
    docs = spark.createDataFrame([(i, text, "", "", 0) for i in range(5)], SCHEMA)
    assert all(r.bits_per_byte < 2.5 for r in language_model_scores(docs, held_out()).collect())


def test_scores_without_training_texts(spark):
    got = language_model_scores(spark.createDataFrame([(2, "a b", "", "", 0)], SCHEMA), held_out()).collect()
    assert [(r.n_known, r.train_tokens, r.base_score, r.bits_per_byte) for r in got] == [(0, 0, None, 8.0)]
    assert language_model_scores(spark.createDataFrame([], SCHEMA), held_out()).count() == 0


def test_languages_of_held_out_texts(spark):
    rows = made_up(seed=2) + [(1002, None, "aa", "x", 0), (1006, "123 ... !", "bb", "x", 0), (1001, "ba be", None, None, None)]
    got = {r.doc_id: r for r in predicted_languages(spark.createDataFrame(rows, SCHEMA), ~held_out()).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (1002, 1006, 1001)] == ["und", "und", "aa"]
    held = [(got[i].lang_pred, lang) for i, t, lang, *_ in rows if i % 4 == 2 and i < 1000]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_with_nothing_to_learn_from(spark):
    got = predicted_languages(spark.createDataFrame([(2, "ba be", "aa", "x", 0)], SCHEMA), ~held_out()).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]
    assert predicted_languages(spark.createDataFrame([], SCHEMA), ~held_out()).count() == 0


def test_statistics_equal_brute_force():
    rng = random.Random(4)
    texts = [None, "", "#", "a b c d e a b c d e", "x\nx\n\n \nx ", "é #1\v$2 &"]
    texts += ["".join(rng.choice("aab \n#É") for _ in range(rng.randint(1, 120))) for _ in range(200)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert text_statistics(text)[:5] == want


def test_quality_keeps_clean_texts_and_rejects_noise(spark):
    rng = random.Random(6)
    clean = [(i, t, q, s, 1) for i, t, q, s, _ in made_up(seed=7, n=600) if t.count(" ") > 20]
    noisy = [(5000 + i, " ".join(w + rng.choice(["###", "$$$", "!!"]) for w in t.upper().split()), q, s, 0) for i, t, q, s, _ in clean[:80]]
    rows = clean + noisy + [(9000, None, "", "", 0), (9001, "same words again and once more " * 50, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.col("held_out").alias("quality"), F.lit(0).alias("toxic"))
    got = {r.doc_id: r for r in quality_verdicts(docs, labels).collect()}
    assert len(got) == len(rows) and got[9000].base_failed and got[9001].base_failed
    assert sum(got[i].kept for i, *_ in clean) >= 0.97 * len(clean)
    assert sum(got[i].kept for i, *_ in noisy) <= 0.1 * len(noisy)
    unlabelled = quality_verdicts(docs, labels.where("false")).collect()
    assert all(r.kept != r.base_failed and r.path_length is None for r in unlabelled)
    assert quality_verdicts(docs.where("false"), labels).count() == 0


def test_every_labelled_row_counts(spark):
    """One clean row among 60,000 differs: one tree has it, and the threshold comes from all path lengths."""
    usual, other = [100, 500, 0, 0, 0, 2, 0, 0, 0], [100, 900, 50, 1, 10, 2, 500, 50, 300]
    values = [F.when(F.col("id") == 41_234, b).otherwise(a).cast("long").alias(c) for c, a, b in zip(STATISTICS, usual, other, strict=True)]
    trees = grown_forest(spark.range(60_000).select(F.col("id").alias("doc_id"), *values)).trees
    assert sum(nodes[0][1] < nodes[0][3] for nodes in trees) == 1
    # 30 of 30,001 clean rows may be lost; the nearest other row below the next one is at 2
    lengths = F.when(F.col("id") < 30, 1.0).when(F.col("id") < 30_001, 5.0).otherwise(2.0)
    assert least_path(spark.range(30_010).select(lengths.alias("path_length"), (F.col("id") < 30_001).alias("clean"))) == 3.5
