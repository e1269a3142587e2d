"""Corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.llm import (
    byte_network, chat, exact_dedup, language_id, licenses, lm_scoring, mixing, near_dedup, packing, periodic_runs, quality,
    token_counts, vector_codes,
)
from barscope.llm.encoding import tokenizer_path
from barscope.llm.tables import documents
from barscope.session import shared_dir

#: Longest text, in tokens, that a training sequence can hold.
TOKEN_LIMIT = 2048


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with three quarters or more of their word shingles in common."""
    return near_dedup.near_duplicates(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents as pieces of 2048-token sequences, with a checksum of each piece's ids."""
    return packing.piece_digests(packing.packed(documents(spark, root), tokenizer_path("byte_bpe_50k.json"), end_id=1))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether one training sequence can hold it. Starts a cache of its own."""
    cache = f"{shared_dir(spark)}/barscope-corpus/token-counts-{uuid.uuid4().hex}"
    counts = token_counts.token_counts(documents(spark, root), tokenizer_path("word_bpe_49k.json"), cache, one_blank=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Turn of every document in a mix that lifts small sources."""
    return mixing.mixing_schedule(documents(spark, root))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts but for white space, and each text's SHA-256."""
    return exact_dedup.exact_duplicates(documents(spark, root), digests=True)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, and digests of what can be read back."""
    done = chat.formatted_conversations(chat.as_reply_chain(conversations))
    turns = chat.read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    done = done.select("conv_id", F.col("formatted"), F.size(turns).cast("long").alias("n_turns"), said.alias("said"),
                       F.array_join(chat.learned_texts(F.col("formatted"), F.col("loss_mask")), "").alias("learned"))
    return done.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under models that learn from nine documents in ten."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return lm_scoring.language_model_scores(documents(spark, root), held_out)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with how much of the template each covers."""
    return licenses.license_notices(documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document and whether it is fit for training."""
    return quality.quality_verdicts(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return language_id.predicted_languages(docs, ~held_out).withColumn("held_out", held_out)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code of every vector, its error, and the error of all vectors with its label."""
    codes = vector_codes.vector_codes(spark.read.parquet(f"{root}/embeddings.parquet"))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is to be marked as good; a third of the documents is held out from learning."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = byte_network.quality_scores(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of documents (doc_id, text): their number, the one that repeats most, and digests.

    Of runs that repeat equally often, the first one counts, then the one with the shorter period.
    """
    found = periodic_runs.periodic_runs(docs)
    more = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    top = F.reduce("runs", F.get("runs", F.lit(0)), more)
    found = found.select("*", top.alias("top"), F.array_join(F.transform("runs", line), "").alias("lines"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
