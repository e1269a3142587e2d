"""Token counts with a digest cache: only texts that no earlier run has counted are encoded."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.llm.encoding import encoder, version_digest
from barscope.llm.tables import possible_matches, stored

CACHE_SCHEMA = "content binary, version binary, n_tokens long"


def cached_counts(spark: SparkSession, path: str, version: bytes) -> DataFrame:
    """(content, n_tokens) stored at ``path`` for one tokenizer version; empty if there is no table yet."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    # runs at the same time may both have added a text, with the same count
    return table.where(F.col("version") == F.lit(version)).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer: str, cache: str, one_blank: bool = False) -> DataFrame:
    """Token counts of all documents (doc_id, text), by the ``tokenizers`` file at ``tokenizer``.

    ``cache`` is the path of a Parquet table of counts by content digest and tokenizer version.
    Texts not found there are encoded, each distinct text once, and appended to it.
    ``one_blank`` says that the tokenizer reads any run of white space as one blank; texts
    that differ in that alone then share an entry.

    Returns a row for each row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens. Texts are
    taken whole, without added special tokens; null counts as empty. Rows without doc_id
    are counted too.
    """
    spark, version = docs.sparkSession, version_digest(tokenizer)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.unhex(F.sha2(F.regexp_replace(text, r"[ \t-\r]+", " ") if one_blank else text, 256)).alias("content")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), content)
    rows = stored(rows, "text-digests")

    # one row stands for each missing text: the one with the smallest doc_id, null first
    missing = rows.groupBy("content").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("id"))
    missing = stored(missing.join(cached_counts(spark, cache, version), "content", "left_anti"), "uncounted-texts")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), text.alias("text"))
    texts = possible_matches(texts, F.col("id"), missing.select("id")).select("*", content)
    texts = texts.join(missing, ["id", "content"])  # rows may share a doc_id, or have none

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            n = [len(encode(t.as_py())) // 4 for t in batch.column(1)]
            versions = pa.array([version] * len(n), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), versions, pa.array(n, pa.int64())], ["content", "version", "n_tokens"])

    texts.select("content", "text").mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return rows.join(cached_counts(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")
