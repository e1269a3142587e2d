"""A text corpus made ready for training: filtered, deduplicated, mixed and packed.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written and read again
as the next one's ``docs``. All but the last return rows of ``documents``. The filters judge every row by
itself, under a number of its own: a row may lack a doc_id, or share it with other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.llm.encoding import tokenizer_path
from barscope.llm.exact_dedup import exact_duplicates
from barscope.llm.mixing import mixed
from barscope.llm.near_dedup import near_duplicates
from barscope.llm.packing import packed
from barscope.llm.quality import quality_verdicts
from barscope.llm.tables import documents, in_written_order, numbered, stored, without

#: Id of <|endoftext|> in the byte-level vocabulary.
END_OF_TEXT = 50256


def texts_of(rows: DataFrame) -> DataFrame:
    """(doc_id, text) of numbered rows, where the number takes the place of the doc_id."""
    return rows.select("doc_id", "row.text")


def keep(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` that ``verdicts`` (doc_id, kept) keep."""
    return without(rows, verdicts.where(~F.col("kept")).select("doc_id")).select("row.*")


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep; the labels of the data folder calibrate them."""
    rows = numbered(docs)
    labels = spark.read.parquet(f"{root}/labels.parquet").select(F.col("doc_id").alias("of"), "quality")
    labels = rows.join(labels, F.col("row.doc_id") == F.col("of")).select("doc_id", "quality")
    return keep(rows, quality_verdicts(texts_of(rows), labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space, the longest one."""
    rows = numbered(docs)
    return keep(rows, exact_duplicates(texts_of(rows)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the first in the table."""
    rows = numbered(docs)
    return keep(rows, near_duplicates(texts_of(rows)))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in an order in which every source keeps to its target weight."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 2048 ids, as pieces of documents. Their numbers follow the order of the written mix."""
    return packed(in_written_order(docs, "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
