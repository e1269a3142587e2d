"""Tables that the corpus operators share between steps, and a bounded pre-filter for joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barscope.session import shared_dir

#: Most rows that ``possible_matches`` broadcasts, each one long.
FILTER_SLOTS = 1 << 20

#: Bytes of text that ``slices`` puts together.
SLICE_BYTES = 4_000_000

#: Bits of a row's number that hold its place in its file.
PLACE_BITS = 40


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the cluster's shared checkpoint folder and read again.

    This cuts the lineage: later steps read the files, whichever executors are lost.
    """
    path = f"{shared_dir(df.sparkSession)}/barscope-corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_written_order(table: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of a ``table`` read from Parquet files, with its rows in the order in which they were written.

    A scan reads large files first and may put several in one partition. Here partitions follow the
    numbers in the files' names, which are longer from the 100,000th on. A table that is not read
    from files keeps the order that it has.
    """
    name = F.col("_metadata.file_name")
    try:
        rows = table.select(*columns, F.struct(F.length(name), name, F.col("_metadata.row_index")).alias("_written"))
    except AnalysisException as e:
        if not _unresolved(e):
            raise
        return table.select(*columns)
    return rows.repartitionByRange("_written").sortWithinPartitions("_written").drop("_written")


def possible_matches(df: DataFrame, key: Column, keys: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the one column of ``keys``; none that is in it is lost.

    Both sides are hashed to ``slots`` numbers, and at most that many are broadcast. A join
    that follows then shuffles few wide rows. With far more keys than slots everything
    passes, and the join alone decides.
    """

    def slot(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(slots))

    taken = keys.select(slot(F.col(keys.columns[0])).alias("_slot")).distinct()
    return df.join(F.broadcast(taken), slot(key) == taken["_slot"], "left_semi")


def slices(batches: Iterator[pa.RecordBatch], column: int = 0, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces with at most ``most`` bytes in ``column``, or one longer text."""
    for batch in batches:
        start = held = 0
        for row, text in enumerate(batch.column(column)):
            size = text.as_buffer().size if text.is_valid else 0
            if row > start and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def _unresolved(e: AnalysisException) -> bool:
    """Whether ``e`` says that a table has no ``_metadata``, since it is not read from files."""
    return (e.getCondition() or "").startswith("UNRESOLVED_COLUMN")


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, row) for every row of ``docs``: a number that no other row has, and the row itself.

    A row read from a Parquet file is numbered by the file and its place there, so texts are neither moved nor
    copied; only the list of files is stored, and the planner broadcasts it if it is small. Other tables are written with
    their numbers. Either way a lost executor changes no number.
    """
    row = F.struct("*").alias("row")
    try:
        placed = docs.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"), row)
    except AnalysisException as e:
        if not _unresolved(e):
            raise
        return stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), row), "numbered")
    file = F.row_number().over(Window.orderBy("path")).cast("long").alias("file")
    files = stored(placed.select("path").distinct().select("path", file), "files")
    number = F.shiftleft("file", PLACE_BITS) + F.col("place")
    return placed.join(files, "path").select(number.alias("doc_id"), "row")


def without(docs: DataFrame, dropped: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """``docs`` but for the rows whose doc_id is in ``dropped`` (doc_id). Rows without one stay.

    Rows that share no hash slot with a dropped one are passed on where they are; only the
    others are shuffled and compared by doc_id.
    """
    dropped = stored(dropped.where("doc_id is not null").distinct(), "dropped")
    slot = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(slots))
    taken = F.broadcast(dropped.select(slot(F.col("doc_id")).alias("_slot")).distinct())
    near = slot(docs["doc_id"]) == taken["_slot"]
    compared = docs.join(taken, near, "left_semi")
    compared = compared.join(dropped, compared["doc_id"].cast("long") == dropped["doc_id"], "left_anti")
    return docs.join(taken, near, "left_anti").union(compared)
