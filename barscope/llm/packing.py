"""Harmonic packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.encoding import byte_level_encoder

SEQUENCE_TOKENS = 2048

#: From this class on, a bin's pieces are left as long as they are: they fill all but 1/32 of it.
UNCUT_CLASS = 32

#: Bits of a sequence id below the number of its partition.
_PARTITION_SHIFT = 33

Piece = tuple[int | None, int, np.ndarray, int]


class HarmonicBins:
    """Open bins of one worker, one for each class of lengths.

    Class k holds pieces longer than capacity/(k+1) and up to capacity/k, and k of them close
    its bin. A piece of a low class would leave much of the bin empty, so it is cut down to
    capacity/(k+1), of which k+1 fill a bin; the rest is placed again, in a higher class.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[Piece]] = {}

    def place(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Adds a document; yields the bins that it closes."""
        start, total = 0, len(ids)
        while start < total:
            left = total - start
            count = max(1, self.capacity // left)
            size = min(left, self.capacity)
            if size * count < self.capacity and count < UNCUT_CLASS:
                count += 1
                size = self.capacity // count
            bin_ = self.open.setdefault(count, [])
            bin_.append((doc_id, start, ids[start : start + size], total))
            start += size
            if len(bin_) == count:
                yield self.open.pop(count)

    def rest(self) -> Iterator[list[Piece]]:
        """The pieces of bins still open, cut and joined so that only one bin is not full."""
        row: list[Piece] = []
        room = self.capacity
        for _, bin_ in sorted(self.open.items()):
            for doc_id, start, ids, total in bin_:
                while len(ids):
                    row.append((doc_id, start, ids[:room], total))
                    start, ids, room = start + len(row[-1][2]), ids[room:], room - len(row[-1][2])
                    if not room:
                        yield row
                        row, room = [], self.capacity
        if row:
            yield row
        self.open = {}


SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def packed(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents (doc_id, text) as pieces of token sequences of at most ``capacity`` ids.

    Every text is encoded whole with the byte-level ``tokenizers`` file at ``tokenizer`` (a path that
    all executors have) and followed by ``end_id``. Null texts count as empty and give that id alone.
    Rows that repeat are packed as often as they come.

    Returns a row for each piece: doc_id, start (ids of its document before it), ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset in the
    sequence. Sequences have no gaps. Each partition fills bins of its own in one pass,
    holding at most one open bin for each class, and leaves one sequence short of full at most.
    """
    end = np.array([end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = byte_level_encoder(tokenizer).ids, HarmonicBins(capacity)
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << _PARTITION_SHIFT
        rows: list[tuple] = []
        held = 0

        def take(full: list[Piece]) -> None:
            nonlocal sequence, held
            offset = 0
            for doc_id, start, ids, total in full:
                rows.append((doc_id, start, ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1
            held += offset

        def flush() -> pa.RecordBatch:
            nonlocal held
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            rows.clear()
            held = 0
            return pa.RecordBatch.from_arrays(out, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([np.frombuffer(encode(text.as_py()), "<u4"), end])
                for full in bins.place(doc_id, ids):
                    take(full)
                if held > 1_000_000:
                    yield flush()
        for full in bins.rest():
            take(full)
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their length and CRC-32 in place of the ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
