"""Token files: ids of all documents one after another, with Elias-Fano boundaries.

A file holds one or more blocks.  A block has the ids of some documents as one
array, in 16 bits each where the vocabulary allows it, and two non-decreasing
sequences in Elias-Fano form: the document ids and the place where each document's
ids begin.  That takes about two bits plus the low bits for each entry, and any
single entry is found without decoding the others.

Blocks go out as rows of Spark's text writer, so files land on any store that Spark
writes to and an interrupted task leaves nothing behind.  The writer ends each row
with a line feed, which readers skip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.text_blocks import text_blocks
from quotelake.llm.tokens import encoder

MAGIC = b"TOKENS01"
SAMPLE_BITS = 512


class EliasFano:
    """A non-decreasing sequence of 64-bit integers in near-minimal space.

    Values are kept as their distance from the first.  The low bits of each are
    packed; the high bits are a unary bit string.  `before` counts the ones ahead of
    every 512th bit, so that one entry is read from one stretch of that string.
    """

    HEADER = 5

    def __init__(self, base, count, width, low, high, before):
        self.base, self.count, self.width = base, count, width
        self.low, self.high, self.before = low, high, before

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            empty = np.zeros(0, dtype=np.uint8)
            return cls(0, 0, 0, empty, empty, np.zeros(0, dtype=np.uint32))
        distance = (values - values[0]).astype(np.uint64)
        width = max(0, (int(distance[-1]) // len(values)).bit_length() - 1)
        bits = (distance[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        ones = (distance >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(-(-(int(ones[-1]) + 1) // SAMPLE_BITS) * SAMPLE_BITS, dtype=np.uint8)
        high[ones] = 1
        per_sample = high.reshape(-1, SAMPLE_BITS).sum(axis=1)
        before = (np.cumsum(per_sample) - per_sample).astype(np.uint32)
        return cls(int(values[0]), len(values), width, low, np.packbits(high, bitorder="little"), before)

    def select(self, index: int) -> int:
        """The entry at `index`, read from one stretch of the high bits."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        sample = int(np.searchsorted(self.before, index, "right")) - 1
        stretch = self.high[sample * SAMPLE_BITS // 8 : (sample + 1) * SAMPLE_BITS // 8]
        ones = np.flatnonzero(np.unpackbits(stretch, bitorder="little"))
        high = sample * SAMPLE_BITS + int(ones[index - int(self.before[sample])]) - index
        start = index * self.width
        part = int.from_bytes(self.low[start // 8 : (start + self.width + 7) // 8].tobytes(), "little")
        return self.base + (high << self.width | (part >> start % 8) & ((1 << self.width) - 1))

    def decode(self) -> np.ndarray:
        """All entries."""
        if not self.count:
            return np.zeros(0, dtype=np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.width)
        low = bits.reshape(self.count, self.width).astype(np.int64) @ (1 << np.arange(self.width))
        return self.base + ((ones - np.arange(self.count)) << self.width) + low.astype(np.int64)

    def to_bytes(self) -> bytes:
        head = np.array(
            [self.base, self.count, self.width, len(self.low), len(self.high)], dtype="<i8"
        )
        return b"".join(
            [head.tobytes(), self.low.tobytes(), self.high.tobytes(), self.before.astype("<u4").tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence at the start of `data`, and the number of bytes it takes."""
        base, count, width, low, high = np.frombuffer(data, "<i8", cls.HEADER).tolist()
        at = cls.HEADER * 8
        parts = []
        for kind, size in (("u1", low), ("u1", high), ("<u4", high * 8 // SAMPLE_BITS)):
            parts.append(np.frombuffer(data, kind, size, at))
            at += parts[-1].nbytes
        return cls(base, count, width, *parts), at


class TokenBlock:
    """Documents of one block: their ids, where each begins, and their document ids."""

    def __init__(self, order: int, nulls: int, doc_ids: EliasFano, starts: EliasFano, ids: np.ndarray):
        self.order, self.nulls, self.doc_ids, self.starts, self.ids = order, nulls, doc_ids, starts, ids

    def to_bytes(self) -> bytes:
        head = np.array([self.order, self.nulls, len(self.ids), self.ids.itemsize], dtype="<i8")
        return b"".join(
            [MAGIC, head.tobytes(), self.doc_ids.to_bytes(), self.starts.to_bytes(), self.ids.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[TokenBlock, int]:
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        order, nulls, count, width = np.frombuffer(data, "<i8", 4, 8).tolist()
        at = 40
        doc_ids, size = EliasFano.from_bytes(data[at:])
        at += size
        starts, size = EliasFano.from_bytes(data[at:])
        at += size
        ids = np.frombuffer(data, f"<u{width}", count, at)
        return cls(order, nulls, doc_ids, starts, ids), at + ids.nbytes

    def document(self, index: int) -> np.ndarray:
        """The ids of one document of the block."""
        return self.ids[self.starts.select(index) : self.starts.select(index + 1)]


def _blocks(batches, vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, order = encoder(vocabulary), TaskContext.get().partitionId() << 32
    for batch in batches:
        doc_ids = batch.column(0)
        for row, block in text_blocks(batch.column(1)):
            ids, bounds = encode(block)
            ids = np.insert(ids, bounds[1:], end_id)
            ids = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
            keys = doc_ids.slice(row, len(block))
            block_ids = EliasFano.encode(keys.drop_null().to_numpy(zero_copy_only=False))
            starts = EliasFano.encode(bounds + np.arange(len(bounds)))
            data = TokenBlock(order, keys.null_count, block_ids, starts, ids).to_bytes()
            yield pa.record_batch([pa.array([data], pa.binary())], names=["block"])
            order += 1


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Encode every whole text and write the ids in ascending `doc_id` order to a new
    folder of token files.  Rows with a null id come first; a null or empty text has
    the end id only; repeated rows are written as often as they come.  Only `doc_id`
    and `text` are read."""
    blocks = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(F.asc_nulls_first("doc_id"))
        .sortWithinPartitions(F.asc_nulls_first("doc_id"))
        .mapInArrow(lambda batches: _blocks(batches, vocabulary, end_id), "block binary")
    )
    blocks.select(F.col("block").cast("string").alias("value")).write.text(path)


def _documents(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data, at = memoryview(content.as_buffer()), 0
            while at < len(data):
                block, size = TokenBlock.from_bytes(data[at:])
                at += size + 1  # the writer's line feed
                starts = block.starts.decode()
                count = len(starts) - 1
                ids = block.ids.astype("<u4")
                ids = pa.Array.from_buffers(
                    pa.large_binary(), count, [None, pa.py_buffer(starts * 4), pa.py_buffer(ids)]
                )
                doc_ids = pa.array([None] * block.nulls + block.doc_ids.decode().tolist(), pa.int64())
                yield pa.record_batch(
                    [
                        pa.array(np.full(count, block.order)),
                        pa.array(np.arange(count)),
                        doc_ids,
                        ids.cast(pa.binary()),
                    ],
                    names=["block", "place", "doc_id", "ids"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: `block` (ascending in the order written), `place` in
    the block, `doc_id`, and `ids` as little-endian unsigned 32-bit integers."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_documents, "block long, place long, doc_id long, ids binary")


def document_offsets(documents: DataFrame) -> DataFrame:
    """Add `start`, the number of ids in all documents before, to rows that have
    `block`, `place` and `n_tokens`.  Only block totals are summed across blocks."""
    totals = documents.groupBy("block").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return (
        documents.withColumn("inside", inside)
        .join(totals, "block")
        .withColumn("start", F.col("before") + F.col("inside"))
        .drop("before", "inside")
    )
