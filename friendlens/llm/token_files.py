"""Token ids of a corpus in binary shards with near-minimal document tables.

A shard holds the ids of consecutive documents as one array, and says where
each document ends, and which document it is, in Elias-Fano code: about two
bits a document plus the bits of the mean distance, instead of a 64-bit table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendlens.llm.binary_files import read_binary_files, write_binary_files
from friendlens.llm.tokens import encoder, tokenizer_json
from friendlens.session import ship_package

MAGIC = b"EFTOKEN1"
SHARD_TOKENS = 4 << 20
_SAMPLE = 256
# Task number, first token within the task, token count, documents, bytes an id.
_HEADER = struct.Struct("<qqqqq")


class EliasFano:
    """A non-decreasing sequence of integers, each readable on its own.

    The low bits of every value stand in a packed array.  The high bits are
    written in unary into a bit map, where value ``i`` is the ``i``-th one;
    ``select`` finds it from the position kept for every 256th value.
    """

    def __init__(self, first: int, low_bits: int, count: int, low: np.ndarray, high: np.ndarray):
        self.first, self.low_bits, self.count, self.low, self.high = (
            first, low_bits, count, low, high)
        self._marks: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            return cls(0, 0, 0, np.empty(0, np.uint8), np.empty(0, np.uint8))
        offsets = (values - values[0]).astype(np.uint64)
        low_bits = max(0, (int(offsets[-1]) // len(values)).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = (offsets[:, None] >> places & np.uint64(1)).astype(np.uint8)
        ones = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(int(values[0]), low_bits, len(values), np.packbits(low.ravel()),
                   np.packbits(high))

    def to_bytes(self) -> bytes:
        return struct.pack("<qqqqq", self.first, self.low_bits, self.count, len(self.low),
                           len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence written at ``at``, and where it ends."""
        first, low_bits, count, n_low, n_high = struct.unpack_from("<qqqqq", data, at)
        at += 40
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        return cls(first, low_bits, count, low, high), at + n_low + n_high

    def values(self) -> np.ndarray:
        """All values at once."""
        if not self.count:
            return np.empty(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high))[:self.count]
        low = np.unpackbits(self.low, count=self.count * self.low_bits)
        low = low.reshape(self.count, self.low_bits).astype(np.int64)
        return (self.first + (ones - np.arange(self.count) << self.low_bits)
                + low @ (1 << np.arange(self.low_bits, dtype=np.int64)))

    def select(self, i: int) -> int:
        """Value ``i`` alone, reading only the bits near it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        if self._marks is None:
            self._marks = np.flatnonzero(np.unpackbits(self.high))[::_SAMPLE]
        at = int(self._marks[i // _SAMPLE])
        left = i % _SAMPLE
        byte = at // 8
        left += int(np.unpackbits(self.high[byte:byte + 1])[:at % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64]))
            if left < len(ones):
                break
            left -= len(ones)
            byte += 64
        high = byte * 8 + int(ones[left]) - i
        start = i * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(start + self.low_bits + 7) // 8])
        bits = bits[start % 8:start % 8 + self.low_bits].astype(np.int64)
        return self.first + (high << self.low_bits) + int(bits @ (1 << np.arange(self.low_bits)))


class Shard:
    """One shard's documents: ``document(i)`` reads a single one."""

    def __init__(self, content: bytes):
        if content[-len(MAGIC):] != MAGIC:
            raise ValueError("not a token shard, or cut short")
        self.task, self.start, self.n_tokens, self.n_docs, width = _HEADER.unpack_from(content)
        self.ends, at = EliasFano.from_bytes(content, _HEADER.size)
        self.doc_ids, at = EliasFano.from_bytes(content, at)
        self.ids = np.frombuffer(content, f"<u{width}", self.n_tokens, at)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


def _shard(task: int, start: int, doc_ids: list[int], tokens: list[np.ndarray]) -> bytes:
    """A shard's bytes without the closing magic."""
    ids = np.concatenate(tokens)
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return b"".join([_HEADER.pack(task, start, len(ids), len(doc_ids), width),
                     EliasFano.of(np.cumsum([len(t) for t in tokens])).to_bytes(),
                     EliasFano.of(np.array(doc_ids)).to_bytes(), ids.astype(f"<u{width}").tobytes()])


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, append ``end_id`` and write shards in ascending doc_id order.

    The table is dealt out by ranges of doc_id, so only neighbouring documents
    meet in a task, and each task writes shards of about ``shard_tokens`` ids.
    A null text is an empty one; rows that occur twice are written twice.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_json(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        tokens: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   encoder(definition).ids(batch["text"])):
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= shard_tokens:
                    yield _one(_shard(task, start, doc_ids, tokens))
                    start, size, doc_ids, tokens = start + size, 0, [], []
        if doc_ids:
            yield _one(_shard(task, start, doc_ids, tokens))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id")
    write_binary_files(ordered.mapInArrow(shards, "content binary"), path, MAGIC)


def _one(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: doc_id, start in the whole corpus, count, checksum.

    Shards know where they start within their task's ids.  The totals of the
    tasks, one row each, give what lies before a task.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(content.as_py())
                ends = shard.ends.values()
                starts = np.concatenate(([0], ends[:-1]))
                data = shard.ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), shard.task)), pa.array(shard.doc_ids.values()),
                     pa.array(shard.start + starts), pa.array(ends - starts),
                     pa.array([zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)],
                              pa.int64())],
                    ["task", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = read_binary_files(spark, path).select("content").mapInArrow(
        documents, "task long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("task").agg(F.sum("n_tokens").alias("_n"))
              .select("task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return rows.join(totals, "task").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
