"""Token ids of a corpus in one compressed, searchable table: a wavelet matrix per shard.

A wavelet matrix keeps the highest bit of all ids in order, then the next bit of all ids after
sorting them (stably) by the bits before, and so on. With counts of ones kept for every few hundred
bits, it answers which id stands at a position, how often an id occurs before a position and where
its k-th occurrence is, in a few steps and without unpacking the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.tokens import ids_crc32, read_vocabulary, word_ids

#: A shard is closed once it has so many ids. A document is never divided.
SHARD_TOKENS = 1 << 20

_BLOCK = 512  # bits between kept counts

SHARDS = ("shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, depth int, planes binary, ones binary")


@dataclass
class WaveletMatrix:
    """planes: a row of packed bits for each bit of an id, highest first; ones: of each plane, the ones before each block."""

    size: int
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, depth: int) -> WaveletMatrix:
        width = -(-max(len(ids), 1) // _BLOCK) * _BLOCK // 8
        planes = np.zeros((depth, width), np.uint8)
        for level in range(depth):
            bits = (ids >> ids.dtype.type(depth - 1 - level) & ids.dtype.type(1)).astype(bool)
            planes[level, : -(-len(ids) // 8)] = np.packbits(bits, bitorder="little")
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes, cls._counted(planes))

    @staticmethod
    def _counted(planes: np.ndarray) -> np.ndarray:
        each = np.bitwise_count(planes.view(np.uint64)).reshape(len(planes), -1, _BLOCK // 64).sum(axis=2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(planes), 1), np.uint32), np.cumsum(each, axis=1, dtype=np.uint32)], axis=1)

    @classmethod
    def read(cls, size: int, depth: int, planes: bytes, ones: bytes) -> WaveletMatrix:
        return cls(size, np.frombuffer(planes, np.uint8).reshape(depth, -1), np.frombuffer(ones, np.uint32).reshape(depth, -1))

    def _rank(self, level: int, at: int) -> int:
        """Ones before a position."""
        block = at // _BLOCK
        rest = np.unpackbits(self.planes[level, block * _BLOCK // 8 : -(-at // 8)], count=at - block * _BLOCK, bitorder="little")
        return int(self.ones[level, block]) + int(rest.sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) one or zero."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level, block * _BLOCK // 8 : (block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones[level, -1])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level, at // 8] >> (at % 8) & 1
            value = value << 1 | int(bit)
            ones = self._rank(level, at)
            at = self._zeros(level) + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before `end` lie after the last level."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before a position, or at all."""
        start, end = self._range(value, self.size if end is None else end)
        return end - start

    def occurrence(self, value: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of an id."""
        start, end = self._range(value, self.size)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros(level) if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in range(len(self.planes) - 1, -1, -1):  # undo the sorting of one level after another
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            sorted_ids, zeros = out, self._zeros(level)
            out = np.empty_like(sorted_ids)
            out[~bits] = sorted_ids[:zeros]
            out[bits] = sorted_ids[zeros:] | out.dtype.type(1 << (len(self.planes) - 1 - level))
        return out


def write_shards(docs: DataFrame, path: str, vocabulary: str | None = None, text: str = "text", id: str = "doc_id",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise documents in ascending id order, each with an end id, and write them to `path` as a table of SHARDS.

    Documents with equal ids are ordered by text; those without an id come first. A null text is empty.
    """
    content = read_vocabulary(vocabulary)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = word_ids(content), TaskContext.get().partitionId() << 32
        depth = max(1, (words.size - 1).bit_length())
        docs, parts, total = [], [], 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts), depth)
            row = (number, total, docs, [len(x) for x in parts], depth, matrix.planes.tobytes(), matrix.ones.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                parts.append(words.ids(value.as_py()))
                total += len(parts[-1])
                if total >= shard_tokens:
                    yield closed()
                    docs, parts, total, number = [], [], 0, number + 1
        if docs:
            yield closed()

    names = [x.split()[0] for x in SHARDS.split(", ")]
    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), longs, longs, pa.int32(), pa.binary(), pa.binary()]
    ordered = docs.select(docs[f"`{id}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(shards, SHARDS).write.option("parquet.block.size", 16 << 20).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every id back. Returns per document doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    shards = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, size, docs, tokens, depth, planes, ones = (batch.column(c)[i].as_py() for c in range(7))
                ids = WaveletMatrix.read(size, depth, planes, ones).ids()
                ends = np.cumsum(tokens)
                crc = [ids_crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), tokens, strict=True)]
                columns = [[shard] * len(docs), docs, ends - tokens, tokens, crc]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["shard", "doc_id", "within", "n_tokens", "ids_crc32"]
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("shard", "n_tokens").select("shard", before.alias("before"))
    found = shards.select(*[x.split()[0] for x in SHARDS.split(", ")]).mapInArrow(documents, ", ".join(f"{x} long" for x in names))
    return found.join(starts, "shard").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
