"""Remove passages that stand anywhere else in the corpus, by recompression.

Recompression shortens a text in rounds. One round gives each run of equal words a name, the next
ones give names to pairs of neighbours; names depend on nothing but what they stand for, so they
are the same in every task. Whether two neighbours join depends on them alone, so equal passages
are divided at the same places but for a few words at their ends.

The symbols of the last round are compared in two Spark rounds. The first asks which sequences of
symbols, those within reach of each one's beginning (its anchor), occur twice in the corpus: this
reveals nearly all that is repeated. The second names whole windows around revealed anchors and
asks again, which verifies them to their ends, where symbols may differ. Names travel packed by
block of documents and bucket of names, never more rows than names, and are answered by one bit each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.batches import BATCH_BYTES, rows_of, stored
from sensorflow.llm.words import Words, covered, mixed, pair_names, range_names, repeated, slices, window_names, word_names, words_of

WINDOW_WORDS = 35

#: Rounds that join pairs, after the one that joins runs.
PAIR_ROUNDS = 2

#: Names that one task compares at once, about.
BUCKET_NAMES = 4_000_000


def _reach(rounds: int) -> tuple[int, int]:
    """Words at each end of a passage without longer runs than two where division may differ, and words of the longest symbol."""
    return 2 << rounds, 2 << rounds


def symbols_of(names: np.ndarray, text: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the last round and the word positions at which they begin. text: the text of each word; symbols stay in one."""
    if not len(names):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])]))
    length = np.diff(np.append(at, len(names)))
    symbols = np.where(length > 1, pair_names(names[at], length.astype(np.uint64)), names[at])
    for turn in range(rounds):
        right = mixed(symbols + np.uint64(turn + 1)) >> np.uint64(63) == 1
        joins = ~right[:-1] & right[1:] & (text[at[1:]] == text[at[:-1]])
        symbols[:-1][joins] = pair_names(symbols[:-1][joins], symbols[1:][joins])
        stays = np.concatenate([[True], ~joins])
        symbols, at = symbols[stays], at[stays]
    return symbols, at


class _Block:
    """The words of some documents, and the names that each round asks about."""

    def __init__(self, texts: pa.Array, width: int):
        rounds = PAIR_ROUNDS
        while rounds and width < 2 * sum(_reach(rounds)):
            rounds -= 1
        self.words: Words = words_of(texts)
        self.names = word_names(self.words)
        self.width, (self.edge, self.longest) = width, _reach(rounds)
        self.text = self.words.text_of_word()
        self.symbols, self.at = symbols_of(self.names, self.text, rounds)

    def _starts(self, width: int) -> np.ndarray:
        """Word positions from which so many words follow in the same text."""
        return np.flatnonzero(self.text[width - 1 :] == self.text[: max(0, len(self.text) - width + 1)])

    def revealing(self) -> tuple[np.ndarray, np.ndarray]:
        """Names of the symbols from each anchor on, as many as are the same in all copies of a window whose first usable anchor it is."""
        size = max(1, self.width - self.edge - self.longest + 1)
        first = np.flatnonzero(self._followed(size))
        end = np.maximum(first, np.searchsorted(self.at, self.at[first] + size - self.edge, "right") - 1)
        names = range_names(self.symbols, first, end)
        return names, names >> np.uint64(32)

    def _followed(self, size: int) -> np.ndarray:
        """Which anchors so many words follow in the same text, the anchor's own included."""
        return self.at + size <= self.words.first[self.text[self.at] + 1]

    def candidates(self, revealed: np.ndarray) -> np.ndarray:
        """Starts of windows whose first usable anchor is revealed, or that are too short or too monotonous to have one."""
        starts = self._starts(self.width)
        if self.width <= self.edge + self.longest:
            return starts
        size = self.width - self.edge - self.longest + 1
        shared = np.zeros(len(self.at) + 1, bool)
        shared[:-1][self._followed(size)] = revealed
        same = (self.names[1:] == self.names[:-1])
        triple = np.concatenate([[0], np.cumsum(same[1:] & same[:-1])])
        monotonous = triple[starts + self.width - 2] > triple[starts]
        return starts[shared[np.searchsorted(self.at, starts + self.edge)] | monotonous]

    def verifying(self, revealed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of whole candidate windows, and other names of them to tell buckets by."""
        starts = self.candidates(revealed)
        return window_names(self.names, self.width)[starts], window_names(self.names, self.width, seed=99)[starts]

    def kept(self, revealed: np.ndarray, verified: np.ndarray) -> list[pa.Array]:
        """n_words, n_removed and the remaining words joined by spaces, of each text."""
        begins = np.zeros(len(self.names), bool)
        begins[self.candidates(revealed)[verified]] = True
        removed = covered(begins, self.width, len(self.names))
        words, texts = self.words, len(self.words.first) - 1
        data, marks = words.data.copy(), np.zeros(len(words.data) + 1, np.int64)
        data[words.end] = 0x20
        stays = ~removed
        np.add.at(marks, words.start[stays], 1)
        np.add.at(marks, words.end[stays] + 1, -1)
        inside = np.cumsum(marks[:-1]) > 0
        length = np.add.reduceat(inside, words.offset[:-1], dtype=np.int64) if texts else np.zeros(0, np.int64)
        ends = np.cumsum(length)
        left = data[inside].tobytes()
        out = [left[end - size : end - 1].decode() if size else "" for end, size in zip(ends.tolist(), length.tolist(), strict=True)]
        return [pa.array(np.diff(words.first), pa.int64()), pa.array(np.bincount(self.text[removed], minlength=texts), pa.int64()), pa.array(out, pa.string())]


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


class _Names:
    """Names of a block without repeats, in the order of their buckets."""

    def __init__(self, names: np.ndarray, other: np.ndarray, buckets: int):
        self.names, first, self.place, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        self.twice = count > 1
        bucket = (other[first] % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.bucket, self.begin = np.unique(bucket[self.order], return_index=True)

    def sent(self, kind: str) -> tuple[np.ndarray, list[bytes]]:
        """Buckets that the names belong to, and the names of each."""
        ordered = self.names[self.order].astype(kind)
        return self.bucket, [ordered[begin:end].tobytes() for begin, end in zip(self.begin, [*self.begin[1:], len(ordered)])]

    def answered(self, answers: list[dict]) -> np.ndarray:
        """Which of the names as given occur twice in the corpus. answers: a bit per name, by bucket."""
        flags = self.twice.copy()
        sizes = np.diff([*self.begin, len(self.order)])
        by_bucket = {a["bucket"]: a["flags"] for a in answers or ()}
        for bucket, begin, size in zip(self.bucket.tolist(), self.begin, sizes, strict=True):
            bits = np.unpackbits(np.frombuffer(by_bucket[bucket], np.uint8), count=size).astype(bool)
            flags[self.order[begin : begin + size]] |= bits
        return flags[self.place]


def _asked(blocks: DataFrame, kind: str, names: Callable[[pa.RecordBatch, int], _Names], purpose: str) -> DataFrame:
    """Ask which names of each block occur in the corpus more than once: (block, answers)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                buckets, sent = names(batch, i).sent(kind)
                block = pa.repeat(batch.column("block")[i], len(sent))
                yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), block, pa.array(sent, pa.binary())], ["bucket", "block", "names"])

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), kind) for x in table.column("names")]
        ends = np.cumsum([len(p) for p in parts])
        flags = np.split(repeated(np.concatenate(parts)), ends[:-1])
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "flags": pa.array([np.packbits(f).tobytes() for f in flags])})

    answers = (blocks.mapInArrow(send, "bucket long, block long, names binary").groupBy("bucket")
               .applyInArrow(compare, "block long, bucket long, flags binary"))
    return stored(answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "flags")).alias("answers")), purpose)


def remove_repeats(docs: DataFrame, text: str = "text", columns: list[str] | None = None, width: int = WINDOW_WORDS) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all), n_words, n_removed and the remaining words as `kept`.

    A word is removed if it lies in a window of `width` consecutive words of its text that also begins
    anywhere else in the corpus, the same text included. All copies are removed, none is spared. Words
    end at ASCII white space and are compared as they are; a null text has none.
    """
    frame = docs.select(rows_of(docs, columns), docs[f"`{text}`"].alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column("text"), BATCH_BYTES):
                part = batch.slice(start, end - start)
                count = int(words_of(part.column("text")).first[-1])
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([count]), pa.array([_packed(part)])], ["block", "n_words", "data"])
                number += 1

    blocks = stored(frame.mapInArrow(pack, "block long, n_words long, data binary"), "text-blocks")
    buckets = max(1, (blocks.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_NAMES)

    def block(batch: pa.RecordBatch, i: int) -> _Block:
        return _Block(_unpacked(batch.column("data")[i].as_py()).column("text"), width)

    def first(batch: pa.RecordBatch, i: int) -> _Names:
        return _Names(*block(batch, i).revealing(), buckets)

    def revealed(found: _Block, batch: pa.RecordBatch, i: int) -> np.ndarray:
        return _Names(*found.revealing(), buckets).answered(batch.column("revealed")[i].as_py())

    def second(batch: pa.RecordBatch, i: int) -> _Names:
        found = block(batch, i)
        return _Names(*found.verifying(revealed(found, batch, i)), buckets)

    shown = _asked(blocks.select("block", "data"), "<u4", first, "revealed").withColumnRenamed("answers", "revealed")
    with_shown = blocks.select("block", "data").join(shown, "block", "left")
    checked = _asked(with_shown, "<u8", second, "verified").withColumnRenamed("answers", "verified")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = _unpacked(batch.column("data")[i].as_py())
                found = _Block(rows.column("text"), width)
                known = revealed(found, batch, i)
                verified = _Names(*found.verifying(known), buckets).answered(batch.column("verified")[i].as_py())
                yield pa.RecordBatch.from_arrays([rows.column("row"), *found.kept(known, verified)], schema.names)

    schema = T.StructType([frame.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long, kept string").fields])
    return with_shown.join(checked, "block", "left").mapInArrow(finish, schema)
