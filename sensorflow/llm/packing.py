"""Pack tokenised documents into sequences of one length, by cutting-stock column generation.

A document is cut into full sequences and a rest. Rests are rounded up to size classes, so any
corpus becomes a histogram of at most a few hundred classes. A linear program chooses how often to
use each pattern (how many rests of which classes share a sequence); new patterns are priced by a
knapsack over the program's dual values until none improves it. The rounded-down counts of the
patterns, and a largest-first packing of the few rests they leave, tell for each rank of a class its
sequence, and documents are ranked by counting, without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.batches import stored
from sensorflow.llm.tokens import ids_crc32, read_vocabulary, word_ids

SEQUENCE = 4096

#: Rests are rounded up to multiples of this many tokens.
CLASS_TOKENS = 16

#: The linear program ends this close to its optimum.
GAP = 0.002

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int, task long, number long"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, text: str = "text", id: str = "doc_id", sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise each document, with an end id, and cut it every `sequence` tokens.

    Returns a row per piece: doc_id, start, length, ids_crc32, doc_tokens, its size class, and its number
    within class and task. A null text is a document with the end id only.
    """
    content, step = read_vocabulary(vocabulary), CLASS_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = word_ids(content), TaskContext.get().partitionId()
        seen = np.zeros(-(-sequence // step) + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.ids(value.as_py())
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    size = -(-len(piece) // step)
                    rows.append((doc, start, len(piece), ids_crc32(piece), len(ids), size, task, int(seen[size])))
                    seen[size] += 1
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = [x.split()[0] for x in _PIECES.split(", ")]
    kinds = [pa.int32() if x == "class" else pa.int64() for x in names]
    return docs.select(docs[f"`{id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text")).mapInArrow(cut, _PIECES)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of highest value: sizes 1 to capacity (index 0 is unused), any number of each, at most `capacity` in all."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = values[1 : room + 1] + best[room - 1 :: -1]
        size = int(worth.argmax())
        if worth[size] > best[room - 1] + 1e-12:
            best[room], taken[room] = worth[size], size + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(capacity + 1, int), capacity
    while room:
        if taken[room]:
            pattern[taken[room]] += 1
        room -= taken[room] or 1
    return best[capacity], pattern


def patterns_of(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program: patterns (a row each) and how often to use them, fractions included.

    demand: pieces of each size from 0 (none) to capacity. Minimises the number of sequences.
    """
    sizes = np.flatnonzero(demand)
    need = demand[sizes].astype(float)
    basis = np.diag(capacity // sizes).astype(float)  # a column is a pattern, or -1 for pieces beyond the demand
    cost = np.ones(len(sizes))
    for turn in range(40 * len(sizes)):
        if turn % 100 == 0:  # in between, the inverse is updated, which adds small errors
            inverse = np.linalg.inv(basis)
        dual = cost @ inverse
        if dual.min() < -1e-9:
            column, price = np.zeros(len(sizes)), 0.0
            column[dual.argmin()] = -1
        else:
            values = np.zeros(capacity + 1)
            values[sizes] = dual
            value, pattern = best_pattern(values, capacity)
            if value <= 1 + GAP:  # the least possible number is the present one divided by this value
                break
            column, price = pattern[sizes].astype(float), 1.0
        used, step = inverse @ need, inverse @ column
        ratio = np.divide(np.maximum(used, 0), step, out=np.full(len(step), np.inf), where=step > 1e-9)
        out = int(ratio.argmin())
        basis[:, out], cost[out] = column, price
        inverse[out] /= step[out]
        step[out] = 0
        inverse -= np.outer(step, inverse[out])
    used = np.maximum(np.linalg.solve(basis, need), 0)
    patterns = np.zeros((len(sizes), capacity + 1), int)
    patterns[:, sizes] = np.maximum(basis.T, 0).round()
    return patterns[cost > 0], used[cost > 0]


@dataclass
class Plan:
    """For each run of ranks of a class: key (class << 48 | first rank), pieces a sequence, and its first sequence."""

    key: np.ndarray
    each: np.ndarray
    first: np.ndarray

    def sequences(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        key = (classes.astype(np.int64) << 48) | ranks
        run = np.searchsorted(self.key, key, "right") - 1
        return self.first[run] + (key - self.key[run]) // self.each[run]


def plan_sequences(demand: np.ndarray) -> Plan:
    """demand: pieces of each class, from 0 to the class of a full sequence."""
    capacity = len(demand) - 1
    uses: list[tuple[np.ndarray, int]] = []
    left = demand.copy()
    if demand.any():
        for pattern, times in zip(*patterns_of(demand, capacity), strict=True):
            some = pattern > 0
            whole = min(int(times + 1e-6), int((left[some] // pattern[some]).min()))
            if whole:
                uses.append((pattern, whole))
                left -= whole * pattern
    while left.any():  # the largest rests first, and the same pattern for as long as they last
        pattern, room = np.zeros(capacity + 1, int), capacity
        for size in np.flatnonzero(left)[::-1].tolist():
            pattern[size] = min(left[size], room // size)
            room -= pattern[size] * size
        some = pattern > 0
        uses.append((pattern, int((left[some] // pattern[some]).min())))
        left -= uses[-1][1] * pattern
    runs, sequence, rank = [(0, 1, 0)], 0, np.zeros(capacity + 1, np.int64)
    for pattern, times in uses:
        for size in np.flatnonzero(pattern).tolist():
            runs.append(((size << 48) | int(rank[size]), int(pattern[size]), sequence))
            rank[size] += pattern[size] * times
        sequence += times
    return Plan(*np.array(sorted(runs), np.int64).T)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add sequence_id and offset (tokens before it there) to pieces as token_pieces returns them."""
    pieces = stored(pieces, "pieces")
    counts = stored(pieces.groupBy("class", "task").count(), "piece-counts")
    demand = np.zeros(-(-sequence // CLASS_TOKENS) + 1, np.int64)
    for row in counts.groupBy("class").agg(F.sum("count").alias("count")).collect():
        demand[row["class"]] = row["count"]
    shared = pieces.sparkSession.sparkContext.broadcast(plan_sequences(demand))
    before = F.sum("count").over(Window.partitionBy("class").orderBy("task")) - F.col("count")
    ranked = pieces.join(counts.select("class", "task", before.alias("before")), ["class", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", (F.col("before") + F.col("number")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.sequences(batch.column("class").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(found)], names)

    names = [*ranked.columns[:5], "sequence_id"]
    placed = ranked.mapInArrow(place, ", ".join(f"{x} long" for x in names))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", id: str = "doc_id", sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document lies: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset."""
    return pack(token_pieces(docs, vocabulary, text, id, sequence), sequence)
