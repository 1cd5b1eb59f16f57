"""Align the tokens of two vocabularies over the same texts, and count which tokens stand for each other.

Every token points to the farthest-right token of the other vocabulary that shares a byte with it,
or to itself if none reaches further. Replacing each pointer by its target's, again and again,
brings all tokens of a connected stretch to its last token, which labels their group.

How often two tokens are linked is counted over all documents. Documents travel in blocks: a block
asks once for each pair of tokens linked in it, so the answers stay far smaller than the texts.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.batches import rows_of, stored
from sensorflow.llm.words import slices

#: Text in one block of documents; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

#: Ids are below 2**16; a pair of them is one number.
ID_BITS = 16

_SPACE = "▁"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Texts in which tokens may cross from one word to the next, or which begin or end with a space.
_WHITE = r"[\t-\r\x{85}\p{Z}]"
_CROSSING = rf"^ | $|  |{_WHITE} {_WHITE}|{_WHITE} $|{_SPACE}"


class Vocabularies:
    """Byte-level BPE (a) and piece BPE (b) with their tokens' bytes."""

    def __init__(self, ranks_file: bytes, piece_model: bytes):
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks_file.splitlines())}
        self._a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.a = Tokens([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])])
        self.b = Tokens([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text in both vocabularies; none if the tokens don't give it back."""
        a, b = self._a.encode_to_numpy(" " + text).astype(np.int64), np.array(self._b.encode(text), np.int64)
        return (a, b) if text and self.a.joined(a) == b" " + text.encode() == self.b.joined(b) else (a[:0], b[:0])

    def encode_each(self, parts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all parts one after another, and how many each has, in both vocabularies.

        Words are encoded together: a token that begins with a space begins a word.
        """
        alone = np.array([not p or " " in p or _SPACE in p or p != p.strip() for p in parts], bool)
        words = [p for p, x in zip(parts, alone, strict=True) if not x]
        some = [self.encode(" ".join(words[i : i + 500])) for i in range(0, len(words), 500)]  # long texts take longer a word
        together = [np.concatenate([ids[side] for ids in some] or [np.zeros(0, np.int64)]) for side in (0, 1)]
        begins = [np.flatnonzero(tokens.spaced[ids]) for tokens, ids in zip((self.a, self.b), together, strict=True)]
        if any(len(b) != len(parts) - alone.sum() for b in begins):
            alone[:] = True
        single = {int(i): self.encode(parts[i]) for i in np.flatnonzero(alone)}
        out = [], []
        for side, (ids, begin) in enumerate(zip(together, begins, strict=True)):
            count = np.zeros(len(parts), np.int64)
            if not alone.all():
                count[~alone] = np.diff(np.append(begin, len(ids)))
            count[alone] = [len(found[side]) for found in single.values()]
            owner = np.repeat(alone, count)
            every = np.empty(len(owner), np.int64)
            if not alone.all():
                every[~owner] = ids
            every[owner] = np.concatenate([found[side] for found in single.values()]) if single else 0
            out[0].append(every)
            out[1].append(count)
        return out


class Tokens:
    """The bytes of each token of a vocabulary, their number, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self._bytes = pa.array(tokens, pa.large_binary())
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def joined(self, ids: np.ndarray) -> bytes:
        return _joined(self._bytes, ids)[0]


def _joined(parts: pa.Array, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen parts one after another, and where each begins (and the end)."""
    taken = parts.take(pa.array(chosen))
    return (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]


@functools.lru_cache(maxsize=2)
def _vocabularies(ranks_file: bytes, piece_model: bytes) -> Vocabularies:
    """One per Python worker and pair of vocabularies."""
    return Vocabularies(ranks_file, piece_model)


def read_vocabularies(byte_ranks: str | None = None, piece_model: str | None = None) -> tuple[bytes, bytes]:
    """Contents of both vocabulary files, to hand to tasks: they may run where the files are not.

    Defaults: byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that the variable TOKENIZER_DIR names.
    """
    out = []
    for path, name in ((byte_ranks, "byte_bpe_50k.tiktoken"), (piece_model, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def groups_of(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of a and of b, numbered in order. Given: where tokens end; both cover the same bytes."""
    holder = [np.repeat(np.arange(len(end)), np.diff(end, prepend=0)) for end in (end_a, end_b)]  # token of each byte
    over_a, over_b = holder[1][end_a - 1], holder[0][end_b - 1]
    own = len(end_a) + np.arange(len(end_b))
    to = np.concatenate([len(end_a) + over_a, np.where(end_a[over_b] > end_b, over_b, own)]) if len(own) else own
    while True:
        further = to[to]
        if (further == to).all():
            break
        to = further
    last = np.cumsum(to[len(end_a) :] == own) - 1
    label = last[to - len(end_a)]
    return label[: len(end_a)], label[len(end_a) :]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once, in order, and how often it comes."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


class _Aligned:
    """The tokens of some texts, their groups and links. What can be cut by itself, mostly a word, is aligned once however often it comes."""

    def __init__(self, texts: pa.Array, known: Vocabularies):
        texts = pc.fill_null(texts, "").take(pa.array(np.arange(len(texts))))  # a copy: splitting part of an array goes wrong
        whole = pc.match_substring_regex(texts, _CROSSING)
        words = pc.split_pattern(pc.if_else(pc.or_(whole, pc.equal(texts, "")), pa.scalar(None, pa.string()), texts), " ")
        count = np.where(whole, 1, pc.fill_null(pc.list_value_length(words), 0))
        self.first = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        distinct = pa.concat_arrays([words.flatten(), texts.filter(whole)]).dictionary_encode()
        place = np.argsort(np.repeat(np.asarray(whole), count), kind="stable")  # whole texts come after all words there
        self.part = np.empty(len(place), np.int64)
        self.part[place] = distinct.indices
        self.ids, self.count = known.encode_each(distinct.dictionary.to_pylist())
        self.group = groups_of(np.cumsum(known.a.size[self.ids[0]]), np.cumsum(known.b.size[self.ids[1]]))
        self.groups = int(self.group[1][-1]) + 1 if len(self.group[1]) else 0
        owner = np.repeat(np.arange(len(self.count[1])), self.count[1])
        self.group_part = np.zeros(self.groups, np.int64)
        self.group_part[self.group[1]] = owner
        # Links: each pair of ids in a group, how often, and in which part.
        (ga, a, na), (gb, b, nb) = (self._distinct(i) for i in (0, 1))
        inside = np.bincount(gb, minlength=self.groups)
        width = inside[ga]
        left = np.repeat(np.arange(len(ga)), width)
        right = np.arange(len(left)) + np.repeat((np.cumsum(inside) - inside)[ga] - np.cumsum(width) + width, width)
        self.pair = a[left] << ID_BITS | b[right]
        self.times = na[left] * nb[right]
        self.pair_part = self.group_part[ga[left]]

    def _distinct(self, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each id of each group once: group, id and how often."""
        found, count = _counted(self.group[side] << ID_BITS | self.ids[side])
        return found >> ID_BITS, found & (1 << ID_BITS) - 1, count

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked pair once, and how many of the texts hold it linked."""
        texts = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        held, _ = _counted(self.part * len(self.first) + texts)
        part, text = np.divmod(held, len(self.first))
        links = np.bincount(self.pair_part, minlength=len(self.count[0]))
        width = links[part]
        at = np.arange(width.sum()) + np.repeat((np.cumsum(links) - links)[part] - np.cumsum(width) + width, width)
        held, _ = _counted(self.pair[at] << 63 - 2 * ID_BITS | np.repeat(text, width))
        return _counted(held >> 63 - 2 * ID_BITS)

    def per_text(self, values: np.ndarray) -> pa.Array:
        """Sums of a value of each part."""
        total = np.concatenate([[0], np.cumsum(values[self.part], dtype=np.int64)])
        return pa.array(np.diff(total[self.first]), pa.int64())

    def per_link(self, values: np.ndarray) -> pa.Array:
        """Sums of a value of each link."""
        total = np.concatenate([[0], np.cumsum(values * self.times, dtype=np.int64)])
        return self.per_text(np.diff(total[np.searchsorted(self.pair_part, np.arange(len(self.count[0]) + 1))]))

    def written(self) -> pa.Array:
        """Groups of each text as `a1,a2|b1;a3|b2,b3`."""
        (a, b), (ga, gb) = self.ids, self.group
        end_a, end_b = (np.cumsum(np.bincount(g, minlength=self.groups)) for g in self.group)
        at_a, at_b = np.arange(len(a)) + (np.concatenate([[0], end_b]))[ga], np.arange(len(b)) + end_a[gb]
        marked = np.zeros(len(a) + len(b), np.int64)
        marked[at_a], marked[at_b] = 3 * a, 3 * b
        marked[at_a[end_a - 1]] += 1
        marked[at_b[end_b - 1]] += 2
        data, begin = _joined(_numbers(), marked)
        edges = begin[np.concatenate([[0], np.cumsum(self.count[0] + self.count[1])])]
        parts = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(data)])
        data, begin = _joined(parts, self.part)
        edges = begin[self.first].tolist()
        return pa.array([data[x : max(x, y - 1)].decode() for x, y in zip(edges, edges[1:])], pa.string())


@functools.lru_cache(maxsize=1)
def _numbers() -> pa.Array:
    """Each id as text, followed by a comma, a bar or a semicolon."""
    return pa.array([f"{i}{mark}".encode() for i in range(1 << ID_BITS) for mark in ",|;"], pa.large_binary())


MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align(docs: DataFrame, text: str = "text", columns: list[str] | None = None, vocabularies: tuple[bytes, bytes] | None = None) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all) and MEASURES, one row per document.

    A space and the text are cut into tokens of vocabulary a and of b; strings of special tokens are plain text.
    Tokens are in one group if they are connected by shared bytes, and linked if in one group. n_links: pairs
    of linked tokens. Each has a count, the number of documents that hold such ids linked: count_sum adds them, and
    n_best says how many links have the highest count of their token of a. groups: ids of a, a bar and ids of b,
    group by group. A null or empty text has no tokens, nor has one that its tokens wouldn't give back.
    """
    vocabularies = vocabularies or read_vocabularies()
    frame = docs.select(rows_of(docs, columns), docs[f"`{text}`"].alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column("text"), BLOCK_BYTES):
                part = pa.StructArray.from_arrays([c.slice(start, end - start) for c in batch.columns], ["row", "text"])
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays([0, end - start], part)], ["block", "docs"])
                number += 1

    item = T.StructType([frame.schema["row"], frame.schema["text"]])
    blocks = stored(frame.mapInArrow(pack, T.StructType([T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(item))])), "text-blocks")

    def each_block(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
        """Apply `work` to one block after another, whose arrays are given up before the next."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield work(batch.slice(i, 1))
                    pa.default_memory_pool().release_unused()

        return run

    def ask(row: pa.RecordBatch) -> pa.RecordBatch:
        pair, count = _Aligned(row.column("docs")[0].values.field("text"), _vocabularies(*vocabularies)).documents()
        return pa.RecordBatch.from_arrays([pa.repeat(row.column("block")[0], len(pair)), pa.array(pair), pa.array(count)], ["block", "pair", "held"])

    asked = stored(blocks.mapInArrow(each_block(ask), "block long, pair long, held long"), "linked-tokens")
    counts = asked.groupBy("pair").agg(F.sum("held").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))  # no more rows than vocabulary b has tokens
    counts = counts.withColumn("best", F.col("count") == best)
    answers = asked.select("block", "pair").join(counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("answers"))

    def finish(row: pa.RecordBatch) -> pa.RecordBatch:
        docs = row.column("docs")[0].values
        found = _Aligned(docs.field("text"), _vocabularies(*vocabularies))
        count = best = np.zeros(0, np.int64)
        if len(found.pair):
            known = row.column("answers")[0].values
            at = np.searchsorted(known.field("pair").to_numpy(), found.pair)
            count, best = (known.field(c).to_numpy(zero_copy_only=False)[at].astype(np.int64) for c in ("count", "best"))
        sizes = [found.per_text(x) for x in (*found.count, np.bincount(found.group_part, minlength=len(found.count[0])))]
        return pa.RecordBatch.from_arrays([docs.field("row"), *sizes, found.per_link(np.ones_like(count)), found.per_link(best),
                                           found.per_link(count), found.written()], schema.names)

    schema = T.StructType([frame.schema["row"], *T.StructType.fromDDL(MEASURES).fields])
    return blocks.join(answers, "block", "left").mapInArrow(each_block(finish), schema)
