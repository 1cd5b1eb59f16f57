"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words of letters and digits. Each window of consecutive
words of an item is a pattern; every document is read once, whatever the number of patterns,
and each hit is mapped back to its words and characters in the original text.
"""

from __future__ import annotations

import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.batches import map_slices, map_texts, rows_of, stored
from sensorflow.llm.words import characters_before, words_of

WINDOW_WORDS = 10

#: Patterns of one automaton. More are split over several, each of which reads the documents again.
MAX_PATTERNS = 100_000

#: Bytes of words once A-Z are lower-cased: digits, a-z and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

HITS = "hits array<struct<item: string, first: long, last: long, start: long, end: long>>"
_HITS_TYPE = pa.list_(pa.struct([("item", pa.string()), *[(x, pa.int64()) for x in ("first", "last", "start", "end")]]))


def item_windows(items: DataFrame, text: str = "text", id: str = "item_id", width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item, pattern): each window of `width` words, or all words of a shorter item."""

    def windows(texts: pa.Array) -> list[pa.Array]:
        words = words_of(texts, WORD_BYTES, lower=True)
        data, start, end = words.spaced()
        out = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            last = range(min(a + width, b), b + 1) if b > a else ()
            out.append([data[start[max(a, z - width)] - 1 : end[z - 1] + 1] for z in last])
        return [pa.array(out, pa.list_(pa.binary()))]

    found = map_texts(items, text, [id], "patterns array<binary>", windows)
    return found.select(F.col(f"row.{id}").cast("string").alias("item"), F.explode("patterns").alias("pattern")).distinct()


_AUTOMATA: dict[str, ahocorasick.Automaton] = {}


def _automaton(shared: Broadcast) -> ahocorasick.Automaton | None:
    """Built once per Python worker, which keeps the last one only. Values: number of words, items."""
    key, patterns = shared.value
    if key not in _AUTOMATA:
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns:
            automaton.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, items))
        automaton.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = automaton
    return _AUTOMATA[key] if patterns else None


def _scan(texts: pa.Array, shared: Broadcast) -> list[pa.Array]:
    words = words_of(texts, WORD_BYTES, lower=True)
    data, _, end = words.spaced()
    out: list[list[tuple]] = [[] for _ in texts]
    automaton = _automaton(shared)
    matches = list(automaton.iter(data.decode("latin-1"))) if automaton else []
    if matches:
        last = np.searchsorted(end, [at for at, _ in matches])
        first = last + 1 - np.array([size for _, (size, _) in matches])
        text = np.searchsorted(words.first, first, "right") - 1
        whole = last < words.first[text + 1]  # not over the end of a text
        before = characters_before(words.data)
        base = before[words.offset[text]]
        places = zip(text, whole, first - words.first[text], last + 1 - words.first[text],
                     before[words.start[first]] - base, before[words.end[last]] - base, strict=True)
        for (_, (_, items)), (row, inside, *place) in zip(matches, places, strict=True):
            if inside:
                out[row] += [(item, *map(int, place)) for item in items]
    return [pa.array(np.diff(words.first), pa.int64()), pa.array(out, _HITS_TYPE)]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", columns: list[str] | None = None,
                  item_text: str = "text", item_id: str = "item_id", width: int = WINDOW_WORDS,
                  max_patterns: int = MAX_PATTERNS) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all), n_words, n_hit and hits.

    hits: each occurrence of an item's window with the item, its words [first, last) and characters
    [start, end) in the original text. n_hit: words inside any of them. Null texts have no words;
    an item without words has no window; items that share an id count as one.
    """
    patterns = stored(item_windows(items, item_text, item_id, width).groupBy("pattern")
                      .agg(F.sort_array(F.collect_set(F.coalesce("item", F.lit("")))).alias("items")), "patterns")
    parts = max(1, -(-patterns.count() // max_patterns))
    context = docs.sparkSession.sparkContext
    found = docs.select(rows_of(docs, columns), docs[f"`{text}`"].alias("text"))
    row, kept_text = found.schema["row"], found.schema["text"]
    for part in range(parts):
        chosen = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part).collect()
        shared = context.broadcast((uuid.uuid4().hex, [(bytes(x["pattern"]), list(x["items"])) for x in chosen]))
        more = part < parts - 1  # another automaton reads the text after this one

        def scan(batch: pa.RecordBatch, shared=shared, more=more) -> list[pa.Array]:
            count, hits = _scan(batch.column("text"), shared)
            if "hits" in batch.schema.names:
                both = zip(batch.column("hits").to_pylist(), hits.to_pylist(), strict=True)
                hits = pa.array([a + b for a, b in both], _HITS_TYPE)
            return [batch.column("row"), *[batch.column("text")] * more, count, hits]

        added = T.StructType.fromDDL(f"n_words long, {HITS}").fields
        found = map_slices(found, T.StructType([row, *[kept_text] * more, *added]), scan)
    span = F.array_sort(F.transform("hits", lambda h: F.struct(h["first"], h["last"])))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    union = F.aggregate(span, start, lambda done, h: F.struct(
        F.greatest(done["end"], h["last"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), h["last"] - F.greatest(h["first"], done["end"]))).alias("total")))
    return found.select("row", "n_words", union["total"].alias("n_hit"), "hits")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    return find_passages(docs, items, text, None, **options).where("n_hit = 0").select("row.*")
