"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; similar texts differ in few of them. Two fingerprints within the
allowed distance are close in at least one of a few segments, so the values near each segment
are enumerated and looked up in a table of all fingerprints, and whole distances are checked on
what is found. Equal fingerprints are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts, stored
from sensorflow.llm.components import components
from sensorflow.llm.words import UNSPACED, words_of

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

#: Fingerprints with one value of a segment that are all compared with each other.
CROWDED = 1000
_SEED = 42


def _fingerprints(texts: pa.Array, width: int) -> list[pa.Array]:
    words = words_of(texts, UNSPACED, lower=True)
    data, start, end = words.spaced()
    count = np.diff(words.first)
    # Shingle i of a text begins at its word i; a text of fewer words is one shingle.
    shingles = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    first = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[text]
    last = np.minimum(first + width, words.first[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    names = np.fromiter((digest(data[a:b], _SEED) for a, b in zip(start[first].tolist(), end[last].tolist(), strict=True)),
                        np.uint64, len(text))
    out = np.zeros(len(count), np.uint64)
    some = np.flatnonzero(shingles)
    begins = (np.cumsum(shingles) - shingles)[some]
    if len(some):
        for bit in range(64):
            ones = np.add.reduceat((names >> np.uint64(bit)) & np.uint64(1), begins)
            out[some] |= (2 * ones > shingles[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return [pa.array(out.view(np.int64))]


def fingerprints(docs: DataFrame, text: str = "text", columns: list[str] | None = None,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all) and `fingerprint` (64 bits as a long).

    A-Z are lower-cased, words end at ASCII white space. A bit is set if it is set in over half of
    the hashes of the text's shingles, repeats included. A null text or one without words gives 0.
    """
    return map_texts(docs, text, columns, "fingerprint long", lambda texts: _fingerprints(texts, shingle_words))


def _bits(chosen: Iterable[int]) -> int:
    """A long with these bits set."""
    return int(np.uint64(sum(1 << i for i in chosen)).astype(np.int64))


def close_pairs(nodes: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most `distance` bits.

    nodes: one column `fingerprint` without repeats. Segments number distance // 2 + 1, so one of
    them differs in at most one bit; a pair may come more than once. Where over `crowded`
    fingerprints share a segment's value, only those are compared that also agree in one of
    distance + 1 parts of their other bits, as all close ones do.
    """
    segments = distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    parts = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < 64 else -1))
             for low, high in zip(edges, edges[1:])]
    table = nodes.select(F.col("fingerprint").alias("b"), F.posexplode(F.array(*parts)).alias("segment", "value"))
    near = [F.array(part, *[part.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(high - low)])
            for part, low, high in zip(parts, edges, edges[1:])]
    probes = (nodes.select(F.col("fingerprint").alias("a"), F.posexplode(F.array(*near)).alias("segment", "values"))
              .select("a", "segment", F.explode("values").alias("value")))
    keys = ["segment", "value"]
    full = stored(table.groupBy(*keys).count().where(F.col("count") > crowded).select(*keys), "crowded-values")
    if full.isEmpty():
        met = probes.join(table, keys).select("a", "b")
    else:
        others = F.array(*[F.array(*[F.lit(_bits(i for i in range(64) if not low <= i < high and i % (distance + 1) == part))
                                     for part in range(distance + 1)]) for low, high in zip(edges, edges[1:])])

        def divided(rows: DataFrame, name: str) -> DataFrame:
            return (rows.join(full, keys).select(name, *keys, F.posexplode(F.get(others, F.col("segment"))).alias("part", "mask"))
                    .select(name, *keys, "part", F.col(name).bitwiseAND(F.col("mask")).alias("bits")))

        met = (probes.join(table.join(full, keys, "left_anti"), keys).select("a", "b")
               .union(divided(probes, "a").join(divided(table, "b"), [*keys, "part", "bits"]).select("a", "b")))
    return met.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def _grouped(printed: DataFrame, distance: int) -> DataFrame:
    """One row per distinct fingerprint: (fingerprint, first, component_id, survives).

    printed: (id, fingerprint). first: smallest id with this fingerprint; component_id: smallest id of
    all linked fingerprints; survives: true for one fingerprint of each component, that of component_id.
    """
    nodes = stored(printed.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    roots = components(close_pairs(nodes.select("fingerprint"), distance)).withColumnsRenamed({"node": "fingerprint"})
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    best = F.min(F.struct(F.col("first").isNull(), F.col("first"), F.col("fingerprint"))).alias("best")
    least = rooted.groupBy("root").agg(best)
    return stored(rooted.join(least, "root").select(
        "fingerprint", "first", F.col("best.first").alias("component_id"),
        (F.col("fingerprint") == F.col("best.fingerprint")).alias("survives")), "near-groups")


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Returns (id, fingerprint, component_id), one row per document: the smallest id reachable over links.

    Fingerprints within `distance` bits are linked. Documents without an id keep their row; a
    component that has none but those gets a null component_id.
    """
    printed = stored(fingerprints(docs, text, [id], shingle_words).select(F.col(f"row.{id}").alias("id"), "fingerprint"), "printed")
    groups = _grouped(printed, distance).select("fingerprint", "component_id")
    return printed.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each component, that with the smallest id (any one of several equal), with all its columns."""
    ids = fingerprints(docs, text, [id], shingle_words).select(F.col(f"row.{id}").alias("id"), "fingerprint")
    survivors = _grouped(ids, distance).where("survives").select("fingerprint")
    first = F.struct(F.col(f"row.{id}").isNull(), F.col(f"row.{id}"))
    copies = fingerprints(docs, text, None, shingle_words).groupBy("fingerprint").agg(F.min_by("row", first).alias("row"))
    return copies.join(survivors, "fingerprint", "left_semi").select("row.*")
