"""Language identification by multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of labelled documents per language. The logarithms of their
probabilities form a small matrix, one row per language, that is broadcast; a document's score
for a language is the sum of one matrix entry per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts, stored

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16

#: About so many documents of each language are learned from, chosen by a hash of their id.
TRAIN_DOCUMENTS = 5_000

#: Each language takes 512 KB of the broadcast matrix.
MAX_LANGUAGES = 500

UNKNOWN = "und"

#: Logarithms are whole numbers of this part, so that a sum is the same in any order.
_PART = 1 << 20


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all n-grams, an array per order, and where each text begins. Texts are lower-cased and end in spaces."""
    padding = " " * max(ORDERS)
    padded = [(t or "").lower() + padding for t in texts.to_pylist()]
    begins = np.cumsum([0, *map(len, padded)])
    points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le", "surrogatepass"), "<u4")
    grams, name = [], np.zeros(len(points), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        name = (name[: len(points) - order + 1] ^ points[order - 1 :]) * np.uint32(0x9E3779B1)
        name ^= name >> np.uint32(15)
        if order in ORDERS:
            bucket = ((name * np.uint32(0x85EBCA6B)) >> np.uint32(16))[: begins[-1]]
            for over in range(1, order):  # these reach into the next text
                bucket[begins[1:] - over] = 0
            grams.append(bucket)
    return grams, begins


@dataclass
class Model:
    """languages in order; weights: log probability of each bucket, a row per language; prior: log share of each
    language; both times 2**20 as whole numbers."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def learn(docs: DataFrame, text: str = "text", language: str = "lang", id: str = "doc_id",
          documents: int = TRAIN_DOCUMENTS) -> Model:
    """Learn from documents with a text and a language; others are passed over."""
    docs = docs.select(docs[f"`{text}`"].alias("text"), docs[f"`{language}`"].alias("lang"), docs[f"`{id}`"].alias("id")).where(
        "text is not null and lang is not null")
    sizes = stored(docs.groupBy("lang").count(), "language-sizes")
    if sizes.count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    chosen = docs.join(sizes, "lang").where(F.pmod(F.xxhash64("id"), F.col("count")) < documents)

    def counts(texts: pa.Array) -> list[pa.Array]:
        grams, begins = _grams(texts)
        seen = [np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True) for a, b in zip(begins, begins[1:])]
        offsets = np.cumsum([0, *(len(x) for x, _ in seen)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([x[i] for x in seen]).astype(np.int64))) for i in (0, 1)]

    counted = map_texts(chosen, "text", ["lang"], "buckets array<long>, counts array<long>", counts)
    total = (counted.select("row.lang", F.explode(F.arrays_zip("buckets", "counts")).alias("gram"))
             .groupBy("lang", "gram.buckets").agg(F.sum("gram.counts").alias("count")).toPandas())
    shares = {r["lang"]: r["count"] for r in sizes.collect()}
    languages = sorted(set(total["lang"]))
    weights = np.full((len(languages), BUCKETS), 0.1)
    weights[total["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), total["buckets"].to_numpy(int)] += total["count"].to_numpy(float)
    prior = np.array([shares[x] for x in languages], float)
    whole = lambda share: np.round(np.log(share) * _PART).astype(np.int64)
    return Model(languages, whole(weights / weights.sum(axis=1, keepdims=True)), whole(prior / max(prior.sum(), 1)))


def identify(docs: DataFrame, model: Model, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all), lang_pred and score.

    score: the model's probability of the language. Texts that are null or have no letter, and all
    texts if nothing was learned, get `und` and 0. Of equally likely languages the first in order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        known = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool) & bool(model.languages)
        if not known.any():
            return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts))]
        grams, begins = _grams(texts)
        scores = np.stack([prior + sum(np.add.reduceat(weights[g], begins[:-1]) for g in grams)
                           for weights, prior in zip(model.weights, model.prior, strict=True)])
        best = scores.argmax(axis=0)
        chance = 1 / np.exp((scores - scores.max(axis=0)) / _PART).sum(axis=0)
        return [pa.array([model.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]), pa.array(np.where(known, chance, 0.0))]

    return map_texts(docs, text, columns, "lang_pred string, score double", score)
