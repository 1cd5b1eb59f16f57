"""Link documents that share most of their word n-grams, with an R-tree over count vectors.

N-grams are hashed into groups. How many n-grams a document has in each group is a point, and two
documents share at most the sum of the smaller coordinates of their points. A tree node keeps the
largest coordinates below it, so one such sum rules out all its points; pairs that no bound rules
out are verified on the n-grams themselves.

One tree for a whole corpus would fit no task. Its uppermost level is made of single groups that are
as good as single n-grams: of the rarest n-grams of each document, so many that what is left is too
little to link it, one at least must be shared. Documents that share one of them are put into the
tile of the smallest document that has it, and each tile gets its own tree. Rare is told by counts
over all documents. Equal sets of n-grams are one point from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.batches import BATCH_BYTES, map_slices, map_texts, stored
from sensorflow.llm.components import components
from sensorflow.llm.words import UNSPACED, mixed, slices, window_names, word_names, words_of

NGRAM_WORDS = 4
MIN_PERCENT = 85

#: Counters for how frequent n-grams are. They only decide which n-grams are compared first.
COUNTERS = 1 << 18

#: N-grams that one tree holds; larger tiles are divided.
TREE_NGRAMS = 4_000_000

_PAGE = 16
_PER_COORDINATE = 8


def _ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the distinct n-grams of each text, in order, and how many each text has. A text of fewer words is one n-gram."""
    words = words_of(texts, UNSPACED, lower=True)
    names, count = word_names(words), np.diff(words.first)
    text = words.text_of_word()
    whole = np.flatnonzero(text[width - 1 :] == text[: max(0, len(text) - width + 1)])
    found, owner = window_names(names, width)[whole], text[whole]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        found = np.concatenate([found, [window_names(names[words.first[i] : words.first[i + 1]], int(count[i]))[0] for i in short.tolist()]])
        owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])[: len(found)]
    return found[new], np.bincount(owner[new], minlength=len(texts))


def _sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    ends = np.cumsum(count)
    return total[ends] - total[ends - count]


def _set_names(texts: pa.Array, width: int) -> list[pa.Array]:
    found, count = _ngrams(texts, width)
    return [pa.array(count, pa.int64()), pa.array(mixed(_sums(mixed(found), count)).view(np.int64))]


def _frequencies(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How many documents have n-grams of each counter."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start, end in slices(batch.column(0), BATCH_BYTES):
                found = _ngrams(batch.column(0).slice(start, end - start), width)[0]
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])

    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(tally, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[rows.column("counter").to_numpy()] = rows.column("n").to_numpy()
    return out


class Tree:
    """Packed R-tree over the group counts of some sets of n-grams."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets], np.int64)
        groups = max(2, int(self.size.mean()) // _PER_COORDINATE)
        at = np.repeat(np.arange(len(sets)), self.size) * groups + (np.concatenate(sets) % np.uint64(groups)).astype(np.int64)
        points = np.bincount(at, minlength=len(sets) * groups).astype(np.int32).reshape(-1, groups)
        # Slabs by the first coordinate, and pages by the second within them.
        slab = _PAGE * max(1, round((len(sets) / _PAGE) ** 0.5))
        rank = np.empty(len(sets), np.int64)
        rank[np.argsort(points[:, 0], kind="stable")] = np.arange(len(sets)) // slab
        self.order = np.lexsort((points[:, 1], rank))
        self.points = points
        self.levels = [(points[self.order], self.size[self.order])]
        while len(self.levels[-1][0]) > 1:
            high, least = self.levels[-1]
            begin = np.arange(0, len(high), _PAGE)
            self.levels.append((np.maximum.reduceat(high, begin), np.minimum.reduceat(least, begin)))

    def near(self, i: int, percent: int) -> np.ndarray:
        """Sets that may share enough with set i, itself included, most promising first."""
        nodes = np.zeros(1, np.int64)
        for high, least in reversed(self.levels):
            shared = np.minimum(high[nodes], self.points[i]).sum(1)
            passes = (100 + percent) * shared >= percent * (self.size[i] + least[nodes])
            nodes, shared = nodes[passes], shared[passes]
            if high is not self.levels[0][0]:
                below = len(self.levels[[x is high for x, _ in self.levels].index(True) - 1][0])
                nodes = (nodes[:, None] * _PAGE + np.arange(_PAGE)).ravel()
                nodes = nodes[nodes < below]
        return self.order[nodes[np.argsort(-shared, kind="stable")]]


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([a, b]))
    return (100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * (len(a) + len(b))


def link(sets: list[np.ndarray], percent: int, united: np.ndarray | None = None) -> np.ndarray:
    """For each set of n-grams the first one that links lead to. united: sets known to be linked with each other."""
    root = np.arange(len(sets))
    if united is not None and united.any():
        root[united] = np.flatnonzero(united)[0]
    tree = Tree(sets)
    for i in range(len(sets)):
        near = tree.near(i, percent)
        near = near[near < i] if united is None else near[near != i]
        while len(near := near[root[near] != root[i]]):
            j, near = near[0], near[1:]
            if _linked(sets[i], sets[j], percent):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct n-grams of each text."""
    found, count = _ngrams(texts, width)
    return np.split(found, np.cumsum(count)[:-1])


def _trees(width: int, percent: int):
    """Edges between the sets of each tile and the first set they lead to. Rows of a tile come one after another."""

    def edges(names: list[int], texts: list[pa.Array], near: list[bool]) -> pa.RecordBatch:
        sets = [s for some in texts for s in _sets(some, width)]
        root = link(sets, percent, np.array(near) if any(near) else None)
        moved = np.flatnonzero(root != np.arange(len(root)))
        names = np.array(names, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[root[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, names, texts, near = None, [], [], []
        for batch in batches:
            keys = zip(*[batch.column(c).to_pylist() for c in ("pivot", "part", "name", "near")], strict=True)
            for row, (pivot, part, name, is_near) in enumerate(keys):
                if (pivot, part) != tile:
                    if len(names) > 1:
                        yield edges(names, texts, near)
                    tile, names, texts, near = (pivot, part), [], [], []
                if not names or names[-1] != name:
                    names.append(name)
                    texts.append(batch.column("text").slice(row, 1))
                    near.append(is_near)
        if len(names) > 1:
            yield edges(names, texts, near)

    return run


def _parts(near: Column, near_blocks: Column, far_blocks: Column) -> Column:
    """Parts of a divided tile that a set goes to: any two sets meet in one, unless both are near, that is linked with the pivot."""
    far = F.sequence(F.lit(0), far_blocks - 1)
    block = lambda n: F.pmod(F.xxhash64("name"), n)
    pairs = F.transform(far, lambda j: F.concat_ws("-", F.lit("far"), F.least(j, block(far_blocks)), F.greatest(j, block(far_blocks))))
    beside = F.transform(F.sequence(F.lit(0), near_blocks - 1), lambda i: F.concat_ws("-", i, block(far_blocks)))
    return (F.when(far_blocks == 0, F.array().cast("array<string>")).when(near, F.transform(far, lambda j: F.concat_ws("-", block(near_blocks), j)))
            .when(near_blocks == 0, pairs).otherwise(F.concat(pairs, beside)))


def _divided(tiles: DataFrame, width: int, percent: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Parts of tiles that are too large for one tree, and links of their sets with the pivot.

    Sets linked with the pivot are linked with each other through it, so only the others need comparing with all.
    """
    pivots = tiles.where("name = pivot").select("pivot", F.col("text").alias("first"))

    def compare(batch: pa.RecordBatch) -> list[pa.Array]:
        pairs = zip(*[_sets(batch.column(c), width) for c in ("text", "first")], strict=True)
        return [*batch.columns[:4], pa.array([_linked(a, b, percent) for a, b in pairs], pa.bool_())]

    rows = tiles.join(pivots, "pivot").select("pivot", "name", "n", "text", "first")
    told = stored(map_slices(rows, T.StructType.fromDDL("pivot long, name long, n long, text string, near boolean"), compare), "divided-tiles")
    blocks = lambda near: F.ceil(F.sum(F.when(F.col("near") == near, F.col("n")).otherwise(0)) * 2 / most).cast("int")
    sizes = told.groupBy("pivot").agg(blocks(True).alias("near_blocks"), blocks(False).alias("far_blocks"))
    parts = told.join(sizes, "pivot").withColumn("part", F.explode(_parts(F.col("near"), F.col("near_blocks"), F.col("far_blocks"))))
    return parts.select("pivot", "part", "name", "near", "text"), told.where("near AND name <> pivot").select("name", "pivot")


def similar_documents(docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = NGRAM_WORDS, percent: int = MIN_PERCENT,
                      tree_ngrams: int = TREE_NGRAMS) -> DataFrame:
    """Returns (id, n_ngrams, component_id), one row per document: the smallest id reachable over links.

    Two documents are linked if the distinct n-grams that both have are at least `percent` of those that either
    has. A-Z are lower-cased and words end at ASCII white space. A text of fewer words than `width` is one n-gram; a
    null text or one without words has none and is linked with nothing. Documents without an id keep their row; a
    component that has none but those gets a null component_id.
    """
    printed = stored(map_texts(docs, text, [id], "n_ngrams long, name long", lambda texts: _set_names(texts, width))
                     .select(F.col(f"row.{id}").alias("id"), "n_ngrams", "name"), "ngram-sets")
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, text, width))

    def rarest(texts: pa.Array) -> list[pa.Array]:
        found, count = _ngrams(texts, width)
        owner = np.repeat(np.arange(len(count)), count)
        order = np.lexsort((found, frequency.value[(found % np.uint64(COUNTERS)).astype(np.int64)], owner))
        place = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
        taken = place <= (count + (-percent * count) // 100)[owner]  # one more than may be missing
        name = mixed(_sums(mixed(found), count))[owner[taken]]
        return [pa.array(name.view(np.int64)), pa.array(count[owner[taken]], pa.int32()), pa.array(found[order][taken].view(np.int64))]

    rare = map_slices(docs.select(F.col(f"`{text}`").alias("text")), T.StructType.fromDDL("name long, n int, ngram long"), lambda b: rarest(b.column("text")))
    # Of the documents with one n-gram, only those of like size can be linked: a tile ends where the next one is too large.
    by_size = Window.partitionBy("ngram").orderBy("n", "name")
    begins = F.coalesce(100 * F.lag("n").over(by_size) < percent * F.col("n"), F.lit(False)).cast("int")
    sized = rare.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_size.rowsBetween(Window.unboundedPreceding, 0)))
    same = Window.partitionBy("ngram", "run")
    shared = sized.select("name", F.min("name").over(same).alias("pivot"), F.max("name").over(same).alias("last"))
    tiles = stored(shared.where("pivot < last").select("name", "pivot").distinct(), "ngram-tiles")

    # To each tile goes the text of one document of each of its sets.
    sets = printed.where("n_ngrams > 0").groupBy("name").agg(F.min("id").alias("first"), F.max("n_ngrams").alias("n"))
    tiles = stored(tiles.join(sets, "name"), "ngram-tiles")
    named = map_texts(docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")), "text", None, "n_ngrams long, own long", lambda texts: _set_names(texts, width))
    # Tiles grow with the corpus, so they are never sent whole to each task.
    members = tiles.hint("merge").join(named, (named["own"] == tiles["name"]) & named["row.id"].eqNullSafe(tiles["first"])).select("pivot", "name", "n", "row.text")
    large = stored(tiles.groupBy("pivot").agg(F.sum("n").alias("n")).where(F.col("n") > tree_ngrams).select("pivot"), "large-tiles")
    links = None
    if not large.isEmpty():
        parts, links = _divided(members.join(large, "pivot", "left_semi"), width, percent, tree_ngrams)
        members = members.join(large, "pivot", "left_anti")
    whole = members.select("pivot", F.lit("").alias("part"), "name", F.lit(False).alias("near"), "text")
    rows = (whole if links is None else whole.union(parts)).repartition("pivot", "part").sortWithinPartitions("pivot", "part", "name")
    edges = rows.mapInArrow(_trees(width, percent), "a long, b long")
    roots = components(edges if links is None else edges.union(links)).withColumnsRenamed({"node": "name"})
    rooted = sets.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(least, "root").select("name", "component_id")
    linked = printed.where("n_ngrams > 0").join(found, "name").select("id", "n_ngrams", "component_id")
    return linked.union(printed.where("n_ngrams = 0").select("id", "n_ngrams", F.col("id"))).withColumnRenamed("id", id)
