"""Trie of conversation prefixes: what conversations share from their first turn on, and what caching it saves.

Turns are dealt to columns by position, WIDTH at a time, and ROLLUP over these columns makes one
group of each prefix. Longer conversations continue in further blocks of columns, grouped by the
node that the turns before the block end at. A node's name is made of its turns and their positions
alone, so the blocks of all conversations are rolled up together, however long one is.

Values summed over subtrees take a second ROLLUP. Each node counts once: for the smallest
conversation that goes through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.batches import stored
from sensorflow.operators.scan import hot_key_slices, keyed_row_number

#: Turns rolled up together.
WIDTH = 8
_TURNS = [f"t{k}" for k in range(WIDTH)]


def _marks(place: Column, turn: Column) -> tuple[Column, Column]:
    """128 bits for a turn at a position. Those of a prefix, combined by exclusive or, name its node."""
    return F.xxhash64(place, turn["id"]), F.xxhash64(turn["id"], place)


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and WIDTH turns: conv_id, block, the node x, y before it, its turns and whether it is the last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Only a conversation that holds much of the table is numbered in slices; nulls come before the first.
    slices = hot_key_slices(rows, "conv_id", F.greatest(F.coalesce("turn", F.lit(-1)), F.lit(-1)))
    rows = keyed_row_number(rows, ["conv_id"], ["turn", "role", "text"], slices, "place")
    place = F.col("place") - 1
    name = F.unhex(F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 32))
    rows = rows.select("conv_id", place.alias("place"), F.struct(name.alias("id"), F.octet_length("text").cast("long").alias("size")).alias("turn"))
    x, y = _marks(F.col("place"), F.col("turn"))
    blocks = rows.groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        F.bit_xor(x).alias("x"), F.bit_xor(y).alias("y"),
        *[F.max(F.when(F.col("place") % WIDTH == k, F.col("turn"))).alias(t) for k, t in enumerate(_TURNS)])
    order = Window.partitionBy("conv_id").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in "xy"],
                           *_TURNS, F.lead("block").over(order).isNull().alias("last"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        silent = ids.join(turns.select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("block", "x", "y")],
                                                  F.lit(True).alias("last")), allowMissingColumns=True)
    return stored(blocks, "conversation-blocks")


def _node(last: Column | None = None) -> Column:
    """The node at which the block's turns end. last: leave out this one, the last of them."""
    n = reduce(lambda a, b: a + b, [F.col(t).isNotNull().cast("int") for t in _TURNS]) - (0 if last is None else 1)
    depth = F.col("block") * WIDTH + n
    marks = [_marks(F.col("block") * WIDTH + k, F.col(t)) for k, t in enumerate(_TURNS)]
    if last is not None:
        marks.append(_marks(depth, last))
    name = [reduce(lambda a, b: a.bitwiseXOR(b), [F.when(F.lit(True) if k == WIDTH else F.col(_TURNS[k]).isNotNull(), m[i]).otherwise(0)
                                                  for k, m in enumerate(marks)], F.col(c)) for i, c in enumerate("xy")]
    return F.struct(depth.alias("depth"), *[m.alias(c) for m, c in zip(name, "xy")])


def _rolled_up(blocks: DataFrame, values: str) -> DataFrame:
    """One row per prefix: its turns in this block, the last of them, and the values, SQL aggregates in which `n` is the number of turns."""
    turns = ", ".join(_TURNS)
    n = f"({WIDTH} - bit_count(grouping_id()))"
    groups = blocks.sparkSession.sql(
        f"SELECT block, x, y, {turns}, {n} AS n, {values.replace('{n}', n)} FROM {{blocks}} GROUP BY block, x, y, ROLLUP({turns})", blocks=blocks)
    groups = groups.withColumn("turn", F.get(F.array(*_TURNS), F.col("n") - 1))
    # Conversations that end earlier come again without further turns; the node before a later block is known from the block before.
    return groups.where("turn IS NOT NULL OR (n = 0 AND block = 0)")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and (conv_id, node): at which node each conversation ends.

    turns: conv_id (a whole number), turn, role, text. Turns are in the order of turn, role and text, nulls
    first; null roles and texts are empty, and rows without a conv_id are left out. conversations: conv_id of
    further conversations, those without any turns included.

    A node: node (its name); conv_id, the smallest conversation that begins with it; depth, its number of turns;
    parent_conv_id; n_convs, conversations that begin with it; n_children; n_leaves, childless nodes below it, or
    itself; saved_bytes, text that need not be read again below it and in itself if each prefix is kept once read.
    There is a root of depth 0 if there is any conversation.
    """
    blocks = _blocks(turns, conversations)
    groups = _rolled_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id")
    nodes = stored(groups.select(_node().alias("node"), F.when(F.col("n") > 0, _node(F.col("turn"))).alias("parent"), "conv_id", "n_convs",
                                 ((F.col("n_convs") - 1) * F.coalesce("turn.size", F.lit(0))).alias("saved")), "prefix-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix-nodes")

    # What each conversation adds to subtrees from each of its turns on: the nodes of which it is the smallest.
    place = F.col("node.depth") - 1
    own = nodes.where("node.depth > 0").groupBy("conv_id", F.floor(place / WIDTH).alias("block")).agg(*[
        F.array(*[F.sum(F.when(place % WIDTH >= k, value).otherwise(0)) for k in range(WIDTH)]).alias(name)
        for name, value in (("saved", F.col("saved")), ("leaves", (F.col("n_children") == 0).cast("long")))])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    shares = blocks.join(own, ["conv_id", "block"], "left")
    for name in ("saved", "leaves"):
        after = F.coalesce(F.sum(F.get(name, F.lit(0))).over(later), F.lit(0))
        shares = shares.withColumn(f"{name}_after", after)
    from_here = lambda name: F.transform(F.coalesce(name, F.array_repeat(F.lit(0).cast("long"), WIDTH)), lambda v: v + F.col(f"{name}_after"))
    shares = shares.select("block", "x", "y", *_TURNS, from_here("saved").alias("saved"), from_here("leaves").alias("leaves"))
    share = "sum(get({0}, greatest({{n}}, 1) - 1)) AS {0}"
    below = _rolled_up(shares.where("saved[0] > 0 OR leaves[0] > 0"), f"{share.format('saved')}, {share.format('leaves')}")
    below = below.select(_node().alias("node"), F.col("saved").alias("saved_bytes"), F.col("leaves").alias("n_leaves"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "parent", "left").join(below, "node", "left").select(
        "node", "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"))
    return nodes, blocks.where("last").select("conv_id", _node().alias("node"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined parts of each node, whose rows come one after another."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"depth": [node[0]], "x": [node[1]], "y": [node[2]], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for *key, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if key != node:
                if node:
                    yield row()
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield row()


def node_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there: their ids, ascending, joined by commas."""
    nodes, ends = prefix_trie(turns, conversations)
    # Conversations of one node may be many, so their ids are joined part by part, and the parts hashed as they come.
    part = F.shiftright("conv_id", 16)
    parts = (ends.select("node.*", "conv_id", part.alias("part")).groupBy("depth", "x", "y", "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
             .repartition("depth", "x", "y").sortWithinPartitions("depth", "x", "y", "part").select("depth", "x", "y", "ids"))
    hashed = parts.mapInArrow(_hashed, "depth long, x long, y long, ends_sha256 string")
    hashed = hashed.select(F.struct("depth", "x", "y").alias("node"), "ends_sha256")
    return nodes.join(hashed, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
