"""Allow and block URLs by listed sites and folders, with a blocked Bloom filter before an exact join.

A URL can fit a few listed keys only: its host and the domains above it, each with the folders of
its path. A small bit table tells for nearly all keys that are not listed that they are not; the
others are looked up in the list by a join, so a wrong guess of the table changes nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.batches import rows_of, stored

BITS_PER_KEY = 16

#: The filter never grows beyond this; a longer list then passes more keys on to the join.
MAX_FILTER_BYTES = 16 << 20
_BLOCK_BYTES = 64

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host: after the first :// up to a slash, ? or #, A-Z lower-cased. Path: from there up to ? or #. Else both empty."""
    part = lambda n: F.coalesce(F.regexp_extract(url, _PARTS, n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _bits(key: F.Column) -> list[F.Column]:
    """For each of a block's eight 64-bit words, the word with the key's bit."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(8)]


def build_filter(keys: DataFrame, count: int) -> np.ndarray:
    """The filter of one column of 64-bit hashes: blocks of eight words, a power of two of them."""
    wanted = min(max(count, 1) * BITS_PER_KEY // 8, MAX_FILTER_BYTES) // _BLOCK_BYTES
    blocks = 1 << max(0, wanted - 1).bit_length()
    key = F.col(keys.columns[0])
    block = F.shiftrightunsigned(key, 46).bitwiseAND(F.lit(blocks - 1)).alias("block")
    rows = keys.groupBy(block).agg(*[F.bit_or(b).alias(f"w{i}") for i, b in enumerate(_bits(key))]).toPandas()
    table = np.zeros((blocks, 8), np.int64)
    table[rows["block"].to_numpy(np.int64)] = rows[[f"w{i}" for i in range(8)]].to_numpy(np.int64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter."""
    keys = keys.view(np.uint64)
    words = table.view(np.uint64)[(keys >> np.uint64(46)) & np.uint64(len(table) - 1)]
    places = (keys[:, None] >> np.arange(0, 48, 6, dtype=np.uint64)) & np.uint64(63)
    return ((words >> places) & np.uint64(1)).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", columns: list[str] | None = None) -> DataFrame:
    """Returns `row` (a struct of the named columns, default all), host, path, rule and verdict.

    rules: action (allow or block), host and path. A rule fits its host and all subdomains if the
    URL's path starts with its path. The longest fitting rule wins, of equally long ones that with the
    longer host, then block. rule is its host and path, null if none fits; such URLs are allowed.
    Rules with a null or an empty host fit nothing.
    """
    folder = F.regexp_extract("path", "(?s)^(.*/)?", 0)
    rules = stored(rules.where("action is not null and host <> '' and path is not null")
                   .select("action", F.lower("host").alias("host"), "path")
                   .select(F.concat("host", folder).alias("key"), F.struct(
                       F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), "action", "path",
                       F.concat("host", "path").alias("rule")).alias("found"),
                       F.size(F.split("host", "\\.")).alias("labels"), F.size(F.split("path", "/")).alias("folders")), "url-rules")
    count, labels, folders = rules.agg(F.count("*"), F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("folders"), F.lit(1))).first()
    table = pages.sparkSession.sparkContext.broadcast(build_filter(rules.select(F.xxhash64("key")), count))

    host, path = host_and_path(pages[f"`{url}`"])
    # Only as many domains and folders as the listed keys have at most are worth a look.
    domains = F.filter(F.transform(F.sequence(F.lit(1), F.lit(max(labels, 1))), 
                                   lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), F.negative(n))), lambda d: d != "")
    parts = F.split("path", "/", folders + 1)
    above = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(folders)) - 1),
                        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(F.array_distinct(domains), lambda d: F.transform(above, lambda f: F.concat(d, f))))
    frame = (pages.select(rows_of(pages, columns), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("number"))
             .withColumn("keys", keys).withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k))))

    def probe(batches):
        for batch in batches:
            hashes = batch.column("hashes")
            found = may_contain(table.value, hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            offsets = np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(found))], names)

    schema = T.StructType([*frame.schema.fields[:-1], T.StructField("possible", T.ArrayType(T.BooleanType()))])
    names = schema.names
    probed = frame.mapInArrow(probe, schema).withColumn("key", F.explode_outer(F.filter("keys", lambda k, i: F.get("possible", i))))
    fitting = F.when(F.startswith("path", "found.path"), F.col("found"))
    best = F.max(F.struct(fitting["length"], fitting["host_length"], fitting["action"], fitting["rule"].alias("rule"))).alias("best")
    joined = probed.select("number", "row", "host", "path", "key").join(rules.select("key", "found"), "key", "left")
    return (joined.groupBy("number").agg(*[F.first(c).alias(c) for c in ("row", "host", "path")], best)
            .select("row", "host", "path", "best.rule", F.coalesce("best.action", F.lit("allow")).alias("verdict")))
