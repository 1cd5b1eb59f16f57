"""Stateless routing: tags, tag selection, prefix filters, unions, co-maps.

All are projections and filters, valid on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
DEFAULT_THRESHOLD = 30.0


def threshold_tag(value: str | Column = "temperature", threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``high`` strictly above the threshold, else ``low`` (exactly the threshold is low)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def tag_by_threshold(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     value: str = "temperature", out: str = "tag") -> DataFrame:
    """Add a single ``tag`` column, ``high`` or ``low``."""
    return df.withColumn(out, threshold_tag(value, threshold))


def split_by_threshold(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                       value: str = "temperature", out: str = "tags") -> DataFrame:
    """Tag each row with an array of output names; one stream, several views."""
    return df.withColumn(out, F.array(threshold_tag(value, threshold)))


def select_by_tags(df: DataFrame, *wanted: str, tags: str = "tags") -> DataFrame:
    """Rows carrying any of the ``wanted`` tags."""
    return df.where(F.arrays_overlap(F.col(tags), F.array(*[F.lit(w) for w in wanted])))


def filter_id_prefix(df: DataFrame, prefix: str = "sensor_1", id_col: str = "id") -> DataFrame:
    """Rows whose id starts with ``prefix``, compared exactly (case-sensitive)."""
    return df.where(F.col(id_col).startswith(prefix))


def pair_with_one(df: DataFrame, value: str = "word", weight: str = "one") -> DataFrame:
    """Pair each value with the weight 1, the input of a keyed sum."""
    return df.select(value, F.lit(1).cast("long").alias(weight))


def union_streams(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge DataFrames of one schema; duplicates kept, no order implied."""
    out = first
    for o in others:
        out = out.unionByName(o)
    return out


def connect_co_map(high: DataFrame, low: DataFrame, id_col: str = "id",
                   value: str = "temperature") -> DataFrame:
    """Map two differently shaped inputs to ``(id, temperature, tag)`` and merge them.

    Nothing is matched across the inputs; this is a union of projections.
    """
    return (high.select(id_col, value, F.lit(HIGH).alias("tag"))
            .unionByName(low.select(id_col, value, F.lit(LOW).alias("tag"))))


def partition_parity(df: DataFrame, n_col: str, shard: Column | None = None) -> DataFrame:
    """Emit ``(worker_index, n)`` only where ``n % 2`` equals the worker's index.

    ``shard`` defaults to the index of the partition handling the row. The
    remainder is Spark's ``%``, so negative odd numbers give -1 and never
    match.
    """
    idx = shard if shard is not None else F.spark_partition_id()
    staged = df.select(idx.cast("int").alias("worker_index"), F.col(n_col).alias("n"))
    return staged.where((F.col("n") % 2) == F.col("worker_index"))
