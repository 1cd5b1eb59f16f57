"""Keyed upserts into a one-row-per-id table.

The change set is first reduced to one row per id (last arrival wins), then
applied with one set-based merge: ids present in the change set take its
value (update or insert) and every other stored row is kept as it is. The
merge is idempotent: applying the same change set twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.aggregates import latest_by
from sensorflow.operators.scan import Scan, hot_key_slices, ordered_scan


def last_values(readings: DataFrame, order, key: str = "id", value: str = "temperature") -> DataFrame:
    """One row per id with the value of its last row in ``order``."""
    return latest_by(readings, key, order, (value,))


def upsert(store: DataFrame, changes: DataFrame, key: str = "id", value: str | tuple = "temperature") -> DataFrame:
    """The table after merging ``changes`` (one row per key) into ``store``.

    ``value`` names the stored column, or a tuple of columns replaced together.
    """
    values = (value,) if isinstance(value, str) else tuple(value)
    incoming = changes.select(key, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_hit"))
    merged = store.join(incoming, key, "full")
    return merged.select(key, *[F.when(F.col("_hit"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v)
                                for v in values])


def upsert_changes(store: DataFrame, changes: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Per changed key: old and new value and ``insert``, ``update`` or ``unchanged``."""
    old = store.select(key, F.col(value).alias("old_temperature"), F.lit(True).alias("_stored"))
    joined = changes.select(key, F.col(value).alias("new_temperature")).join(old, key, "left")
    action = (F.when(F.col("_stored").isNull(), F.lit("insert"))
              .when(F.col("old_temperature") == F.col("new_temperature"), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return joined.select(key, "old_temperature", "new_temperature", action.alias("action"))


def value_history(store: DataFrame, readings: DataFrame) -> DataFrame:
    """Every state of a table that readings have updated one after another: ``id, temperature, valid_from, valid_to``.

    ``store`` is the table before them. A reading sets its id's temperature from its ``arrival_ts`` on; of several
    at one time only the last by partition and offset counts, and one that leaves the temperature as it is makes no
    new version. ``valid_from`` is null for the first contents and ``valid_to`` for the current ones.
    """
    last = readings.groupBy("id", "arrival_ts").agg(F.max_by("temperature", F.struct("kafka_partition", "kafka_offset")).alias("temperature"))
    rows = store.select("id", F.lit(None).cast("timestamp").alias("arrival_ts"), "temperature").unionByName(last)
    slices = hot_key_slices(rows, "id", F.greatest(F.unix_micros("arrival_ts"), F.lit(0)))
    order = ["arrival_ts"]  # null, the first contents, comes first
    seen = ordered_scan(rows.withColumn("slice", slices), ["id"], order, "slice", [Scan("before", "lag", F.col("temperature"))])
    changed = F.col("arrival_ts").isNull() | F.col("before").isNull() | (F.col("before") != F.col("temperature"))
    versions = ordered_scan(seen.where(changed), ["id"], order, "slice", [Scan("valid_to", "lead", F.col("arrival_ts"))])
    return versions.select("id", "temperature", F.col("arrival_ts").alias("valid_from"), "valid_to")
