"""Topic offsets: stored ranges, consumer commits, lag and resume positions.

Per-partition tables have one row per topic partition and per-group tables
one row per (group, partition); both are bounded by the topic's partition
count, not by the data, which is what makes broadcasting them safe.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_ranges(feed: DataFrame) -> DataFrame:
    """Per partition: lowest stored offset and highest + 1."""
    return feed.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("earliest_offset"),
        (F.max("kafka_offset") + 1).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group and partition, the commit with the latest time (ties: larger offset)."""
    pick = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
    return commits.groupBy("group_id", "kafka_partition").agg(pick.alias("committed_offset"))


def _usable(committed, earliest, end):
    return committed.isNotNull() & (committed >= earliest) & (committed <= end)


def consumer_lag(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and partition: stored range, current commit and lag.

    Every group appearing in the commit log is paired with every partition
    of the topic: both sides are small dimension tables (groups and topic
    partitions) and the result has exactly their product of rows.
    ``lag`` is null when the commit is missing or outside the stored range.
    """
    ranges = partition_ranges(feed)
    groups = commits.select("group_id").distinct()
    pairs = F.broadcast(groups).crossJoin(ranges)
    joined = pairs.join(latest_commits(commits), ["group_id", "kafka_partition"], "left")
    ok = _usable(F.col("committed_offset"), F.col("earliest_offset"), F.col("end_offset"))
    return joined.select("group_id", "kafka_partition", "earliest_offset", "end_offset", "committed_offset",
                         F.when(ok, F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def restart_losses(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Each consumer group and partition where a restart would skip every stored message, and why.

    A group whose latest commit is missing or outside the stored range restarts at the partition's end.
    ``removed_offsets`` counts the offsets after its commit that are no longer stored.
    """
    stored = feed.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("skipped_messages"))
    lag = consumer_lag(feed, commits).where(F.col("lag").isNull())
    commit, earliest = F.col("committed_offset"), F.col("earliest_offset")
    reason = F.when(commit.isNull(), "never committed").when(commit < earliest, "removed").otherwise("beyond end")
    removed = F.when(commit < earliest, earliest - commit).otherwise(F.lit(0)).cast("long")
    return lag.join(stored, "kafka_partition").select(
        "group_id", "kafka_partition", reason.alias("reason"), "committed_offset", removed.alias("removed_offsets"),
        "skipped_messages")


def resume_positions(feed: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Per partition, the offset a restarted consumer ``group`` starts from.

    The group's latest commit when it lies in the stored range, otherwise
    the end of the partition (read only new messages).
    """
    ranges = partition_ranges(feed)
    mine = latest_commits(commits.where(F.col("group_id") == group)).drop("group_id")
    joined = ranges.join(mine, "kafka_partition", "left")
    ok = _usable(F.col("committed_offset"), F.col("earliest_offset"), F.col("end_offset"))
    return joined.select("kafka_partition", F.when(ok, F.col("committed_offset"))
                         .otherwise(F.col("end_offset")).alias("start_offset"))


def messages_from(feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Stored messages at or after each partition's start offset."""
    joined = feed.join(F.broadcast(positions), "kafka_partition")
    return joined.where(F.col("kafka_offset") >= F.col("start_offset")).drop("start_offset")


def starting_offsets_json(positions: DataFrame, topic: str) -> str:
    """The ``startingOffsets`` option of Spark's Kafka source for these positions.

    Collects one row per topic partition.
    """
    rows = positions.collect()
    return json.dumps({topic: {str(r["kafka_partition"]): int(r["start_offset"]) for r in rows}})
