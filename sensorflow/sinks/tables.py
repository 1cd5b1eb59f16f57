"""File-backed sinks with exactly-once semantics under micro-batch replays.

``foreachBatch`` may run a batch again after a failure, with the same batch
id. Both sinks here run such a batch in full, as stateful steps must, and
replace what its first attempt wrote:

* :class:`AppendTable` writes each batch into its own folder;
* :class:`SnapshotTable` keeps one row per key. Each writing query adds its
  changes in its own folder, so several queries can update one table, and a
  reader takes the latest change of each key.

A writer is a streaming query's id, which lives in its checkpoint: a query
that starts over with an empty checkpoint is a new writer. Folders are
listed through Hadoop's file systems, so tables may lie in any store.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DONE = "_SUCCESS"


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []


def _newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version."""
    numbers = sorted((int(n[len("version="):]) for n in _names(spark, path) if n.startswith("version=")), reverse=True)
    return next((f for n in numbers if _DONE in _names(spark, f := f"{path}/version={n}")), None)


def _writer(df: DataFrame, otherwise: str) -> str:
    """The id of the streaming query whose batch this is, or the given name outside of one."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or otherwise


class AppendTable:
    """An append-only table written batch by batch.

    Rows of batch ``N`` of one query go to ``writer=<w>/batch_id=N``: a
    replay of the batch overwrites its own folder, and queries with
    different checkpoints (``writer`` tags) never overwrite each other.
    """

    def __init__(self, path: str, writer: str = "default"):
        self.path = path
        self.writer = writer

    def bound(self, checkpoint: str) -> "AppendTable":
        """The same table, written by the query whose checkpoint is ``checkpoint``."""
        return AppendTable(self.path, hashlib.sha1(checkpoint.encode()).hexdigest()[:12])

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, in place of an earlier attempt of this very batch."""
        df.write.mode("overwrite").parquet(f"{self.path}/writer={_writer(df, self.writer)}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not any(n.startswith("writer=") for n in _names(spark, self.path)):
            raise FileNotFoundError(self.path)
        return spark.read.parquet(self.path).drop("writer", "batch_id")


class VersionedTable:
    """A table replaced as a whole by each run, without deleting earlier runs.

    Run ``N`` writes ``version=N``; readers take the newest complete version,
    so a rerun replaces the previous result and a failed run leaves the last
    good one readable.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame) -> str:
        taken = [int(n[len("version="):]) for n in _names(df.sparkSession, self.path) if n.startswith("version=")]
        target = f"{self.path}/version={max(taken, default=-1) + 1}"
        df.write.parquet(target)
        return target

    def read(self, spark: SparkSession) -> DataFrame:
        newest = _newest_version(spark, self.path)
        if newest is None:
            raise FileNotFoundError(self.path)
        return spark.read.parquet(newest)


class SnapshotTable:
    """A one-row-per-key table updated by set-based upserts of one or more queries.

    ``writer=<w>/version=N`` holds the changes of the writer's batch ``N``; now
    and then ``merged=N`` holds all its changes up to there instead. Each
    change carries the time at which its batch was begun first. The table is
    the latest change of each key over all writers, and its first contents
    otherwise. A repeated batch keeps its first time, so it can't override
    what others have changed since.
    """

    #: Batches after which a writer's changes are merged, so that readers find few folders.
    merge_every = 20

    def __init__(self, path: str, key: str = "id", values: tuple = ("temperature",), writer: str = "default"):
        self.path = path
        self.key = key
        self.values = tuple(values)
        self.writer = writer

    def initialize(self, base: DataFrame) -> None:
        """Write ``base`` as the first contents unless the table has some already."""
        first = f"{self.path}/writer=first"
        if not self._folders(base.sparkSession, first):
            rows = base.select(self.key, *self.values, F.lit(0).cast("long").alias("changed_at"))
            rows.write.mode("overwrite").parquet(f"{first}/version=0")

    def _folders(self, spark: SparkSession, own: str, below: int | None = None) -> list[str]:
        """Complete folders that hold all changes of one writer (before a batch): the newest merged one and those after it."""
        found = []
        for name in _names(spark, own):
            kind, _, number = name.partition("=")
            if kind in ("version", "merged") and (below is None or int(number) < below):
                found.append((int(number), kind == "version", f"{own}/{name}"))
        folders = []
        for _, plain, folder in sorted(found, reverse=True):
            if _DONE in _names(spark, folder):
                folders.append(folder)
                if not plain:
                    break
        return folders

    def _latest(self, changes: DataFrame, order: tuple = ("changed_at",)) -> DataFrame:
        """The last change of each key."""
        return changes.groupBy(self.key).agg(F.max_by(F.struct(*self.values, "changed_at"), F.struct(*order)).alias("row")).select(self.key, "row.*")

    def read(self, spark: SparkSession) -> DataFrame:
        changes = [spark.read.parquet(*folders).withColumn("by", F.lit(name)) for name in sorted(_names(spark, self.path))
                   if name.startswith("writer=") and (folders := self._folders(spark, f"{self.path}/{name}"))]
        if not changes:
            raise FileNotFoundError(self.path)
        return self._latest(reduce(DataFrame.unionByName, changes), ("changed_at", "by")).select(self.key, *self.values)

    def _begun(self, spark: SparkSession, own: str, batch_id: int) -> int:
        """When the batch was begun first, in microseconds. A file's name keeps it from before the first row is written."""
        times = sorted(tuple(map(int, n.split("-")[1:])) for n in _names(spark, own) if n.startswith("_begun-"))
        first = next((at for batch, at in times if batch == batch_id), None)
        if first is None:
            first = max([time.time_ns() // 1000, *[at + 1 for _, at in times]])
            mark = spark._jvm.org.apache.hadoop.fs.Path(f"{own}/_begun-{batch_id}-{first}")
            mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
        return first

    def upsert_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Write ``changes`` (one row per key) as the writer's batch; a repeat replaces them and changes nothing else."""
        spark = changes.sparkSession
        own = f"{self.path}/writer={_writer(changes, self.writer)}"
        changes = changes.select(self.key, *self.values, F.lit(self._begun(spark, own, batch_id)).cast("long").alias("changed_at"))
        before = self._folders(spark, own, below=batch_id) if batch_id % self.merge_every == self.merge_every - 1 else []
        if before:
            changes = self._latest(spark.read.parquet(*before).unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{own}/{'merged' if before else 'version'}={batch_id}")
