"""Session helpers: a tuned session builder and shared work folders.

Jobs that cut lineage or keep stream state write under the folder the
cluster names in ``spark.checkpoint.dir``. A session that has none set (a
unit test, a laptop run) gets one under the system temporary folder, set
once by :func:`ensure_checkpoint_dir`; on a cluster the setting must point at
shared storage and is never overridden here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "sensorflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    UTC session time, adaptive execution with skew handling and partition
    coalescing, Arrow transfer for pandas functions, RocksDB state for
    stateful streams. The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint root, setting a local one only if unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = tempfile.mkdtemp(prefix="sensorflow-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root.

    Used for stream checkpoints, sink tables and staged inputs of one run.
    """
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
