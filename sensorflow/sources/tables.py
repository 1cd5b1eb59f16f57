"""Stored tables: one Parquet file or folder per table under a root folder.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the sensor project and the columns every job relies on.
SENSOR_FEED = "sensor_feed"          # kafka_partition, kafka_offset, arrival_ts, msg_key, value
SENSOR_FILES = "sensor_files"        # path, line_no, line
SENSOR_STORE = "sensor_store"        # id, temperature
SOCKET_LINES = "socket_lines"        # seq, feed, arrival_ts, line
TEXT_LINES = "text_lines"            # path, line_no, line
CONSUMER_OFFSETS = "consumer_offsets"  # group_id, kafka_partition, committed_offset, commit_ts


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
