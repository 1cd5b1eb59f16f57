"""Named jobs over the reading files (``sensor_files``) and the SQL table ``sensor``.

File lines lose one trailing carriage return and a leading byte-order mark;
timestamps are epoch seconds (``ts_ms`` is 1000 times that). A file loaded
twice stores its rows twice and they count once. Read order is
``(path, line_no, line)``; order-dependent jobs scan per sensor, and a sensor
with a large share of all lines is worked on file by file in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.render import double_text
from sensorflow.operators import routing, store
from sensorflow.operators.readings import READ_ORDER, feed_readings
from sensorflow.operators.scan import Scan, hot_key_buckets, ordered_scan
from sensorflow.plans import common, outputs
from sensorflow.session import new_work_dir


def _clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.file_lines(spark, tables_dir)


def file_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct file lines with path, line number, id, ts_ms and temperature."""
    return _clean_lines(spark, tables_dir).select("path", "line_no", "id", "ts_ms", "temperature")


def filter_id_prefix(spark: SparkSession, tables_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Valid file readings whose id starts with ``prefix`` (exact, case-sensitive)."""
    return routing.filter_id_prefix(file_readings_table(spark, tables_dir), prefix)


def running_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the coldest record so far of its sensor in read order; earliest wins ties."""
    lines = _clean_lines(spark, tables_dir)
    coldest = F.struct(F.col("temperature"), *[F.col(c) for c in READ_ORDER], F.col("timestamp"))
    scanned = ordered_scan(lines, ["id"], list(READ_ORDER), hot_key_buckets(lines, "id", F.col("path")),
                           [Scan("_min", "running_min", coldest)])
    return scanned.select("path", "line_no", "id", F.col("_min.timestamp").alias("min_timestamp"),
                          F.col("_min.temperature").alias("min_temperature"))


def running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the running reduce of its sensor: minimum so far and own timestamp + 1 after the first."""
    lines = _clean_lines(spark, tables_dir)
    scanned = ordered_scan(lines, ["id"], list(READ_ORDER), hot_key_buckets(lines, "id", F.col("path")), [
        Scan("_min_t", "running_min", F.col("temperature")), Scan("_n", "row_number")])
    ts = F.col("timestamp") + F.when(F.col("_n") > 1, F.lit(1)).otherwise(F.lit(0))
    return scanned.select("path", "line_no", "id", ts.cast("long").alias("timestamp"),
                          F.col("_min_t").alias("temperature"))


def reading_transform(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every valid distinct line tagged ``high`` above the threshold, else ``low``."""
    lines = _clean_lines(spark, tables_dir)
    return routing.tag_by_threshold(lines, threshold).select("path", "line_no", "id", "temperature", "tag")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One index document per ``(path, line_no)`` holding a valid line; greatest line text wins."""
    lines = _clean_lines(spark, tables_dir)
    pick = F.max_by(F.struct("id", "timestamp", "temperature"), F.col("line"))
    docs = lines.groupBy("path", "line_no").agg(pick.alias("_d"))
    return docs.select("path", "line_no", F.col("_d.id").alias("id"),
                       F.col("_d.timestamp").cast("string").alias("ts"),
                       double_text(F.col("_d.temperature")).alias("temp"))


def _last_file_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.last_values(_clean_lines(spark, tables_dir), READ_ORDER)


def sql_store_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL table ``sensor`` after upserting the files' last reading per id."""
    return store.upsert(common.store(spark, tables_dir), _last_file_values(spark, tables_dir))


def store_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id in the files: old and new temperature and the action the upsert would take."""
    return store.upsert_changes(common.store(spark, tables_dir), _last_file_values(spark, tables_dir))


def union_feed_and_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the topic and of the files in one schema, duplicates kept."""
    topic = feed_readings(common.feed(spark, tables_dir)).select(
        F.lit("feed").alias("source"), "id", "ts_ms", "temperature")
    lines = file_readings_table(spark, tables_dir).select(
        F.lit("file").alias("source"), "id", "ts_ms", "temperature")
    return routing.union_streams(topic, lines)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading file, how many lines were repeated, blank, valid or rejected; rejected ones are set aside."""
    return outputs.files_load_report(common.files(spark, tables_dir), new_work_dir(spark, "load-report"))
