"""Shared inputs of the named jobs: stored tables, parsed readings, scan buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.readings import feed_readings, file_readings
from sensorflow.operators.scan import hot_key_slices, slice_width, slices
from sensorflow.sources import tables

def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SENSOR_FEED)


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SENSOR_FILES)


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SENSOR_STORE)


def socket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SOCKET_LINES)


def text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TEXT_LINES)


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.CONSUMER_OFFSETS)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic readings, redelivered copies kept."""
    return feed_readings(feed(spark, tables_dir))


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct reading-file lines."""
    return file_readings(files(spark, tables_dir))


def arrival_slices(raw_feed: DataFrame) -> Column:
    """Bucket for a scan of the whole feed in arrival order: equal slices of arrival time."""
    arrival = F.unix_micros(F.col("arrival_ts"))
    return slices(arrival, slice_width(raw_feed, arrival))


def arrival_bucket(readings: DataFrame) -> Column:
    """Bucket for a scan per sensor in arrival order: slices of arrival time for hot sensors."""
    return hot_key_slices(readings, "id", F.unix_micros(F.col("arrival_ts")))


def event_bucket(readings: DataFrame) -> Column:
    """Bucket for a scan per sensor in event-time order: slices of ``ts_ms`` for hot sensors."""
    return hot_key_slices(readings, "id", F.col("ts_ms"))
