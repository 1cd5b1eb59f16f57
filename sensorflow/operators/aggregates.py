"""Keyed aggregates: sums, latest values, summaries, sketches, data quality.

All of them are ``groupBy`` aggregations whose functions Spark splits into a
partial (map-side) and a final step, so a hot key is combined inside each
task before the shuffle and costs one row per task, not one per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import MAX_TIMESTAMP_MS
from sensorflow.operators.readings import ARRIVAL_ORDER

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
HOUR_US = 3_600_000_000


def utc_day(ts_ms: str = "ts_ms"):
    """UTC calendar date of an epoch-millisecond column, independent of the session zone; null if no date can hold it."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms) / F.lit(DAY_MS)).try_cast("int"))


def utc_hour_of_ms(ts_ms: str = "ts_ms"):
    """Epoch milliseconds truncated to the UTC hour, as a TIMESTAMP; null if no timestamp can hold it."""
    c = F.col(ts_ms)
    return F.when(c.between(HOUR_MS - MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(c - F.pmod(c, F.lit(HOUR_MS))))


def utc_hour_of_ts(ts: str = "arrival_ts"):
    """A TIMESTAMP truncated to the UTC hour."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))


def keyed_sum(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Per key: ``temperature_sum`` of the value and the number of ``readings``."""
    return readings.groupBy(key).agg(F.sum(value).alias("temperature_sum"),
                                     F.count(F.lit(1)).alias("readings"))


def latest_by(readings: DataFrame, key: str, order=ARRIVAL_ORDER, fields=("ts_ms", "temperature")) -> DataFrame:
    """Per key, the fields of its last row in ``order`` (not the highest timestamp)."""
    last = F.max_by(F.struct(*fields), F.struct(*order))
    return readings.groupBy(key).agg(last.alias("_last")).select(key, *[F.col(f"_last.{f}").alias(f) for f in fields])


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct ``(id, ts_ms, temperature)`` at its first arrival, with ``copies``.

    Temperatures compare numerically; raw spacing and trailing fields of the
    messages do not matter because they were parsed away.
    """
    first = F.min_by(F.struct("kafka_partition", "kafka_offset", "arrival_ts"), F.struct(*ARRIVAL_ORDER))
    return (readings.groupBy("id", "ts_ms", "temperature")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("id", "ts_ms", "temperature", "_first.kafka_partition", "_first.kafka_offset",
                    "_first.arrival_ts", "copies"))


def producer_quality(parsed_feed: DataFrame) -> DataFrame:
    """Per producer key: messages, valid and invalid ones, repeated payloads, first and last arrival.

    ``repeated_messages`` is messages minus distinct value texts. Counting
    per ``(msg_key, value)`` first and then per key keeps both steps as
    partial aggregations; null keys form one group.
    """
    per_value = parsed_feed.groupBy("msg_key", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("valid").cast("long")).alias("n_valid"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    return per_value.groupBy("msg_key").agg(
        F.sum("n").alias("messages"),
        F.sum("n_valid").alias("valid_messages"),
        (F.sum("n") - F.sum("n_valid")).alias("invalid_messages"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_messages"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per id and UTC day: count, min, max and mean temperature, first and last ts_ms."""
    return readings.groupBy("id", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"))


def temperature_quantiles_daily(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per id and UTC day: exact count, approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable summary per group with rank
    error about ``1 / accuracy`` and returns values of the group.
    """
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (readings.groupBy("id", utc_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("id", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def distinct_sensors_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of event time, a HyperLogLog++ estimate of distinct ids."""
    return (readings.groupBy(utc_hour_of_ms().alias("hour"))
            .agg(F.approx_count_distinct("id", rsd).alias("sensors_estimate")))


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of arrival: message count and approximate median and 99th percentile of lag.

    Lag is arrival time in whole milliseconds minus event time; it can be
    negative when a device clock runs ahead. One beyond 64 bits counts as the
    largest 64-bit number, which keeps its rank.
    """
    lag = F.floor(F.unix_micros("arrival_ts") / F.lit(1000)).cast("long")
    lag = F.coalesce(F.try_subtract(lag, F.col("ts_ms")), F.lit((1 << 63) - 1))
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (readings.groupBy(utc_hour_of_ts().alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("hour", "messages", F.col("_q")[0].cast("long").alias("p50_lag_ms"),
                    F.col("_q")[1].cast("long").alias("p99_lag_ms")))


def anomaly_baseline(readings: DataFrame, training_day: str, threshold: float = 4.0,
                     min_training: int = 30) -> DataFrame:
    """Readings far from their sensor's normal temperature.

    The normal is the mean and population standard deviation of the id's
    readings on ``training_day`` (UTC). Ids with fewer than ``min_training``
    training readings or no spread are not scored. Every later reading of a
    scored id gets ``z``; rows with ``|z| > threshold`` are returned. The
    per-id table holds one row per sensor; adaptive execution broadcasts it
    when its measured size allows.
    """
    day = F.to_date(F.lit(training_day))
    start_ms = F.unix_date(day).cast("long") * F.lit(DAY_MS)
    end_ms = start_ms + F.lit(DAY_MS)
    training = readings.where((F.col("ts_ms") >= start_ms) & (F.col("ts_ms") < end_ms))
    normal = (training.groupBy("id")
              .agg(F.count(F.lit(1)).alias("_n"), F.avg("temperature").alias("_mean"),
                   F.stddev_pop("temperature").alias("_sd"))
              .where((F.col("_n") >= min_training) & (F.col("_sd") > 0)))
    later = readings.where(F.col("ts_ms") >= end_ms)
    scored = later.join(normal, "id").withColumn("z", (F.col("temperature") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > threshold).select(
        "kafka_partition", "kafka_offset", "id", "ts_ms", "temperature", "z")
