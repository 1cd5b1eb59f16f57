"""Named jobs over the readings topic (``sensor_feed``).

Each function takes ``(spark, tables_dir)`` and returns the job's result as
a DataFrame over the whole stored topic. Valid readings follow one rule
everywhere: comma fields trimmed of ASCII white space, at least three, a
non-empty id, a signed 64-bit integer timestamp in epoch milliseconds and a
finite decimal temperature; extra fields are ignored. Redelivered copies
count as messages unless a job says otherwise. Arrival order is
``(arrival_ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.parsing import (
    classify_field, comma_fields, to_finite_double, to_long, trim_ascii, with_key_number_columns,
)
from sensorflow.functions.render import double_text, reading_text
from sensorflow.operators import aggregates, alerts, backfill, devices, offsets, routing, store, watermarks, windows
from sensorflow.operators.readings import ARRIVAL_ORDER, feed_readings, invalid_feed_messages, parse_feed, parse_file_lines
from sensorflow.operators.scan import hot_key_slices, keyed_row_number
from sensorflow.plans import common

INTERVAL_MS = 120_000
DEFAULT_GROUP = "alert-svc"


def keyed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of temperatures per sensor over all valid readings."""
    return aggregates.keyed_sum(common.readings(spark, tables_dir))


def latest_reading_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, its last arrived valid reading (not the one with the highest time)."""
    return aggregates.latest_by(common.readings(spark, tables_dir), "id", ARRIVAL_ORDER,
                                ("ts_ms", "temperature", "arrival_ts"))


def parse_readings(spark: SparkSession, tables_dir: str, on_error: str = "flag") -> DataFrame:
    """Every message with ``valid`` and its typed fields.

    ``on_error="fail"`` stops the job at the first invalid message instead.
    """
    parsed = parse_feed(common.feed(spark, tables_dir))
    if on_error == "fail":
        msg = F.concat(F.lit("invalid reading at partition "), F.col("kafka_partition").cast("string"),
                       F.lit(" offset "), F.col("kafka_offset").cast("string"))
        parsed = parsed.where(F.when(~F.col("valid"), F.raise_error(msg)).isNull())
    elif on_error != "flag":
        raise ValueError("on_error must be 'flag' or 'fail'")
    return parsed.select("kafka_partition", "kafka_offset", "valid", "id", "ts_ms", "temperature")


def parse_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two comma fields of each message as a key and a finite number."""
    parsed = with_key_number_columns(common.feed(spark, tables_dir), "value").where("valid")
    return parsed.select("kafka_partition", "kafka_offset", F.coalesce("key", F.lit("")).alias("key"),
                         F.coalesce("number", F.lit(0.0)).alias("number"))


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that is not a valid reading, with all columns as stored."""
    return invalid_feed_messages(common.feed(spark, tables_dir)).select(
        "kafka_partition", "kafka_offset", "arrival_ts", "msg_key", "value")


def source_mixed_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty comma field of every message as an integer, a double or a string."""
    fields = common.feed(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", F.posexplode(comma_fields("value")).alias("_p", "_raw"))
    trimmed = fields.select("kafka_partition", "kafka_offset", (F.col("_p") + 1).cast("int").alias("pos"),
                            trim_ascii("_raw").alias("_f")).where(F.length("_f") > 0)
    kind = classify_field("_f")
    return trimmed.select(
        "kafka_partition", "kafka_offset", "pos", kind.alias("kind"),
        F.when(kind == "integer", to_long("_f")).alias("long_value"),
        F.when(kind == "double", to_finite_double("_f")).alias("double_value"),
        F.when(kind == "string", F.col("_f")).alias("string_value"))


def dedup_redelivered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct reading at its first arrival, with the number of copies."""
    return aggregates.dedup_readings(common.readings(spark, tables_dir))


def producer_quality_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer key: messages, valid, invalid, repeated payloads, first and last arrival."""
    return aggregates.producer_quality(parse_feed(common.feed(spark, tables_dir)))


def sensor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: count, min, max, mean temperature, first and last time."""
    return aggregates.daily_summary(common.readings(spark, tables_dir))


def approx_temperature_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: count and approximate median and 95th percentile."""
    return aggregates.temperature_quantiles_daily(common.readings(spark, tables_dir))


def approx_distinct_sensors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of event time: estimated number of distinct sensors."""
    return aggregates.distinct_sensors_hourly(common.readings(spark, tables_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of arrival: message count and approximate median and p99 delivery lag."""
    return aggregates.arrival_lag_quantiles(common.readings(spark, tables_dir))


def reading_anomaly_baseline(spark: SparkSession, tables_dir: str, training_day: str = "2026-03-02",
                             threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` deviations from their sensor's training-day normal."""
    return aggregates.anomaly_baseline(common.readings(spark, tables_dir), training_day, threshold)


def route_by_threshold(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every valid reading tagged ``high`` above the threshold, else ``low``."""
    tagged = routing.tag_by_threshold(common.readings(spark, tables_dir), threshold)
    return tagged.select("kafka_partition", "kafka_offset", "id", "ts_ms", "temperature", "tag")


def reformat_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading rendered as ``SensorReading(id,timestamp,temperature)``."""
    r = common.readings(spark, tables_dir)
    return r.select("kafka_partition", "kafka_offset",
                    reading_text(F.col("id"), F.col("ts_ms"), F.col("temperature")).alias("payload"))


def hash_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final contents of the ``sensor_temperature`` hash: id to last arrived temperature."""
    last = store.last_values(common.readings(spark, tables_dir), ARRIVAL_ORDER)
    return last.select(F.col("id").alias("field"), double_text("temperature").alias("value"))


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings with their topic coordinates, as the ingest job appends them."""
    r = common.readings(spark, tables_dir)
    return r.select("kafka_partition", "kafka_offset", "arrival_ts", "id", "ts_ms", "event_time", "temperature")


def window_sliding_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, minimum temperature in 5 s processing-time windows every 3 s."""
    return windows.sliding_min(common.readings(spark, tables_dir), "5 seconds", "3 seconds")


def processing_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 5 s processing-time window: minimum and the last arrival's timestamp."""
    return windows.processing_time_min(common.readings(spark, tables_dir), "5 seconds")


def _numbered_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = common.readings(spark, tables_dir)
    return keyed_row_number(readings, ["id"], list(ARRIVAL_ORDER), common.arrival_bucket(readings))


def count_window_tumbling_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, minimum of each complete group of 5 readings in arrival order."""
    return windows.count_window_min(_numbered_by_arrival(spark, tables_dir), 5)


def count_window_sliding_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, at every 2nd reading in arrival order, the sum of the last 10 or fewer."""
    return windows.count_window_sliding_sum(_numbered_by_arrival(spark, tables_dir), 10, 2)


def feed_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, event-time sessions split by silences longer than ``gap_ms``."""
    readings = common.readings(spark, tables_dir)
    out = windows.sessions(readings, gap_ms, common.event_bucket(readings),
                           [F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
                            F.max("temperature").alias("max_temperature")],
                           tiebreak=ARRIVAL_ORDER)
    return out.select("id", "session_start", "session_end", "readings", "min_temperature", "max_temperature")


def feed_sliding_hourly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, 1 h event-time windows every 15 min: count and mean temperature."""
    return windows.sliding_avg(common.readings(spark, tables_dir), "1 hour", "15 minutes")


def hourly_averages_published(spark: SparkSession, tables_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Per sensor and hour, the mean temperature as published soon after the hour and as corrected later."""
    return windows.hourly_as_published(common.readings(spark, tables_dir), delay_ms)


def _with_prior_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = common.feed(spark, tables_dir)
    return watermarks.with_prior_max(feed_readings(raw), list(ARRIVAL_ORDER), common.arrival_slices(raw),
                                     {"prior_max": F.col("ts_ms")})


def feed_minute_stats(spark: SparkSession, tables_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Per sensor 1-minute statistics of the readings a bounded watermark would keep.

    Replays the stream as if each message were its own micro-batch: a
    reading is dropped when the watermark on its arrival (highest earlier
    time of any sensor minus ``delay_ms``) has reached its window's end.
    """
    scanned = _with_prior_max(spark, tables_dir)
    wm = F.try_subtract("prior_max", F.lit(delay_ms))
    kept = scanned.where(~watermarks.late(watermarks.last_ms(F.col("ts_ms"), 60_000), wm))
    return windows.minute_stats(kept, "1 minute")


def late_data_cost_by_delay(spark: SparkSession, tables_dir: str,
                            delays_ms=(1000, 60_000, 3_600_000)) -> DataFrame:
    """Per watermark delay: readings, late readings and readings dropped from 1-minute windows."""
    return watermarks.late_cost_by_delay(_with_prior_max(spark, tables_dir), delays_ms, 60_000)


def late_readings_by_sensor(spark: SparkSession, tables_dir: str,
                            delays_ms=(1000, 60_000, 3_600_000)) -> DataFrame:
    """Per sensor and watermark delay: readings, late readings and readings a 1-minute window drops.

    The watermark on arrival is the highest time of all earlier arrivals
    minus the delay, as for the whole feed; the breakdown shows which
    devices (slow uplinks, skewed clocks, buffered outages) cause the loss.
    """
    return watermarks.late_cost_by_delay(_with_prior_max(spark, tables_dir), delays_ms, 60_000, keys=("id",))


def rising_alert_job(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, an alert ``interval_ms`` after a rise unless it falls by then."""
    readings = common.readings(spark, tables_dir)
    return alerts.rising_alerts(readings, common.event_bucket(readings), interval_ms)


def alert_rising_timers(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """The rising-temperature timer program as written (see :func:`alerts.rising_timer_alerts`)."""
    readings = common.readings(spark, tables_dir)
    return alerts.rising_timer_alerts(readings, interval_ms, bucket=common.event_bucket(readings))


def silence_alert_job(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, alerts every ``interval_ms`` of event-time silence, with the last reading."""
    readings = common.readings(spark, tables_dir)
    return alerts.silence_alerts(readings, common.event_bucket(readings), interval_ms)


def silence_alert_once(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, one alert per silence longer than ``interval_ms``."""
    readings = common.readings(spark, tables_dir)
    return alerts.silence_alerts(readings, common.event_bucket(readings), interval_ms, repeat=False)


def sensor_silence_gaps(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, every gap between consecutive distinct times longer than ``interval_ms``."""
    readings = common.readings(spark, tables_dir)
    return alerts.silence_gaps(readings, common.event_bucket(readings), interval_ms)


def rising_episodes(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, every stretch of at least ``interval_ms`` in which the temperature rose and never fell."""
    readings = common.readings(spark, tables_dir)
    return alerts.rising_episodes(readings, common.event_bucket(readings), interval_ms)


def delivery_outages(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor, pauses in arrivals and the readings taken during them that came later.

    A pause with late readings was an outage of delivery; one without was a silent sensor.
    """
    by_time = lambda frame, time: hot_key_slices(frame, "id", time)
    return alerts.delivery_gaps(common.readings(spark, tables_dir), by_time, interval_ms)


def restart_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions where a restarted consumer group would silently skip all stored messages, and why."""
    return offsets.restart_losses(common.feed(spark, tables_dir), common.commits(spark, tables_dir))


def alert_counts_daily(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per sensor and UTC day of the alert: rising and silence alert counts.

    Both alert kinds come from one pass of neighbour scans over the readings.
    """
    r = common.readings(spark, tables_dir)
    horizon = alerts.highest_time(r)
    near = alerts.with_neighbours(r, common.event_bucket(r))
    rising = alerts.rising_from(near, horizon, interval_ms).select(
        "id", "alert_ms", F.lit(1).alias("_r"), F.lit(0).alias("_s"))
    silent = alerts.silence_from(near, horizon, interval_ms).select(
        "id", "alert_ms", F.lit(0).alias("_r"), F.lit(1).alias("_s"))
    both = rising.unionByName(silent)
    return (both.groupBy("id", aggregates.utc_day("alert_ms").alias("day"))
            .agg(F.sum("_r").cast("long").alias("rising_alerts"), F.sum("_s").cast("long").alias("silence_alerts")))


def flat_map_partition_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(worker_index, n)`` for message offsets whose parity equals the handling partition's index."""
    return routing.partition_parity(common.feed(spark, tables_dir), "kafka_offset")


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: stored range, current commit and lag."""
    return offsets.consumer_lag(common.feed(spark, tables_dir), common.commits(spark, tables_dir))


def kafka_source_resume(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Messages a restarted consumer ``group`` reads: from its usable commit, else nothing stored."""
    f = common.feed(spark, tables_dir)
    positions = offsets.resume_positions(f, common.commits(spark, tables_dir), group)
    return offsets.messages_from(f, positions).select("kafka_partition", "kafka_offset", "value")


def feed_store_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL table ``sensor`` after upserting the whole topic (last arrival wins)."""
    last = store.last_values(common.readings(spark, tables_dir), ARRIVAL_ORDER)
    return store.upsert(common.store(spark, tables_dir), last)


def gap_backfill(spark: SparkSession, tables_dir: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """The topic's readings, completed from the uploaded files where a sensor was silent."""
    files = parse_file_lines(common.files(spark, tables_dir)).where("valid")
    return backfill.fill_silences(common.readings(spark, tables_dir), files, interval_ms)


def misspelt_sensor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that split a sensor's history because they are spelled differently."""
    return devices.misspelt_ids(common.readings(spark, tables_dir))


def device_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members of all JSON messages on the topic, typed."""
    return devices.diagnostics(common.feed(spark, tables_dir))
