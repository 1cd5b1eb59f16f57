"""Completed histories, spellings, diagnostics, and queries over the first and last 64-bit times."""

import pytest

from sensorflow.operators.backfill import fill_silences
from sensorflow.operators.devices import diagnostics, misspelt_ids
from sensorflow.plans import feed
from sensorflow.session import new_work_dir

LAST = (1 << 63) - 1


def readings(spark, *rows):
    return spark.createDataFrame(rows, "id string, ts_ms long, temperature double")


def test_files_fill_silences_only(spark):
    topic = readings(spark, ("a", 1000, 1.0), ("a", 1000, 1.0), ("a", 121_000, 2.0), ("a", 241_001, 3.0), ("x", -LAST, 1.0), ("x", LAST, 1.0))
    files = readings(spark, ("a", 1000, 9.0), ("a", 999, 9.0), ("a", 5000, 9.0), ("a", 130_000, 9.0), ("a", 130_000, 9.0), ("a", 241_001, 3.0),
                     ("a", 241_002, 4.0), ("b", 1, 5.0), ("b", 2, 5.0), ("x", 0, 7.0), ("a", None, 1.0))
    got = {tuple(r) for r in fill_silences(topic, files).collect()}
    assert {r for r in got if r[3] == "feed"} == {(*r, "feed") for r in map(tuple, topic.collect())}
    assert {r[:3] for r in got if r[3] == "file"} == {("a", 999, 9.0), ("a", 130_000, 9.0), ("a", 241_002, 4.0), ("b", 1, 5.0), ("b", 2, 5.0), ("x", 0, 7.0)}
    assert fill_silences(topic, files).count() == len(got)


def test_spellings_of_one_sensor(spark):
    rows = readings(spark, *[("sensor_1", t, 1.0) for t in (5, 6)], ("Sensor_1", 1, 1.0), ("Sensor_1", 9, 1.0), ("sénsor_1", 3, 1.0), ("sen​sor_1", 3, 1.0),
                    ("ｓensor_1", 4, 1.0), ("sensor_10", 2, 1.0), ("​", 2, 1.0), ("́", 2, 1.0))
    got = {tuple(r) for r in misspelt_ids(rows).collect()}
    assert got == {("sensor_1", "Sensor_1", 2, 5, 6), ("sénsor_1", "Sensor_1", 1, 3, 3), ("sen​sor_1", "Sensor_1", 1, 3, 3), ("ｓensor_1", "Sensor_1", 1, 4, 4)}


def test_members_of_json_messages(spark):
    values = [' {"a": 1, "b": 1.5, "\\u0063": "x\\u00e9 ", "d": true, "e": null, "f": {"g": 1}, "h": [1], "i": 9223372036854775808, "j": 1e2, "": 5}\n',
              '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},null', '{"a":1}]', '{"a":1}}', '{"a":1}],[{}', '{"a":1,"a":2}', "{}", "[1]", "sensor_1,5,20.0", '{"a":01}', "{'a':1}", '{"a":1} //']
    messages = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string").selectExpr("*", "timestamp_seconds(5) arrival_ts")
    got = {r.name: (r.kind, r.long_value, r.double_value, r.string_value, r.boolean_value) for r in diagnostics(messages).where("kafka_offset = 0").collect()}
    none = (None,) * 4
    assert got == {"a": ("integer", 1, *none[1:]), "b": ("double", None, 1.5, None, None), "c": ("string", None, None, "xé ", None), "d": ("boolean", None, None, None, True),
                   "e": ("null", *none), "f": ("object", *none), "h": ("array", *none), "i": ("double", None, 2.0**63, None, None), "j": ("double", None, 100.0, None, None), "": ("integer", 5, *none[1:])}
    assert diagnostics(messages).where("kafka_offset > 0").count() == 0


@pytest.fixture(scope="module")
def extreme(spark):
    """A topic of usual times with the highest and the lowest 64-bit one among them."""
    work = new_work_dir(spark, "extreme")
    times = [1_772_409_600_000 + 1000 * i for i in range(40)]
    values = [*(("a", t, 20 + t % 3) for t in times[:20]), ("a", LAST, 50), ("b", -LAST - 1, 10), ("a", -LAST - 1, 10), *(("b", t, 20 + t % 3) for t in times[20:])]
    rows = [(0, i, f"{k},{t},{c}") for i, (k, t, c) in enumerate(values)]
    spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string").selectExpr(
        "kafka_partition", "kafka_offset", "timestamp_seconds(1772409600 + kafka_offset) arrival_ts", "'k' msg_key", "value").write.parquet(f"{work}/sensor_feed.parquet")
    return work


@pytest.mark.parametrize("query", [
    "rising_alert_job", "silence_alert_once", "late_data_cost_by_delay", "late_readings_by_sensor", "sensor_daily_summary", "approx_distinct_sensors_hourly",
    "feed_sessions", "approx_arrival_lag_quantiles", "hourly_averages_published", "feed_minute_stats", "processing_time_window", "rising_episodes", "delivery_outages",
    "sensor_silence_gaps", "alert_rising_timers", "dedup_redelivered_readings", "approx_temperature_quantiles_daily", "reading_anomaly_baseline", "feed_sliding_hourly_avg"])
def test_extreme_times_stop_no_query(spark, extreme, query):
    rows = getattr(feed, query)(spark, extreme).collect()
    if query == "late_data_cost_by_delay":
        assert {r.readings for r in rows} == {43}
        assert {(r.late_readings, r.dropped_readings) for r in rows} == {(22, 22)}  # all that come after the highest time
    elif query in ("feed_sessions", "sensor_daily_summary", "hourly_averages_published"):
        assert sum(r.readings for r in rows) == 43
