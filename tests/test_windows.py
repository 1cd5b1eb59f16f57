"""Time windows, count windows and sessions on small boundary inputs."""

from pyspark.sql import functions as F

from sensorflow.operators import windows
from sensorflow.operators.scan import keyed_row_number, slices


def _numbered(spark, values, width=3):
    """Readings made up for the test, numbered in arrival order."""
    df = spark.createDataFrame([("a", i + 1, float(v)) for i, v in enumerate(values)],
                               "id string, seq long, temperature double")
    return keyed_row_number(df, ["id"], ["seq"], slices(F.col("seq"), width))


def test_count_window_min_drops_incomplete_group(spark):
    got = windows.count_window_min(_numbered(spark, range(1, 13)), 5).orderBy("group_no").collect()
    assert [(r["group_no"], r["min_temperature"]) for r in got] == [(1, 1.0), (2, 6.0)]


def test_count_window_sliding_sum(spark):
    got = windows.count_window_sliding_sum(_numbered(spark, range(1, 13)), 10, 2).orderBy("reading_no").collect()
    assert [r["temperature_sum"] for r in got] == [3, 10, 21, 36, 55, 75]
    assert [r["readings"] for r in got] == [2, 4, 6, 8, 10, 10]


def test_count_window_sliding_sum_over_block_ends(spark):
    numbered = _numbered(spark, range(1, 31))
    for block in (4, 10, 12):
        got = windows.count_window_sliding_sum(numbered, 10, 3, block=block).collect()
        assert sorted((r["reading_no"], r["temperature_sum"], r["readings"]) for r in got) == \
            [(n, sum(range(max(1, n - 9), n + 1)), min(n, 10)) for n in range(3, 31, 3)]


def test_hours_are_published_and_corrected(spark):
    hour, delay = 3_600_000, 600_000
    rows = [("a", 0, 10, 1.0), ("a", hour - 1, hour + delay - 1, 3.0), ("a", 5, hour + delay, 8.0),  # the last one is late
            ("a", hour, 2 * hour + delay, 7.0)]
    df = spark.createDataFrame(rows, "id string, ts_ms long, ms long, temperature double")
    got = windows.hourly_as_published(df.withColumn("arrival_ts", F.timestamp_millis("ms")), delay).orderBy("hour_start")
    assert [tuple(r) for r in got.collect()] == [("a", 0, 2, 2.0, 3, 4.0), ("a", hour, 0, None, 1, 7.0)]


def test_processing_time_windows_are_half_open(spark):
    df = spark.createDataFrame([("a", 1, 4999, 1.0), ("a", 2, 5000, 2.0)],
                               "id string, kafka_offset long, ms long, temperature double")
    df = df.select("id", F.timestamp_millis("ms").alias("arrival_ts"), F.lit(0).alias("kafka_partition"),
                   "kafka_offset", F.col("ms").alias("ts_ms"), "temperature")
    assert windows.processing_time_min(df).count() == 2


def test_sliding_window_membership(spark):
    df = spark.createDataFrame([("a", 6000, 1.0), ("a", 8000, 2.0)], "id string, ms long, temperature double")
    df = df.withColumn("arrival_ts", F.timestamp_millis("ms"))
    got = windows.sliding_min(df, "5 seconds", "3 seconds").orderBy("window_start").collect()
    assert [(r["window_start"].second, r["min_temperature"]) for r in got] == [(3, 1.0), (6, 1.0)]


def test_sessions_join_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([("p", 0, 1.0), ("p", 500, 1.0), ("p", 1001, 1.0)],
                               "id string, ts_ms long, temperature double")
    got = windows.sessions(df, 500, slices(F.col("ts_ms"), 300), [F.count(F.lit(1)).alias("n")])
    assert sorted((r["session_start"], r["session_end"], r["n"]) for r in got.collect()) == \
        [(0, 1000, 2), (1001, 1501, 1)]


def test_event_window_reduce_sliding(spark):
    df = spark.createDataFrame([("p", 4100, 1.0), ("p", 4900, 2.0)], "id string, ts_ms long, temperature double")
    got = windows.event_window_reduce(df, 5000, 2000).orderBy("window_start").collect()
    assert [(r["window_start"], r["readings"], r["ts_value"], r["temperature_sum"]) for r in got] == \
        [(0, 2, 4101, 3.0), (2000, 2, 4101, 3.0), (4000, 2, 4101, 3.0)]
