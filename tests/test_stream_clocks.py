"""Streams whose time is moved by marker lines or by the clock, repeated upserts, histories and large files."""

import datetime
import time

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.store import value_history
from sensorflow.plans.outputs import load_large_files
from sensorflow.session import new_work_dir
from sensorflow.sinks.tables import AppendTable, SnapshotTable
from sensorflow.sources.text import read_large_files
from sensorflow.streaming import jobs


@pytest.fixture
def work(spark):
    return new_work_dir(spark, "test")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def feed(spark, *messages):
    """Messages as (seconds of arrival, value), all in partition 0."""
    columns = "arrival double, value string, kafka_offset long"
    return spark.createDataFrame([(float(at), v, n) for n, (at, v) in enumerate(messages)], columns).select(
        F.lit(0).alias("kafka_partition"), "kafka_offset", F.timestamp_micros((F.col("arrival") * 1_000_000).cast("long")).alias("arrival_ts"),
        F.lit(None).cast("string").alias("msg_key"), "value")


def stream(spark, part, path, **options):
    part.coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(part.schema).options(**options).parquet(path)


def test_a_repeated_batch_does_not_override_later_changes(spark, work):
    frame = lambda *changes: spark.createDataFrame(changes, "id string, temperature double")
    topic, files = (SnapshotTable(f"{work}/t", writer=w) for w in ("topic", "files"))
    topic.upsert_batch(frame(("a", 2.0), ("b", 2.0)), 0)
    files.upsert_batch(frame(("a", 4.0)), 0)
    topic.upsert_batch(frame(("a", 2.0), ("b", 2.0)), 0)
    assert rows(topic.read(spark)) == [("a", 4.0), ("b", 2.0)]


def test_merged_batches_keep_each_change_at_its_time(spark, work):
    frame = lambda *changes: spark.createDataFrame(changes, "id string, temperature double")
    one, two = (SnapshotTable(f"{work}/t", writer=w) for w in ("one", "two"))
    one.merge_every = 3
    one.upsert_batch(frame(("a", 1.0), ("b", 1.0)), 0)
    two.upsert_batch(frame(("a", 2.0)), 0)
    for batch in range(1, 7):
        one.upsert_batch(frame(("c", float(batch))), batch)
        assert rows(one.read(spark)) == [("a", 2.0), ("b", 1.0), ("c", float(batch))]
    one.upsert_batch(frame(("c", 5.0)), 5)
    assert rows(one.read(spark)) == [("a", 2.0), ("b", 1.0), ("c", 6.0)]


def test_history_of_a_table(spark):
    base = spark.createDataFrame([("a", 1.0), ("n", None), ("z", 9.0)], "id string, temperature double")
    readings = spark.createDataFrame(
        [("a", 1.0, 9, 1), ("a", 2.0, 10, 1), ("a", 2.0, 11, 1), ("a", 7.0, 12, 1), ("a", 3.0, 12, 2), ("n", 0.0, 10, 1), ("n", -0.0, 11, 1), ("b", 5.0, 8, 1)],
        "id string, temperature double, at long, kafka_offset long").select(
        "id", "temperature", F.timestamp_seconds("at").alias("arrival_ts"), F.lit(0).alias("kafka_partition"), "kafka_offset")
    got = value_history(base, readings).select("id", "temperature", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert {tuple(r) for r in got.collect()} == {("a", 1.0, None, 10), ("a", 2.0, 10, 12), ("a", 3.0, 12, None), ("n", None, None, 10), ("n", 0.0, 10, None),
                                                 ("z", 9.0, None, None), ("b", 5.0, 8, None)}


def test_windows_by_arrival_are_appended_once_over_a_restart(spark, work):
    batches = [[(1, "a,10,5"), (4, "a,9,7"), (4.5, "b,1,2")], [(4.2, "a,8,1"), (6, "a,7,3")], [(20, "no reading")]]
    tumbling, sliding = AppendTable(f"{work}/tumbling"), AppendTable(f"{work}/sliding")
    for batch in batches:  # each run resumes the one before
        source = stream(spark, feed(spark, *batch), f"{work}/feed")
        jobs.arrival_windows(source, tumbling, sliding, f"{work}/ckpt", available_now=True).awaitTermination()
    start = F.unix_seconds("window_start")
    assert rows(tumbling.read(spark).select("id", start, "min_temperature", "last_timestamp")) == [("a", 0, 1.0, 8), ("a", 5, 3.0, 7), ("b", 0, 2.0, 1)]
    assert rows(sliding.read(spark).select("id", start, "min_temperature")) == [
        ("a", -3, 5.0), ("a", 0, 1.0), ("a", 3, 1.0), ("a", 6, 3.0), ("b", 0, 2.0), ("b", 3, 2.0)]


def test_windows_by_arrival_can_stamp_messages_when_taken_in(spark, work):
    tumbling, sliding = AppendTable(f"{work}/tumbling"), AppendTable(f"{work}/sliding")
    begun = time.time()
    for batch in ([(1, "a,10,5")], [(1, "b,10,5")]):
        source = stream(spark, feed(spark, *batch), f"{work}/feed")
        jobs.arrival_windows(source, tumbling, sliding, f"{work}/ckpt", stamp_arrival=True, available_now=True).awaitTermination()
        time.sleep(7)
    (found,) = tumbling.read(spark).select("id", F.unix_seconds("window_end")).collect()
    assert found[0] == "a" and begun < found[1] < time.time()


def test_only_marker_lines_close_windows(spark, work):
    batches = [["A-6000", "B-1000", "B-99000", "a-99000"], ["B-2000", "A-12000"], ["B-3000", "C-8000", "A-21000"], ["B-4000", "C-16000", "A-21500"], ["C-7000", "A-500"]]
    sink = AppendTable(f"{work}/sums")
    for part in (batches[:2], batches[2:]):
        for lines in part:
            stream(spark, spark.createDataFrame([("ticks", x) for x in lines], "feed string, line string"), f"{work}/lines")
            time.sleep(0.02)  # the source takes files by age
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", part is not batches[:2] and "B-3000" in part[0])
        source = spark.readStream.schema("feed string, line string").option("maxFilesPerTrigger", 1).parquet(f"{work}/lines")
        jobs.marker_window_sums(source, sink, f"{work}/ckpt").awaitTermination()
    spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    # Watermarks after each batch: 5000, 11000, 20000, 20500, 20500. Those two batches back decide what is dropped: B-3000, B-4000 and C-7000.
    assert {tuple(r)[:2] + tuple(r)[3:] for r in sink.read(spark).collect()} == {
        ("A", 5000, 6000, 1), ("B", 0, 3000, 2), ("A", 10000, 12000, 1), ("C", 5000, 8000, 1), ("C", 15000, 16000, 1)}


def test_silence_is_alerted_by_the_clock_after_a_restart(spark, work):
    sink = AppendTable(f"{work}/alerts")
    parts = [feed(spark, (100, "a,5,1.5"), (130.000001, "b,6,2.5"), (130, "junk")), feed(spark, (221, "a,1,3.5"), (221, "a,2,4.5")), feed(spark, (372, "no sensor"))]
    for part in parts:
        source = stream(spark, part, f"{work}/feed")
        jobs.silence_by_clock(source, sink, f"{work}/ckpt", replayed=True, available_now=True).awaitTermination()
    got = {(r.id, r.alert_ts.timestamp(), r.last_arrival.timestamp(), r.last_ts_ms, r.last_temperature) for r in sink.read(spark).collect()}
    assert got == {("a", 220, 100, 5, 1.5), ("b", 250.000001, 130.000001, 6, 2.5), ("b", 370.000001, 130.000001, 6, 2.5), ("a", 341, 221, 2, 4.5)}


def test_a_dead_topic_still_raises_alerts(spark, work):
    sink, now = AppendTable(f"{work}/alerts"), time.time()
    query = jobs.silence_by_clock(stream(spark, feed(spark, (now, "a,5,1.5"), (now, "b,5,2.5")), f"{work}/feed"), sink, f"{work}/ckpt",
                                  interval_ms=2000, trigger_interval="1 second")
    try:
        for _ in range(60):  # nothing more is sent
            time.sleep(1)
            try:
                alerts = sink.read(spark).collect()
            except Exception:  # no batch has been written yet
                continue
            if len(alerts) >= 4:
                break
    finally:
        query.stop()
    assert {r.id for r in alerts} == {"a", "b"}
    assert len({(r.id, r.alert_ts) for r in alerts}) == len(alerts) >= 4
    first = min(r.alert_ts for r in alerts if r.id == "a")
    assert first - datetime.datetime.fromtimestamp(now) < datetime.timedelta(seconds=2.1)


def test_lines_of_a_large_file_keep_their_numbers(spark, work):
    lines = ["﻿id,timestamp,temperature", *(f"s{i},{i},{i % 7}.5" + "\r" * (i % 3 == 0) for i in range(3000)), "", "bad,é", "last,1,2"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{work}/file")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        quarantine = AppendTable(f"{work}/bad")
        got = load_large_files(spark, f"{work}/file", quarantine)
        assert {(r.file_line, r.id) for r in got.collect()} == {(n + 2, f"s{n}") for n in range(3000)} | {(3004, "last")}
        assert {r.line_no for r in quarantine.read(spark).collect()} == {1, 3002, 3003}
        assert spark.read.text(f"{work}/file").rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_of_a_large_file_are_numbered_without_sorting_them(spark, work):
    spark.range(100).select(F.concat_ws(",", F.lit("s"), "id", "id")).write.text(f"{work}/file")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more blocks than Spark sends to every task by itself
    try:
        got = read_large_files(spark, f"{work}/file")
        assert got.count() == 100
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
