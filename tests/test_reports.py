"""Reports on deliveries, restarts, rises and uploaded files, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import alerts, offsets
from sensorflow.operators.scan import slices
from sensorflow.plans import outputs
from sensorflow.session import new_work_dir

EPOCH = dt.datetime(1970, 1, 1)


def _readings(spark, rows):
    """rows: (id, ts_ms, arrival in ms, temperature)."""
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "id string, ts_ms long, at long, temperature double, kafka_offset long")
    return df.select("id", "ts_ms", F.timestamp_millis("at").alias("arrival_ts"), "temperature", F.lit(0).alias("kafka_partition"), "kafka_offset")


@pytest.mark.parametrize("width", [7, 100_000])
def test_rising_episodes(spark, width):
    rows = [("a", t, t, v) for t, v in [(0, 1.0), (60, 1.0), (100, 2.0), (110, 1.5), (150, 3.0), (400, 3.0), (401, 2.0), (600, 2.0)]]
    got = alerts.rising_episodes(_readings(spark, [*rows, ("b", 5, 5, 1.0)]), slices(F.col("ts_ms"), width), 100)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 0, 100, 1.0, 2.0, 3), ("a", 110, 400, 1.5, 3.0, 3)]


@pytest.mark.parametrize("width", [70_000, 10**9])
def test_delivery_gaps(spark, width):
    # Nothing arrives from 10 to 500; the readings of 10 and 499 come late, that of 500 belongs to no gap.
    rows = [("a", t, at, 1.0) for t, at in [(0, 0), (10, 10), (10, 500), (499, 650), (500, 650), (600, 650), (-(2**63), 650)]]
    got = alerts.delivery_gaps(_readings(spark, [*rows, ("b", 0, 0, 1.0), ("b", 300, 300, 1.0)]),
                               lambda frame, time: slices(time, width), 100)
    ms = lambda n: EPOCH + dt.timedelta(milliseconds=n)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", ms(10), ms(500), 2), ("a", ms(500), ms(650), 1), ("b", ms(0), ms(300), 0)]


def test_restart_losses(spark):
    feed = spark.createDataFrame([(p, o) for p in (0, 1) for o in range(10, 15)], "kafka_partition int, kafka_offset long")
    commits = spark.createDataFrame([("g", 0, 4, 1), ("g", 1, 10, 1), ("h", 0, 15, 1), ("h", 0, 16, 2)],
                                    "group_id string, kafka_partition int, committed_offset long, commit_ts long")
    got = offsets.restart_losses(feed, commits)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("g", 0, "removed", 4, 6, 5), ("h", 0, "beyond end", 16, 0, 5), ("h", 1, "never committed", None, 0, 5)]


def test_files_load_report(spark):
    lines = [("f", 1, "id,ts,temp"), ("f", 2, "a,1,2.5\r"), ("f", 2, "a,1,2.5\r"), ("f", 3, "\ufeff \t\r"), ("g", 1, ""), ("g", 2, "a,1,NaN")]
    out = new_work_dir(spark, "report-test")
    report = outputs.files_load_report(spark.createDataFrame(lines, "path string, line_no long, line string"), out)
    assert sorted(tuple(r) for r in report.collect()) == [("f", 4, 1, 1, 1, 1), ("g", 2, 0, 1, 0, 1)]
    assert sorted(tuple(r) for r in outputs.read_output(spark, f"{out}/quarantine").collect()) == [lines[0], lines[5]]
