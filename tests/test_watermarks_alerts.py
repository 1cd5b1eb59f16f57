"""Watermark policies, late-data drops, alerts and upserts on small boundary cases."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sensorflow.operators import alerts, store
from sensorflow.operators.scan import slices

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _ticks(spark, rows, arrivals=None):
    """Tick lines made up for the test, already parsed."""
    data = [(i, k, ts, (arrivals or [0] * len(rows))[i]) for i, (k, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, ts_ms long, arr_ms long")
    return df.withColumn("arrival_ts", F.timestamp_millis("arr_ms"))


def _readings(spark, pairs, rid="s"):
    """Readings made up for the test: (time, temperature) pairs of one sensor."""
    rows = [(rid, ts, float(t), i) for i, (ts, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id string, ts_ms long, temperature double, kafka_offset long")
    return df.select("id", "ts_ms", "temperature", F.lit(EPOCH).alias("arrival_ts"),
                     F.lit(0).alias("kafka_partition"), "kafka_offset")


CASES = [
    ([(0, 10), (10, 11), (20, 12), (30, 5)], [], [100, 110]),
    ([(0, 10), (10, 11), (50, 11), (200, 9)], [110], [100, 110]),
    ([(0, 10), (10, 11), (110, 9)], [], [100, 110]),
]


def test_rising_alerts_intent_and_timer_program(spark):
    horizon = F.lit(600).cast("long")
    for pairs, intent, timers in CASES:
        df = _readings(spark, pairs)
        got = alerts.rising_alerts(df, slices(F.col("ts_ms"), 15), 100, horizon)
        assert sorted(r["alert_ms"] for r in got.collect()) == intent
        got = alerts.rising_timer_alerts(df, 100, horizon=600)
        assert sorted(r["alert_ms"] for r in got.collect()) == timers


def test_timer_program_across_a_pause(spark):
    # 20 is a rise from 10 although a pause lies between them; 5 is a fall, so nothing is due after it.
    df = _readings(spark, [(0, 10), (500, 20), (1000, 5), (1050, 6), (1150, 4), (1300, 4)])
    for width in (70, 5000):
        got = alerts.rising_timer_alerts(df, 100, horizon=2000, bucket=slices(F.col("ts_ms"), width))
        assert sorted(r["alert_ms"] for r in got.collect()) == [100, 600]


def test_timer_program_equals_a_single_fold(spark):
    rng = random.Random(3)
    pairs, at = [], 0
    for _ in range(300):
        at += rng.choice([0, 10, 40, 100, 101, 250])
        pairs.append((at, rng.randint(-3, 3)))
    last, remembered, timers, fired = 0, None, set(), []
    for ts, value in [*pairs, (at, None)]:
        for due in sorted(t for t in timers if t < ts):
            timers.remove(due)
            fired.append(due)
            remembered = None
        if value is not None and value < last:
            timers.discard(remembered)
            remembered = None
        elif value is not None and value > last:
            remembered = ts + 100
            timers.add(remembered)
        last = value
    got = alerts.rising_timer_alerts(_readings(spark, pairs), 100, bucket=slices(F.col("ts_ms"), 700))
    assert sorted(r["alert_ms"] for r in got.collect()) == fired


def test_silence_alerts_repeat_and_once(spark):
    df = _readings(spark, [(0, 1), (100, 1), (350, 1)])
    h = F.lit(600).cast("long")
    many = alerts.silence_alerts(df, slices(F.col("ts_ms"), 120), 100, h)
    assert sorted(r["alert_ms"] for r in many.collect()) == [200, 300, 450, 550]
    once = alerts.silence_alerts(df, slices(F.col("ts_ms"), 120), 100, h, repeat=False)
    assert sorted((r["alert_ms"], r["last_ts_ms"]) for r in once.collect()) == [(200, 100), (450, 350)]


def test_upsert_is_idempotent(spark):
    table = spark.createDataFrame([("a", 1.0), ("z", 9.0)], "id string, temperature double")
    batch = spark.createDataFrame([("a", 2.0, 1), ("b", 3.0, 2), ("a", 4.0, 3)],
                                  "id string, temperature double, seq long")
    last = store.last_values(batch, ["seq"])
    once = store.upsert(table, last)
    twice = store.upsert(once, last)
    expected = [("a", 4.0), ("b", 3.0), ("z", 9.0)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
