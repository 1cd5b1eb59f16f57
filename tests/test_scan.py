"""The bucketed ordered scan equals a plain per-key scan, whatever the buckets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.operators.scan import (
    Scan, hot_key_buckets, hot_key_slices, keyed_row_number, ordered_scan, slice_width, slices,
)

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 40), st.integers(-5, 5)),
                min_size=1, max_size=60)


def _brute(rows):
    """Per key in (t, seq) order: row number, prior max, running min, lag, lead, following min."""
    out = {}
    by_key = {}
    for seq, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, seq, v))
    for k, items in by_key.items():
        items.sort()
        for i, (t, seq, v) in enumerate(items):
            before = [x[2] for x in items[:i]]
            after = [x[2] for x in items[i + 1:]]
            out[seq] = (i + 1, max(before) if before else None, min(before + [v]),
                        items[i - 1][2] if i else None, items[i + 1][2] if i + 1 < len(items) else None,
                        min(after) if after else None)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 50))
def test_scan_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame([(k, t, seq, v) for seq, (k, t, v) in enumerate(rows)],
                               "k string, t long, seq long, v long")
    got = ordered_scan(df, ["k"], ["t", "seq"], slices(F.col("t"), width), [
        Scan("n", "row_number"), Scan("pmax", "prior_max", F.col("v")), Scan("rmin", "running_min", F.col("v")),
        Scan("prev", "lag", F.col("v")), Scan("next", "lead", F.col("v")),
        Scan("fmin", "following_min", F.col("v"))])
    result = {r["seq"]: (r["n"], r["pmax"], r["rmin"], r["prev"], r["next"], r["fmin"]) for r in got.collect()}
    assert result == _brute(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 1000), min_size=1, max_size=80), block=st.integers(1, 20))
def test_global_prior_max(spark, values, block):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, v long")
    got = ordered_scan(df, [], ["seq"], F.floor(F.col("seq") / block), [Scan("pm", "prior_max", F.col("v"))])
    result = {r["seq"]: r["pm"] for r in got.collect()}
    assert result == {i: (max(values[:i]) if i else None) for i in range(len(values))}


def test_row_number_with_a_hot_key_spread_over_buckets(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(0, 500, 50)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = keyed_row_number(df, ["k"], ["t"], slices(F.col("t"), 7))
    assert {(r["k"], r["t"]): r["row_no"] for r in got.collect()} == \
        {**{("hot", i): i + 1 for i in range(500)}, **{("cold", i): i // 50 + 1 for i in range(0, 500, 50)}}


def test_slice_width_targets_rows_per_bucket(spark):
    df = spark.createDataFrame([(i * 10,) for i in range(1000)], "t long")
    width = slice_width(df, F.col("t"), 100)
    counts = df.groupBy(slices(F.col("t"), width).alias("b")).count().collect()
    assert 8 <= len(counts) <= 12 and max(r["count"] for r in counts) <= 120


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "hot"]), st.integers(0, 30), st.integers(0, 4)),
                     min_size=1, max_size=50),
       width=st.integers(1, 20))
def test_alert_neighbours_match_brute_force(spark, rows, width):
    import datetime as dt

    from sensorflow.operators.alerts import with_neighbours

    data = [(k, t, float(v), dt.datetime(2026, 1, 1), 0, seq) for seq, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, ts_ms long, temperature double, arrival_ts timestamp, "
                                     "kafka_partition int, kafka_offset long")
    got = {r["kafka_offset"]: (r["_prev_t"], r["_next_ts"], r["_next_fall"])
           for r in with_neighbours(df, slices(F.col("ts_ms"), width)).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        items = sorted((t, seq, v) for seq, (kk, t, v) in enumerate(rows) if kk == k)
        for i, (t, seq, v) in enumerate(items):
            prev = float(items[i - 1][2]) if i else None
            falls = [items[j][0] for j in range(max(i + 1, 1), len(items)) if items[j][2] < items[j - 1][2]]
            want[seq] = (prev, items[i + 1][0] if i + 1 < len(items) else None, min(falls) if falls else None)
    assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "hot"]), st.integers(0, 60)), min_size=1, max_size=50),
       width=st.integers(1, 25), gap=st.integers(0, 6))
def test_session_starts_match_brute_force(spark, rows, width, gap):
    from sensorflow.operators.windows import session_starts

    df = spark.createDataFrame([(k, t, seq) for seq, (k, t) in enumerate(rows)], "id string, ts_ms long, seq long")
    got = {r["seq"]: r["session_start"]
           for r in session_starts(df, gap, slices(F.col("ts_ms"), width), tiebreak=("seq",)).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        items = sorted((t, seq) for seq, (kk, t) in enumerate(rows) if kk == k)
        start = None
        for i, (t, seq) in enumerate(items):
            if i == 0 or t - items[i - 1][0] > gap:
                start = t
            want[seq] = start
    assert got == want


def test_only_hot_keys_are_sliced(spark):
    rows = [("hot", i, f"f{i // 50}") for i in range(500)] + [(f"k{i % 40}", i, f"f{i // 50}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, path string")
    for bucket, least in ((hot_key_slices(df, "k", F.col("t"), 100), 5), (hot_key_buckets(df, "k", F.col("path"), 100), 10)):
        buckets = {r["k"]: r["n"] for r in df.groupBy("k").agg(F.countDistinct(bucket).alias("n")).collect()}
        assert buckets.pop("hot") >= least and set(buckets.values()) == {1}
        numbered = keyed_row_number(df, ["k"], ["t"], bucket).where("k = 'hot'").collect()
        assert all(r["row_no"] == r["t"] + 1 for r in numbered)


def test_hot_keys_of_an_empty_table(spark):
    df = spark.createDataFrame([], "k string, t long")
    assert keyed_row_number(df, ["k"], ["t"], hot_key_slices(df, "k", F.col("t"))).count() == 0
