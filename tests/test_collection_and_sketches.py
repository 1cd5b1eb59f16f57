"""Program-supplied collections, and the approximate jobs against their stated error bounds."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import duck
from sensorflow.plans import feed, feed_sql, text
from sensorflow.sources.collection import from_collection


def test_from_collection_keeps_list_order(spark):
    # Four readings made up for the test.
    readings = [("cellar", 1767225600, 11.5), ("attic", 1767225660, 27.0),
                ("cellar", 1767225540, -3.25), ("roof", 1767225600, 0.0)]
    df = from_collection(spark, readings)
    assert df.columns == ["seq", "id", "timestamp", "temperature"]
    assert [tuple(r)[1:] for r in df.orderBy("seq").collect()] == readings


def _rank_ok(values, q, estimate, eps=0.01):
    """True when ``estimate`` may hold a rank within eps * n of ceil(q * n) (ties both ways)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(v < estimate for v in values) + 1
    hi = sum(v <= estimate for v in values)
    return lo - eps * n <= target <= hi + eps * n or (lo <= target + eps * n and hi >= target - eps * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_temperature_quantiles_within_rank_error(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = feed.approx_temperature_quantiles_daily(spark, tables_dir).toPandas()
    readings = duck(tables_dir, feed_sql.FEED_PARSED_CTE + """
        SELECT id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, temperature FROM readings""")
    readings["day"] = pd.to_datetime(readings["day"]).dt.date
    groups = {k: list(g["temperature"]) for k, g in readings.groupby(["id", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.id, r.day)]
        assert r.readings == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.95, r.p95)


def test_distinct_sensors_within_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = {r["hour"]: r["sensors_estimate"] for r in feed.approx_distinct_sensors_hourly(spark, tables_dir).collect()}
    exact = duck(tables_dir, feed_sql.FEED_PARSED_CTE + """
        SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, count(DISTINCT id) AS n
        FROM readings GROUP BY 1""")
    errors = [abs(got[pd.Timestamp(h).to_pydatetime()] - n) / n for h, n in zip(exact["hour"], exact["n"])]
    assert len(got) == len(errors)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_arrival_lag_quantiles_within_rank_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = feed.approx_arrival_lag_quantiles(spark, tables_dir).toPandas()
    lags = duck(tables_dir, feed_sql.FEED_PARSED_CTE + """
        SELECT make_timestamp(arrival_us - arrival_us % 3600000000) AS hour, arrival_us // 1000 - ts_ms AS lag
        FROM readings""")
    groups = {pd.Timestamp(k): list(g["lag"]) for k, g in lags.groupby("hour")}
    for r in got.itertuples():
        values = groups[pd.Timestamp(r.hour)]
        assert r.messages == len(values)
        assert _rank_ok(values, 0.5, r.p50_lag_ms) and _rank_ok(values, 0.99, r.p99_lag_ms)


def test_frequent_words_bounds(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    toks = text.word_tokens(spark, tables_dir)
    total = toks.count()
    counts = {r["word"]: r["count"] for r in text.word_count(spark, tables_dir).collect()}
    got = {r["word"]: r["count_estimate"] for r in text.frequent_words(spark, tables_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= (0.001 - 0.0001) * total and abs(counts[w] - c) <= 0.0001 * total
               for w, c in got.items())


def test_partition_parity_only_emits_matching_rows(spark):
    from sensorflow.operators.routing import partition_parity
    df = spark.createDataFrame([(-3, 0), (-2, 0), (3, 1), (4, 0), (3, 0), (4, 1)], "n long, shard int")
    got = sorted(tuple(r) for r in partition_parity(df, "n", F.col("shard")).collect())
    assert got == [(0, -2), (0, 4), (1, 3)]
