"""Parsing and rendering of raw text into typed fields."""

import math

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.parsing import (
    classify_field, event_key_struct, key_millis_struct, reading_struct, underscore_reading_struct,
)
from sensorflow.functions.render import double_text, reading_text
from sensorflow.functions.text import word_array


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


# Reading lines below, valid and deliberately corrupted, are made up for the test.
@pytest.mark.parametrize("line, expected", [
    ("a,1,20", ("a", 1, 20.0)),
    ("a,1,20,extra", ("a", 1, 20.0)),
    (" a , +0001 ,\t-0.5 ", ("a", 1, -0.5)),
    ("a,1,21,4", ("a", 1, 21.0)),
    ("a\u200b,1,2.", ("a\u200b", 1, 2.0)),
])
def test_valid_readings(spark, line, expected):
    r = _one(spark, reading_struct, line)
    assert r["valid"] and (r["id"], r["timestamp"], r["temperature"]) == expected


@pytest.mark.parametrize("line", [
    "", "a,1", "a,1.5,20", "a,1,warm", "a,1,NaN", "a,1,Infinity", "a,1,inf", "a,1,", ",1,2",
    "a,99999999999999999999,1", "a,1,1e400", "a,1,1d", "a,0x1,1", '{"crc":1,"x":2}', None,
])
def test_invalid_readings(spark, line):
    r = _one(spark, reading_struct, line)
    assert r["valid"] is False and r["id"] is None and r["temperature"] is None


@pytest.mark.parametrize("line, expected", [
    ("A-6000", ("A", 6000)), ("a-1", ("a", 1)), ("AB-12", ("AB", 12)),
    ("B-123 ", None), ("-5", None), ("C-", None), ("", None), ("D-12a", None),
])
def test_tick_lines(spark, line, expected):
    r = _one(spark, lambda c: key_millis_struct(c, "-"), line)
    assert (r["key"], r["ts_ms"]) == expected if expected else r["valid"] is False


@pytest.mark.parametrize("line, expected", [
    ("G_1772409622673", ("G", 1772409622673)), ("_12", None), ("G_1_2", None), ("G12", None),
])
def test_letter_lines(spark, line, expected):
    r = _one(spark, lambda c: event_key_struct(c, "_"), line)
    assert (r["key"], r["ts_ms"]) == expected if expected else r["valid"] is False


@pytest.mark.parametrize("line, expected", [
    ("probe1_100_15.5", ("probe1", 100, 15.5)), (" probe1_100_15.5", ("probe1", 100, 15.5)),
    ("probe_1_100_15.5", None), ("probe1_100_hot", None), ("probe1_100", None), ("probe1_100_", None),
])
def test_probe_lines(spark, line, expected):
    r = _one(spark, underscore_reading_struct, line)
    assert (r["id"], r["ts_ms"], r["temperature"]) == expected if expected else r["valid"] is False


@pytest.mark.parametrize("value", [39.0, -0.0, 0.0, 21.4, -12.25, 0.05, 1e7, 123456789.5, 1e-5,
                                   2.5e-4, 1.0e22, 98765.4321])
def test_double_text_is_shortest_plain(spark, value):
    text = _one(spark, double_text, value, "double")
    assert "E" not in text and "." in text
    assert float(text) == value and math.copysign(1, float(text)) == math.copysign(1, value)
    digits = repr(value).replace("-", "").replace(".", "").split("e")[0].strip("0")
    assert text.replace("-", "").replace(".", "").strip("0") == digits


def test_reading_text(spark):
    df = spark.createDataFrame([("attic", 1767225660, 27.25), ("s", 5, 39.0)], "id string, t long, v double")
    got = [r[0] for r in df.select(reading_text(F.col("id"), F.col("t"), F.col("v"))).collect()]
    assert got == ["SensorReading(attic,1767225660,27.25)", "SensorReading(s,5,39.0)"]


@pytest.mark.parametrize("text, kind", [
    ("12", "integer"), ("+12", "integer"), ("-0", "integer"), ("1.5", "double"), ("NaN", "string"),
    ("Infinity", "string"), ('"a":1', "string"), ("99999999999999999999", "double"),
])
def test_classify_field(spark, text, kind):
    assert _one(spark, classify_field, text) == kind


def test_word_array(spark):
    lines = ["x", "  ", "X x,", "a\tb  c\r", "é e\u0301 \u00a0x"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(word_array(F.col("l"))).collect()]
    assert got == [["x"], [], ["X", "x,"], ["a\tb", "c"], ["é", "e\u0301", "\u00a0x"]]


def test_fail_mode_stops_at_an_invalid_message(spark, data_root):
    import os

    from sensorflow.plans import feed

    tables_dir = os.path.join(data_root, "odd")
    assert feed.parse_readings(spark, tables_dir).where("not valid").count() > 0
    with pytest.raises(Exception, match="invalid reading"):
        feed.parse_readings(spark, tables_dir, on_error="fail").count()
