"""Typed readings from the topic feed, reading files and socket lines.

These are the parse steps every job starts with. They are narrow
projections and filters, so they fuse with the scan in one code-generated
stage and work unchanged on streams.

Orders used by the order-dependent jobs:

* arrival order of topic messages: ``(arrival_ts, kafka_partition, kafka_offset)``;
* read order of file lines: ``(path, line_no, line)``;
* arrival order of socket lines: ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import (
    event_time, with_letter_columns, with_probe_columns, with_reading_columns, with_tick_columns,
)
from sensorflow.functions.text import strip_bom, strip_one_cr

ARRIVAL_ORDER = ("arrival_ts", "kafka_partition", "kafka_offset")
_DEFAULTS = {"id": "", "key": "", "ts_ms": 0, "timestamp": 0, "temperature": 0.0}


def _present(name: str):
    """A field of a valid row, declared non-null.

    Valid rows always have their fields, so the default never applies. A
    non-null column lets the optimizer skip inferring ``IS NOT NULL`` filters
    for joins and windows on it; such inferred filters would be pushed into
    the scan and repeat the parsing there.
    """
    return F.coalesce(F.col(name), F.lit(_DEFAULTS[name])).alias(name)
READ_ORDER = ("path", "line_no", "line")
FEED_COLUMNS = ("kafka_partition", "kafka_offset", "arrival_ts", "msg_key", "value")


def parse_feed(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with ``valid`` and, when valid, ``id``, ``ts_ms`` and ``temperature``.

    Message timestamps are epoch milliseconds.
    """
    return with_reading_columns(feed, value_col, ts_name="ts_ms")


def feed_readings(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid readings of the topic, one per message (redelivered copies kept).

    Keeps the message coordinates and adds ``id``, ``ts_ms``, ``event_time``
    and ``temperature``; the raw value is dropped.
    """
    parsed = parse_feed(feed, value_col).where(F.col("valid"))
    keep = [c for c in feed.columns if c != value_col]
    typed = parsed.select(*keep, _present("id"), _present("ts_ms"), _present("temperature"))
    return typed.select(*keep, "id", "ts_ms", event_time().alias("event_time"), "temperature")


def invalid_feed_messages(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose value is not a valid reading, with all stored columns."""
    return parse_feed(feed, value_col).where(~F.col("valid")).select(*feed.columns)


def clean_file_line(line="line"):
    """A file line without one trailing carriage return and a leading byte-order mark."""
    return strip_bom(strip_one_cr(line))


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Every file line with ``valid``, the cleaned ``line`` and, when valid, the fields.

    File timestamps are epoch seconds: ``timestamp`` keeps them as written
    and ``ts_ms`` is the same instant in milliseconds, null if that is too large.
    """
    cleaned = files.withColumn("line", clean_file_line("line"))
    parsed = with_reading_columns(cleaned, "line", ts_name="timestamp")
    return parsed.withColumn("ts_ms", F.try_multiply(F.col("timestamp"), F.lit(1000)))


def file_readings(files: DataFrame) -> DataFrame:
    """Valid readings of the reading files, one per distinct stored row.

    A file loaded twice stores its rows twice; those copies count once. They
    are removed as plain texts, before parsing, so a filter on parsed fields
    still reaches the stored rows before they are shuffled.
    """
    lines = files.withColumn("line", clean_file_line("line")).dropDuplicates(["path", "line_no", "line"])
    parsed = with_reading_columns(lines, "line", ts_name="timestamp").where(F.col("valid"))
    parsed = parsed.select(*files.columns, _present("id"), _present("timestamp"), _present("temperature"))
    return parsed.withColumn("ts_ms", F.try_multiply(F.col("timestamp"), F.lit(1000)))


def invalid_file_lines(files: DataFrame) -> DataFrame:
    """Stored file rows that are not valid readings: headers, blank and bad lines."""
    parsed = parse_file_lines(files)
    return parsed.where(~F.col("valid")).select(*files.columns)


def tick_lines(socket: DataFrame, feed_name: str = "ticks") -> DataFrame:
    """Valid ``KEY-millis`` lines of one socket feed: seq, arrival_ts, key, ts_ms."""
    lines = socket.where(F.col("feed") == feed_name)
    return with_tick_columns(lines).where("valid").select("seq", "arrival_ts", _present("key"), _present("ts_ms"))


def letter_lines(socket: DataFrame, feed_name: str = "letters") -> DataFrame:
    """Valid ``LETTER_millis`` lines of one socket feed: seq, arrival_ts, key, ts_ms."""
    lines = socket.where(F.col("feed") == feed_name)
    return with_letter_columns(lines).where("valid").select("seq", "arrival_ts", _present("key"), _present("ts_ms"))


def probe_lines(socket: DataFrame, feed_name: str = "probes") -> DataFrame:
    """Valid ``id_millis_temperature`` lines: seq, arrival_ts, id, ts_ms, temperature."""
    lines = socket.where(F.col("feed") == feed_name)
    return with_probe_columns(lines).where("valid").select("seq", "arrival_ts", _present("id"), _present("ts_ms"),
                                                            _present("temperature"))


def invalid_socket_lines(socket: DataFrame, feed_name: str, with_columns=with_tick_columns) -> DataFrame:
    """Lines of one socket feed that the parser ``with_columns`` rejects, as stored."""
    lines = socket.where(F.col("feed") == feed_name)
    return with_columns(lines).where(~F.col("valid")).select(*socket.columns)


def account_for_lines(files: DataFrame) -> DataFrame:
    """Each distinct stored file row with ``copies`` and its ``fate``: ``blank``, ``valid`` or ``rejected``."""
    rows = files.groupBy("path", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
    parsed = with_reading_columns(rows.withColumn("_line", clean_file_line("line")), "_line", ts_name="timestamp")
    fate = F.when(F.col("valid"), "valid").when(F.col("_line").rlike(r"^[ \t\n\x0B\f\r]*\z"), "blank").otherwise("rejected")
    return parsed.select("path", "line_no", "line", "copies", fate.alias("fate"))
