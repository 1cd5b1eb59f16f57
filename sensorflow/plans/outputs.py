"""Jobs that write their results, and their side outputs, to tables.

Each takes its input DataFrames and an output folder as arguments and
writes one versioned table per output (:class:`VersionedTable`): a rerun
adds a new version that replaces the previous results for readers, and
nothing is deleted. Inputs that do not parse are written to a
``quarantine`` table and their number is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import routing, windows
from sensorflow.operators.readings import (
    READ_ORDER, account_for_lines, file_readings, invalid_file_lines, parse_feed, parse_file_lines,
)
from sensorflow.operators.scan import Scan, hot_key_buckets, keyed_row_number, ordered_scan
from sensorflow.operators.words import word_count, word_tokens
from sensorflow.sinks.tables import AppendTable, VersionedTable
from sensorflow.sources.text import read_large_files


def _write(df: DataFrame, path: str) -> None:
    VersionedTable(path).write(df)


def read_output(spark, path: str) -> DataFrame:
    """The latest version of one output written by these jobs."""
    return VersionedTable(path).read(spark)


def word_count_job(lines: DataFrame, out: str) -> None:
    """Word totals of text lines (``path, line_no, line``) written to ``out``; a rerun replaces them."""
    _write(word_count(word_tokens(lines)), out)


def reading_transform_job(files: DataFrame, out: str, threshold: float = 30.0, prefix: str = "sensor_1") -> int:
    """Tag file readings at ``threshold`` and write the job's outputs under ``out``.

    Outputs: ``tagged`` (id, temperature, tag), ``high`` and ``low``
    branches, their ``union``, the running coldest record per id
    (``running_min_by``), the running minimum with timestamp + 1
    (``running_reduce``), readings whose id starts with ``prefix`` and the
    ``quarantine`` of lines that do not parse (blank lines excepted).
    Returns the number of quarantined lines.
    """
    parsed = parse_file_lines(files)
    bad = parsed.where(~F.col("valid") & (F.length(F.trim("line")) > 0)).select(*files.columns)
    _write(bad, f"{out}/quarantine")
    lines = file_readings(files)
    tagged = routing.tag_by_threshold(lines, threshold)
    _write(tagged.select("path", "line_no", "id", "temperature", "tag"), f"{out}/tagged")
    high = tagged.where(F.col("tag") == routing.HIGH).select("id", "temperature")
    low = tagged.where(F.col("tag") == routing.LOW).select("id", "temperature")
    _write(high, f"{out}/high")
    _write(low, f"{out}/low")
    _write(routing.connect_co_map(high, low), f"{out}/union")
    coldest = F.struct(F.col("temperature"), *[F.col(c) for c in READ_ORDER], F.col("timestamp"))
    scanned = ordered_scan(lines, ["id"], list(READ_ORDER), hot_key_buckets(lines, "id", F.col("path")), [
        Scan("_min", "running_min", coldest), Scan("_min_t", "running_min", F.col("temperature")),
        Scan("_n", "row_number")])
    _write(scanned.select("path", "line_no", "id", F.col("_min.timestamp").alias("min_timestamp"),
                          F.col("_min.temperature").alias("min_temperature")), f"{out}/running_min_by")
    _write(scanned.select("path", "line_no", "id",
                          (F.col("timestamp") + F.when(F.col("_n") > 1, 1).otherwise(0)).alias("timestamp"),
                          F.col("_min_t").alias("temperature")), f"{out}/running_reduce")
    _write(routing.filter_id_prefix(lines, prefix).select("path", "line_no", "id", "ts_ms", "temperature"),
           f"{out}/prefix")
    return read_output(files.sparkSession, f"{out}/quarantine").count()


def processing_time_window_job(messages: DataFrame, out: str, bucket, stamp_arrival: bool = False) -> int:
    """Processing-time and count windows of topic messages, written under ``out``.

    Outputs: ``tumbling`` (5 s: minimum and last arrival's timestamp),
    ``sliding`` (5 s every 3 s: minimum), ``count_min`` (minimum of every 5
    readings per id) and ``count_sum`` (every 2nd reading, sum of the last
    10), plus the ``quarantine``. With ``stamp_arrival`` the arrival time is
    the time of ingest, as when replaying stored messages. ``bucket`` splits
    each id's arrival order for the count windows. Returns the number of
    quarantined messages.
    """
    if stamp_arrival:
        messages = messages.withColumn("arrival_ts", F.current_timestamp())
    parsed = parse_feed(messages)
    _write(parsed.where(~F.col("valid")).select(*messages.columns), f"{out}/quarantine")
    readings = parsed.where("valid").drop("valid", "value")
    _write(windows.processing_time_min(readings), f"{out}/tumbling")
    _write(windows.sliding_min(readings), f"{out}/sliding")
    numbered = keyed_row_number(readings, ["id"], ["arrival_ts", "kafka_partition", "kafka_offset"], bucket)
    _write(windows.count_window_min(numbered, 5), f"{out}/count_min")
    _write(windows.count_window_sliding_sum(numbered, 10, 2), f"{out}/count_sum")
    return read_output(messages.sparkSession, f"{out}/quarantine").count()


def files_load_report(files: DataFrame, out: str) -> DataFrame:
    """Account for every line of the reading files, and write the rejected ones unchanged to ``out/quarantine``.

    Per file: all rows, further copies of a row, and the distinct rows that are blank, valid or rejected.
    """
    lines = account_for_lines(files)
    _write(lines.where("fate = 'rejected'").select("path", "line_no", "line"), f"{out}/quarantine")
    return lines.groupBy("path").agg(
        F.sum("copies").alias("total_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[F.count_if(F.col("fate") == fate).alias(f"{fate}_lines") for fate in ("blank", "valid", "rejected")])


def load_large_files(spark: SparkSession, path: str, quarantine: AppendTable) -> DataFrame:
    """Readings of text files of any size with the number of their line in the file; other lines go to ``quarantine``.

    Several tasks read each file. Quarantined lines are unchanged and keep their numbers.
    """
    lines = read_large_files(spark, path)
    quarantine.write_batch(invalid_file_lines(lines), 0)
    return parse_file_lines(lines).where("valid").select(F.col("line_no").alias("file_line"), "id", "timestamp", "temperature")
