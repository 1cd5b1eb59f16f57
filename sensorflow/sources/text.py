"""Text files as tables or streams of numbered lines.

Dump files are read whole (``wholetext``) so each line keeps its path and
1-based line number; such a file is a bounded unit that fits in one row.
Lines are split on LF only; a CR before it stays in the line for the
parsers to remove, as do byte-order marks.

* :func:`read_lines` - a bounded table (the batch word count's input);
* :func:`read_large_files` - the same for files of any size, each read by several tasks;
* :func:`line_stream` - a file stream: each new file is read once, the
  checkpoint remembers which files were seen, and with an ``availableNow``
  trigger the query stops when every present file is consumed;
* :func:`socket_line_stream` - Spark's socket source, for demonstrations only
  (not fault tolerant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import new_work_dir


def numbered_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """``(path, line_no, line)`` from whole-file rows ``(value, _metadata)``.

    ``root`` is removed from the front of file paths, so paths read as
    they were named where the files landed. A final newline adds no line.
    """
    path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/")
        path = F.regexp_replace(path, "^(file:)?" + _quote(prefix), "")
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    exploded = files.select(path.alias("path"), F.posexplode(F.split(body, "\n", -1)).alias("_i", "line"))
    return exploded.select("path", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Every line of every file under ``path``."""
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return numbered_lines(raw.select("value", "_metadata"), root)


def read_large_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, line_no, line)`` of files that are too large for one task.

    Spark cuts such a file into blocks. Each line is kept with its block and place, the lines of each block are
    counted, and the counts of the blocks before it give a line its number. Only line feeds end lines.
    """
    blocks = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    kept = f"{new_work_dir(spark, 'file-lines')}/lines"
    blocks.write.parquet(kept)  # places hold for this one read
    lines = spark.read.schema(blocks.schema).parquet(kept)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.select("path", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row a block is small enough for every task, so the lines are neither moved nor sorted.
    return lines.join(F.broadcast(first), ["path", "block"]).select("path", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def line_stream(spark: SparkSession, path: str, root: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving under ``path``, as a stream."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(path, wholetext=True)
    return numbered_lines(raw.select("value", "_metadata"), root)


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a socket, with an arrival time; for demonstrations only."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line"))


def _quote(s: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in s)
