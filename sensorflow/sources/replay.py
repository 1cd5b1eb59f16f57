"""A restartable stream source that replays a stored topic log, partition by partition.

The log is written by :func:`stage_topic_log`. Each call adds a folder with
a sub-folder per topic partition (``kafka_partition=N``) and Parquet files of
successive offsets; readers see it once it is complete. The log may lie in
any file system that pyarrow opens. The stream reader behaves like a topic
consumer:

* offsets are ``{partition: next offset}``; the initial offset is each
  partition's lowest stored offset, so a new query reads from the oldest
  message;
* ``latestOffset`` reads only Parquet footers (row-group statistics of
  ``kafka_offset``), each once, and finds messages appended to the log
  since the last micro-batch. ``endingOffsets`` keeps later messages for
  another run;
* every micro-batch becomes one task per partition (more for large ranges),
  and each task reads its offset range with pyarrow on an executor;
* the checkpoint stores the offsets, so a restarted query resumes exactly
  where the last committed batch ended: no message is lost or repeated.

Register it once per session with :func:`register_replay_source` and read
it with ``spark.readStream.format("topic_replay").option("path", log)``.
"""

from __future__ import annotations

import functools
import json
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

FORMAT = "topic_replay"
TOPIC_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
])
_PREFIX = "kafka_partition="
_BATCH = 10_000


def stage_topic_log(messages: DataFrame, path: str) -> None:
    """Add topic messages to a replay log, all at once: a folder per partition, each file a range of offsets."""
    order = ("kafka_partition", "kafka_offset")
    (messages.select(*[f.name for f in TOPIC_SCHEMA.fields])
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("kafka_partition").parquet(f"{path}/added-{uuid.uuid4().hex}"))


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _partition_files(root: str) -> dict[int, list[str]]:
    """Files of each topic partition in completely written folders, as URIs or paths like ``root``."""
    store, folder = opened(root)
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
    inside = [info.path[len(folder):].strip("/").split("/") for info in found]
    complete = {parts[0] for parts in inside if parts[1:] == ["_SUCCESS"]}
    out: dict[int, list[str]] = {}
    for parts in inside:
        if len(parts) == 3 and parts[0] in complete and parts[1].startswith(_PREFIX) and parts[2].endswith(".parquet") and parts[2][0] not in "._":
            out.setdefault(int(parts[1][len(_PREFIX):]), []).append("/".join([root.rstrip("/"), *parts]))
    return {p: sorted(files) for p, files in out.items()}


@functools.lru_cache(maxsize=1 << 20)
def _file_bounds(path: str) -> tuple[int, int] | None:
    """Lowest offset and highest + 1 in one file, from its footer statistics only. Files never change."""
    import pyarrow.parquet as pq

    store, name = opened(path)
    with store.open_input_file(name) as file:
        meta = pq.ParquetFile(file).metadata
    col = meta.schema.names.index("kafka_offset")
    lo, hi = None, None
    for g in range(meta.num_row_groups):
        stats = meta.row_group(g).column(col).statistics
        if stats is None or not stats.has_min_max:
            return (-(1 << 63), (1 << 63) - 1)
        lo = stats.min if lo is None else min(lo, stats.min)
        hi = stats.max if hi is None else max(hi, stats.max)
    return None if lo is None else (int(lo), int(hi) + 1)


def _offset_bounds(files: list[str]) -> tuple[int, int] | None:
    """Lowest offset and highest + 1 over the files."""
    bounds = [b for b in (_file_bounds(f) for f in files) if b]
    if not bounds:
        return None
    return min(b[0] for b in bounds), max(b[1] for b in bounds)


class OffsetRange(InputPartition):
    """Offsets ``[start, end)`` of one topic partition."""

    def __init__(self, partition: int, start: int, end: int, files: list[str]):
        super().__init__((partition, start, end))
        self.partition = partition
        self.start = start
        self.end = end
        self.files = files


class ReplayStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.max_offsets_per_task = int(options.get("maxOffsetsPerTask", "1000000"))
        self.starting = json.loads(options["startingOffsets"]) if options.get("startingOffsets") else None
        self.ending = json.loads(options.get("endingOffsets") or "{}")

    def _bounds(self) -> dict[str, tuple[int, int]]:
        out = {}
        for p, files in _partition_files(self.path).items():
            b = _offset_bounds(files)
            if b:
                out[str(p)] = b
        return out

    def initialOffset(self) -> dict:
        """Each partition's oldest stored offset, or the given starting offset when there is one."""
        bounds = self._bounds()
        if self.starting is not None:
            return {p: int(self.starting.get(p, hi)) for p, (_, hi) in bounds.items()}
        return {p: lo for p, (lo, _) in bounds.items()}

    def latestOffset(self) -> dict:
        """The end of each partition, or the given ending offset if that comes first."""
        return {p: max(lo, min(hi, int(self.ending.get(p, hi)))) for p, (lo, hi) in self._bounds().items()}

    def partitions(self, start: dict, end: dict):
        """One task per partition and range of at most ``maxOffsetsPerTask`` offsets.

        Each task gets only the files whose footer statistics overlap its range.
        """
        files = _partition_files(self.path)
        bounds = self._bounds()
        out = []
        for p, stop in sorted(end.items(), key=lambda kv: int(kv[0])):
            begin = start.get(p, bounds.get(p, (stop, stop))[0])
            step = self.max_offsets_per_task
            ranged = [(f, _file_bounds(f)) for f in files.get(int(p), [])]
            for lo in range(begin, stop, step):
                hi = min(stop, lo + step)
                overlap = [f for f, b in ranged if b and b[0] < hi and b[1] > lo]
                out.append(OffsetRange(int(p), lo, hi, overlap))
        return out

    def read(self, partition: OffsetRange):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        # Batch by batch, as files and ranges may be large. Files hold their messages in order of offset.
        for f in partition.files:
            store, name = opened(f)
            with store.open_input_file(name) as file:
                stored = pq.ParquetFile(file, buffer_size=1 << 20)
                for rows in stored.iter_batches(_BATCH, columns=["kafka_offset", "arrival_ts", "msg_key", "value"]):
                    offset = rows.column("kafka_offset")
                    rows = rows.filter(pc.and_(pc.greater_equal(offset, partition.start), pc.less(offset, partition.end)))
                    if rows.num_rows == 0:
                        continue
                    yield pa.record_batch([
                        pa.array([partition.partition] * rows.num_rows, pa.int32()), rows.column("kafka_offset").cast(pa.int64()),
                        rows.column("arrival_ts").cast(pa.timestamp("us", tz="UTC")),
                        rows.column("msg_key").cast(pa.string()), rows.column("value").cast(pa.string())],
                        names=[f.name for f in TOPIC_SCHEMA.fields])

    def commit(self, end: dict) -> None:
        pass


class ReplaySource(DataSource):
    """Stream source over a replay log staged by :func:`stage_topic_log`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return TOPIC_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ReplayStreamReader(self.options)


def register_replay_source(spark: SparkSession) -> None:
    spark.dataSource.register(ReplaySource)


def read_replay(spark: SparkSession, log_path: str, max_offsets_per_task: int = 1_000_000,
                starting_offsets: dict | None = None, ending_offsets: dict | None = None) -> DataFrame:
    """The replay log as a streaming DataFrame with the topic's columns.

    ``starting_offsets`` maps partition numbers to the first offset to read
    (a partition left out starts at its end); by default every partition
    starts at its oldest stored message. ``ending_offsets`` maps partition
    numbers to the first offset to leave for a later run.
    """
    register_replay_source(spark)
    reader = (spark.readStream.format(FORMAT).option("path", log_path)
              .option("maxOffsetsPerTask", str(max_offsets_per_task)))
    for name, offsets in (("startingOffsets", starting_offsets), ("endingOffsets", ending_offsets)):
        if offsets is not None:
            reader = reader.option(name, json.dumps({str(k): int(v) for k, v in offsets.items()}))
    return reader.load()
