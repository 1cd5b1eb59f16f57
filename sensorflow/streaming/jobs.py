"""End-to-end stream jobs: a source, the library's operators, and replay-safe sinks.

Every job takes its streaming source DataFrame, its sinks and a checkpoint
folder as arguments and returns the started ``StreamingQuery``. With
``available_now=True`` the query processes what is present and stops by
itself; otherwise it runs every ``trigger_interval``. Restarting with the
same checkpoint resumes after the last committed micro-batch; sinks are
written so that a replayed batch leaves the same result.

Rows that do not parse are written, raw, to a quarantine table; its row
count is the number of rejected inputs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from sensorflow.functions.parsing import event_time
from sensorflow.functions.render import double_text, reading_text
from sensorflow.operators import routing, windows
from sensorflow.operators.readings import (
    ARRIVAL_ORDER, READ_ORDER, invalid_feed_messages, invalid_file_lines, parse_feed, parse_file_lines,
)
from sensorflow.operators.words import word_tokens
from sensorflow.sinks.stores import document_id, index_documents, write_hash
from sensorflow.sinks.tables import AppendTable, SnapshotTable
from sensorflow.streaming.processors import RUNNING_COUNT_OUTPUT, RunningWordCount

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, available_now: bool, trigger_interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE_CONF, None) != ROCKSDB:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def replay_topic(messages: DataFrame, sink: AppendTable, checkpoint: str, available_now: bool = True,
                 trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Copy topic messages, as delivered, into ``sink``; restarts resume from the checkpoint."""
    sink = sink.bound(checkpoint)
    return _start(messages.writeStream.foreachBatch(lambda b, i: sink.write_batch(b, i)), checkpoint,
                  available_now, trigger_interval)


def ingest_topic(messages: DataFrame, readings: AppendTable, quarantine: AppendTable, checkpoint: str,
                 available_now: bool = True, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Parse topic messages; append valid readings and quarantine the rest, per micro-batch."""
    readings, quarantine = readings.bound(checkpoint), quarantine.bound(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist()
        readings.write_batch(parsed.where("valid").select(
            "kafka_partition", "kafka_offset", "arrival_ts", "id", "ts_ms",
            event_time().alias("event_time"), "temperature"), batch_id)
        quarantine.write_batch(parsed.where(~F.col("valid")).select(*batch.columns), batch_id)
        parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(each), checkpoint, available_now, trigger_interval)


def route_by_threshold(messages: DataFrame, high: AppendTable, low: AppendTable, quarantine: AppendTable,
                       checkpoint: str, threshold: float = 30.0, available_now: bool = True,
                       trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Valid readings above ``threshold`` to one sink, the others to a second sink."""
    high, low, quarantine = high.bound(checkpoint), low.bound(checkpoint), quarantine.bound(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist()
        tagged = routing.tag_by_threshold(parsed.where("valid"), threshold).select(
            "kafka_partition", "kafka_offset", "id", "ts_ms", "temperature", "tag")
        high.write_batch(tagged.where(F.col("tag") == routing.HIGH), batch_id)
        low.write_batch(tagged.where(F.col("tag") == routing.LOW), batch_id)
        quarantine.write_batch(parsed.where(~F.col("valid")).select(*batch.columns), batch_id)
        parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(each), checkpoint, available_now, trigger_interval)


def reformat_to_topic(messages: DataFrame, publish: Callable[[DataFrame, int], None], quarantine: AppendTable,
                      checkpoint: str, available_now: bool = True,
                      trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Render valid readings as ``SensorReading(...)`` payloads and hand each batch to ``publish``.

    ``publish(df, batch_id)`` receives ``kafka_partition, kafka_offset,
    value``; for a topic it is ``df.select("value").write.format("kafka")``
    with :func:`sensorflow.sinks.stores.kafka_sink_options`.
    """
    quarantine = quarantine.bound(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist()
        payload = parsed.where("valid").select(
            "kafka_partition", "kafka_offset",
            reading_text(F.col("id"), F.col("ts_ms"), F.col("temperature")).alias("value"))
        publish(payload, batch_id)
        quarantine.write_batch(parsed.where(~F.col("valid")).select(*batch.columns), batch_id)
        parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(each), checkpoint, available_now, trigger_interval)


def _latest_per_id(readings: DataFrame, order, fields) -> DataFrame:
    last = F.max_by(F.struct(*fields), F.struct(*order))
    return readings.groupBy("id").agg(last.alias("_last")).select("id", *[F.col(f"_last.{f}").alias(f) for f in fields])


def _valid_feed(messages: DataFrame) -> DataFrame:
    return parse_feed(messages).where("valid")


def latest_state(messages: DataFrame, table: SnapshotTable, checkpoint: str, available_now: bool = True,
                 trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Keep each sensor's last arrived reading in ``table`` (``ts_ms``, ``temperature``, ``arrival_ts``).

    A streaming ``max_by`` over arrival order in update mode keeps one state
    row per id across batches and restarts; each batch upserts the changed ids.
    """
    latest = _latest_per_id(_valid_feed(messages), ARRIVAL_ORDER, ("ts_ms", "temperature", "arrival_ts"))

    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch, batch_id)

    return _start(latest.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now,
                  trigger_interval)


def upsert_store_from_topic(messages: DataFrame, table: SnapshotTable, checkpoint: str,
                            available_now: bool = True, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Stream the topic into the ``sensor`` table: one set-based upsert per micro-batch."""
    latest = _latest_per_id(_valid_feed(messages), ARRIVAL_ORDER, ("temperature",))

    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch, batch_id)

    return _start(latest.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now,
                  trigger_interval)


class Queries:
    """Several streaming queries of one job, awaited and stopped together."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def quarantine_messages(messages: DataFrame, quarantine: AppendTable, checkpoint: str,
                        available_now: bool = True, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Append every message that is not a valid reading, raw, to ``quarantine``."""
    quarantine = quarantine.bound(checkpoint)
    invalid = invalid_feed_messages(messages)
    return _start(invalid.writeStream.foreachBatch(lambda b, i: quarantine.write_batch(b, i)), checkpoint,
                  available_now, trigger_interval)


def hash_store(messages: DataFrame, client_factory: Callable, quarantine: AppendTable, checkpoint: str,
               hash_name: str = "sensor_temperature", available_now: bool = True,
               trigger_interval: str = "10 seconds") -> Queries:
    """Keep hash ``hash_name``: id to the temperature of its last arrived reading.

    Each batch writes only the ids whose last reading changed, one field
    per id; a second query quarantines messages that do not parse.
    """
    latest = _latest_per_id(_valid_feed(messages), ARRIVAL_ORDER, ("temperature",))

    def each(batch: DataFrame, batch_id: int) -> None:
        fields = batch.select(F.col("id").alias("field"), double_text("temperature").alias("value"))
        write_hash(fields, client_factory, hash_name)

    main = _start(latest.writeStream.outputMode("update").foreachBatch(each), checkpoint + "/hash",
                  available_now, trigger_interval)
    side = quarantine_messages(messages, quarantine, checkpoint + "/quarantine", available_now, trigger_interval)
    return Queries(main, side)


def quarantine_lines(lines: DataFrame, quarantine: AppendTable, checkpoint: str, available_now: bool = True,
                     trigger_interval: str = "1 minute") -> StreamingQuery:
    """Append every file line that is not a valid reading to ``quarantine``: headers, blank and bad lines."""
    quarantine = quarantine.bound(checkpoint)
    return _start(invalid_file_lines(lines).writeStream.foreachBatch(lambda b, i: quarantine.write_batch(b, i)), checkpoint,
                  available_now, trigger_interval)


def ingest_files(lines: DataFrame, readings: AppendTable, quarantine: AppendTable, checkpoint: str,
                 available_now: bool = True, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Parse streamed file lines (``path, line_no, line``); append valid readings, quarantine bad lines.

    Blank lines are skipped; header and malformed lines are quarantined. A line that a batch brings twice counts once.
    """
    readings, quarantine = readings.bound(checkpoint), quarantine.bound(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_file_lines(batch).dropDuplicates(["path", "line_no", "line"]).persist()
        readings.write_batch(parsed.where("valid").select("path", "line_no", "id", "ts_ms", "temperature"),
                             batch_id)
        blank = F.length(F.trim(F.regexp_replace("line", "[\\r\\ufeff]", ""))) == 0
        quarantine.write_batch(parsed.where(~F.col("valid") & ~blank).select(*batch.columns), batch_id)
        parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(each), checkpoint, available_now, trigger_interval)


def upsert_store_from_files(lines: DataFrame, table: SnapshotTable, quarantine: AppendTable, checkpoint: str,
                            available_now: bool = True, trigger_interval: str = "1 minute") -> Queries:
    """Upsert the last reading per id in read order into the ``sensor`` table, once per batch.

    A second query quarantines the lines that are no readings.
    """
    valid = parse_file_lines(lines).where("valid")
    latest = _latest_per_id(valid, READ_ORDER, ("temperature",))

    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch, batch_id)

    main = _start(latest.writeStream.outputMode("update").foreachBatch(each), checkpoint + "/table", available_now,
                  trigger_interval)
    return Queries(main, quarantine_lines(lines, quarantine, checkpoint + "/quarantine", available_now, trigger_interval))


def index_file_readings(lines: DataFrame, client_factory: Callable, quarantine: AppendTable, checkpoint: str,
                        index: str = "sensor", doc_type: str = "_doc", available_now: bool = True,
                        trigger_interval: str = "1 minute") -> Queries:
    """One document per valid file line (``id``, ``ts``, ``temp`` as text), id from path and line; others are quarantined."""

    def each(batch: DataFrame, batch_id: int) -> None:
        # A line that is stored in several versions gives one document, that of the greatest text.
        last = F.max_by(F.struct("id", "timestamp", "temperature"), "line").alias("last")
        valid = parse_file_lines(batch).where("valid").groupBy("path", "line_no").agg(last).select("path", "line_no", "last.*")
        docs = valid.select(document_id(F.col("path"), F.col("line_no")).alias("doc_id"), "id",
                            F.col("timestamp").cast("string").alias("ts"),
                            double_text("temperature").alias("temp"))
        index_documents(docs, client_factory, index, doc_type)

    main = _start(lines.writeStream.foreachBatch(each), checkpoint + "/index", available_now, trigger_interval)
    return Queries(main, quarantine_lines(lines, quarantine, checkpoint + "/quarantine", available_now, trigger_interval))


def running_word_count(lines: DataFrame, output: AppendTable, checkpoint: str, available_now: bool = True,
                       trigger_interval: str = "1 minute") -> StreamingQuery:
    """Every token with its word's count so far, numbered across batches by a stateful processor."""
    output = output.bound(checkpoint)
    _use_rocksdb(lines.sparkSession)
    counted = word_tokens(lines).groupBy("word").transformWithStateInPandas(
        RunningWordCount(), outputStructType=RUNNING_COUNT_OUTPUT, outputMode="Append", timeMode="None")
    return _start(counted.writeStream.foreachBatch(lambda b, i: output.write_batch(b, i)), checkpoint,
                  available_now, trigger_interval)


def minute_stats(messages: DataFrame, output: AppendTable, checkpoint: str, delay: str = "10 minutes",
                 available_now: bool = True, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Per sensor 1-minute statistics, each window appended once after the watermark passes it.

    Rows for windows that had already closed are dropped by Spark;
    :class:`DroppedRows` counts them.
    """
    output = output.bound(checkpoint)
    readings = _valid_feed(messages).withColumn("event_time", event_time())
    stats = windows.minute_stats(readings.withWatermark("event_time", delay), "1 minute")
    return _start(stats.writeStream.outputMode("append").foreachBatch(lambda b, i: output.write_batch(b, i)),
                  checkpoint, available_now, trigger_interval)


def arrival_windows(messages: DataFrame, tumbling: AppendTable, sliding: AppendTable, checkpoint: str, stamp_arrival: bool = False,
                    delay: str = "1 second", available_now: bool = False, trigger_interval: str = "5 seconds") -> Queries:
    """Per sensor, 5 s windows by time of arrival, and 5 s windows every 3 s; each is appended once, when it has passed.

    A window ends when any message, valid or not, arrives ``delay`` after it. Messages may come out of order by as
    much. With ``stamp_arrival`` the arrival time is that of the micro-batch that takes a message in, which stays the
    same if the batch is repeated; without, it is the topic's own. Outputs are those of
    :func:`sensorflow.operators.windows.processing_time_min` and :func:`sensorflow.operators.windows.sliding_min`.
    """
    if stamp_arrival:
        messages = messages.withColumn("arrival_ts", F.current_timestamp())
    # Messages that are no readings have no id. Their windows are removed when written: a filter in the plan would keep them from the watermark.
    readings = parse_feed(messages).select(F.when(F.col("valid"), F.col("id")).alias("id"), "ts_ms", "temperature", *ARRIVAL_ORDER)
    readings = readings.withWatermark("arrival_ts", delay)

    def write(found: DataFrame, sink: AppendTable, name: str) -> StreamingQuery:
        sink = sink.bound(f"{checkpoint}/{name}")
        writer = found.writeStream.outputMode("append").foreachBatch(lambda b, i: sink.write_batch(b.where("id IS NOT NULL"), i))
        return _start(writer, f"{checkpoint}/{name}", available_now, trigger_interval)

    return Queries(write(windows.processing_time_min(readings), tumbling, "tumbling"), write(windows.sliding_min(readings), sliding, "sliding"))


class DroppedRows(StreamingQueryListener):
    """Counts the rows that each query's stateful steps dropped as too late, from the time it is added.

    Add it with ``spark.streams.addListener``. ``rows`` maps query ids to
    counts. Rows of one window that a task had combined before count once.
    """

    def __init__(self) -> None:
        self.rows: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.rows[str(event.progress.id)] += sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def _alert_stream(messages: DataFrame, processor, output_schema: str, sink: AppendTable, quarantine: AppendTable,
                  checkpoint: str, delay: str, available_now: bool, trigger_interval: str) -> Queries:
    sink = sink.bound(checkpoint)
    _use_rocksdb(messages.sparkSession)
    readings = (_valid_feed(messages).withColumn("event_time", event_time())
                .withWatermark("event_time", delay))
    alerts = readings.groupBy("id").transformWithStateInPandas(
        processor, outputStructType=output_schema, outputMode="Append", timeMode="EventTime")
    main = _start(alerts.writeStream.foreachBatch(lambda b, i: sink.write_batch(b, i)), checkpoint + "/alerts",
                  available_now, trigger_interval)
    side = quarantine_messages(messages, quarantine, checkpoint + "/quarantine", available_now, trigger_interval)
    return Queries(main, side)


def rising_alerts(messages: DataFrame, sink: AppendTable, quarantine: AppendTable, checkpoint: str,
                  interval_ms: int = 120_000, delay: str = "12 hours", available_now: bool = True,
                  trigger_interval: str = "10 seconds") -> Queries:
    """Rising-temperature alerts as a stream, with per-sensor state and event-time timers.

    Readings wait until the watermark (highest event time minus ``delay``)
    passes them, so alerts match the batch rule for every reading that was
    not later than ``delay``; each alert is emitted once, also across restarts.
    """
    from sensorflow.streaming.processors import RISING_OUTPUT, RisingAlerts
    return _alert_stream(messages, RisingAlerts(interval_ms), RISING_OUTPUT, sink, quarantine, checkpoint, delay,
                         available_now, trigger_interval)


def silence_alerts(messages: DataFrame, sink: AppendTable, quarantine: AppendTable, checkpoint: str,
                   interval_ms: int = 120_000, delay: str = "12 hours", repeat: bool = True,
                   available_now: bool = True, trigger_interval: str = "10 seconds") -> Queries:
    """Silence alerts as a stream: every ``interval_ms`` of event-time silence, with the last reading.

    A silent sensor still alerts as long as other sensors move the watermark.
    """
    from sensorflow.streaming.processors import SILENCE_OUTPUT, SilenceAlerts
    return _alert_stream(messages, SilenceAlerts(interval_ms, repeat), SILENCE_OUTPUT, sink, quarantine, checkpoint,
                         delay, available_now, trigger_interval)


def silence_by_clock(messages: DataFrame, sink: AppendTable, checkpoint: str, interval_ms: int = 120_000, replayed: bool = False,
                     available_now: bool = False, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Alert when a sensor has sent nothing for ``interval_ms`` by the clock, and after each further interval.

    The clock runs on when the whole topic is dead: alerts need no message from any sensor. With ``replayed``
    the clock is instead the arrival time of the messages, of whatever kind, less a second; they must come in
    that order but for less than a second. Alerts: ``id, alert_ts, last_arrival, last_ts_ms, last_temperature``.
    """
    from sensorflow.streaming.processors import CLOCK_SILENCE_OUTPUT, SilenceByClock, ends_of_pauses
    sink = sink.bound(checkpoint)
    _use_rocksdb(messages.sparkSession)
    # Invalid messages move the clock too. They are spread over a few keys that no sensor has.
    no_sensor = F.concat(F.lit("\0"), F.pmod("kafka_offset", F.lit(64)).cast("string"))
    parsed = parse_feed(messages).select(
        F.when(F.col("valid"), F.col("id")).otherwise(no_sensor).alias("id"), "arrival_ts", F.unix_micros("arrival_ts").alias("arrival_us"),
        "kafka_partition", "kafka_offset", "valid", F.coalesce("ts_ms", F.lit(0)).alias("ts_ms"), "temperature")
    parsed = parsed.mapInPandas(ends_of_pauses(interval_ms), parsed.schema)
    if replayed:
        parsed = parsed.withWatermark("arrival_ts", "1 second")
    alerts = parsed.groupBy("id").transformWithStateInPandas(
        SilenceByClock(interval_ms, not replayed), outputStructType=CLOCK_SILENCE_OUTPUT, outputMode="Append",
        timeMode="EventTime" if replayed else "ProcessingTime")
    due = F.explode(F.sequence("first_us", "until_us", F.lit(1000 * interval_ms).cast("long")))
    alerts = alerts.withColumn("alert_us", due).select(
        "id", F.timestamp_micros("alert_us").alias("alert_ts"), F.timestamp_micros("last_us").alias("last_arrival"), "last_ts_ms", "last_temperature")
    return _start(alerts.writeStream.foreachBatch(lambda b, i: sink.write_batch(b, i)), checkpoint, available_now, trigger_interval)


def record_changes(messages: DataFrame, changes: AppendTable, checkpoint: str, available_now: bool = True,
                   trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Append what the topic sets in the ``sensor`` table and when, for :func:`sensorflow.operators.store.value_history`."""
    changes = changes.bound(checkpoint)
    valid = _valid_feed(messages).select("id", "temperature", *ARRIVAL_ORDER)
    return _start(valid.writeStream.foreachBatch(lambda b, i: changes.write_batch(b, i)), checkpoint, available_now, trigger_interval)


def consume_as_group(messages: DataFrame, group: str, sink: AppendTable, commits: AppendTable, checkpoint: str,
                     available_now: bool = True, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Deliver messages to ``sink`` and record the group's processed offsets in ``commits``.

    After each micro-batch one commit row per partition, ``(group_id,
    kafka_partition, committed_offset, commit_ts)``, says which offset the
    group reads next; the rows have the shape of the consumer-offset log,
    so :func:`sensorflow.operators.offsets.resume_positions` restarts the
    group from them. Start the stream with those positions as its
    starting offsets (``startingOffsets`` of the Kafka source, or
    :func:`sensorflow.sources.replay.read_replay`).
    """
    sink, commits = sink.bound(checkpoint), commits.bound(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sink.write_batch(batch, batch_id)
        done = batch.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
        commits.write_batch(done.select(F.lit(group).alias("group_id"), "kafka_partition", "committed_offset",
                                        F.current_timestamp().alias("commit_ts")), batch_id)
        batch.unpersist()

    return _start(messages.writeStream.foreachBatch(each), checkpoint, available_now, trigger_interval)


# A line with this key and a far-future time marks the end of a bounded
# input: it moves the watermark past every open window, and its own window
# is removed from the output. Spark applies a new watermark from the next
# micro-batch on, so the marker is delivered in two successive batches (two
# files, or two messages): the first raises the watermark, the second makes
# every remaining window final.
END_KEY = "~end~"
END_MS = 253_402_300_799_000
LAST_MS = END_MS + 999


def end_of_input_line(feed: str) -> str:
    """The end-of-input marker line for a socket feed (``ticks``, ``letters`` or ``probes``).

    Append it in two successive micro-batches to flush every open window.
    """
    return {"ticks": f"{END_KEY}-{END_MS}", "letters": f"{END_KEY}_{END_MS}",
            "probes": f"{END_KEY}_{END_MS}_0"}[feed]


def _without_marker(sink: AppendTable, key: str):
    """Batch writer that drops the end-of-input marker's own window.

    The marker is removed here, after the aggregation: a filter in the
    streaming plan would be pushed below the watermark and the marker would
    never move it.
    """
    return lambda b, i: sink.write_batch(b.where(F.col(key) != END_KEY), i)


def _event_windows(rows: DataFrame, key: str, size: str, delay: str, aggs, session_gap: str | None = None):
    timed = rows.withColumn("event_time", event_time()).withWatermark("event_time", delay)
    w = F.session_window("event_time", session_gap) if session_gap else F.window("event_time", size)
    out = timed.groupBy(key, w.alias("_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (key, "_w")]
    return out.select(key, F.unix_millis("_w.start").alias("window_start"),
                      F.unix_millis("_w.end").alias("window_end"), *rest)


def letter_window_counts(lines: DataFrame, sink: AppendTable, quarantine: AppendTable, checkpoint: str,
                         size: str = "5 seconds", delay: str = "1 second", available_now: bool = True,
                         trigger_interval: str = "5 seconds") -> Queries:
    """Events per letter and window; the source stamps each line and declares a watermark ``delay`` behind.

    Each window is appended once, when the watermark passes its end.
    """
    from sensorflow.functions.parsing import with_letter_columns
    sink = sink.bound(checkpoint)
    letters = with_letter_columns(lines.where(F.col("feed") == "letters"))
    counts = _event_windows(letters.where("valid"), "key", size, delay, [F.count(F.lit(1)).alias("events")])
    main = _start(counts.writeStream.outputMode("append").foreachBatch(_without_marker(sink, "key")),
                  checkpoint + "/windows", available_now, trigger_interval)
    bad = letters.where(~F.col("valid")).select(*lines.columns)
    side = _start(bad.writeStream.foreachBatch(lambda b, i: quarantine.bound(checkpoint).write_batch(b, i)),
                  checkpoint + "/quarantine", available_now, trigger_interval)
    return Queries(main, side)


def tick_window_sums(lines: DataFrame, sink: AppendTable, quarantine: AppendTable, checkpoint: str,
                     size: str = "5 seconds", delay: str = "60 seconds", available_now: bool = True,
                     trigger_interval: str = "5 seconds") -> Queries:
    """Per key and window, sum and count of tick times under a ``delay`` watermark; late rows dropped."""
    from sensorflow.functions.parsing import with_tick_columns
    sink = sink.bound(checkpoint)
    ticks = with_tick_columns(lines.where(F.col("feed") == "ticks"))
    sums = _event_windows(ticks.where("valid"), "key", size, delay,
                          [F.sum("ts_ms").alias("ts_sum"), F.count(F.lit(1)).alias("rows")])
    main = _start(sums.writeStream.outputMode("append").foreachBatch(_without_marker(sink, "key")),
                  checkpoint + "/windows", available_now, trigger_interval)
    bad = ticks.where(~F.col("valid") & (F.length("line") > 0)).select(*lines.columns)
    side = _start(bad.writeStream.foreachBatch(lambda b, i: quarantine.bound(checkpoint).write_batch(b, i)),
                  checkpoint + "/quarantine", available_now, trigger_interval)
    return Queries(main, side)


def marker_window_sums(lines: DataFrame, sink: AppendTable, checkpoint: str, marker: str = "A", size: str = "5 seconds",
                       delay: str = "1 second", available_now: bool = True, trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Per key and window, sum and count of tick times, where only lines of the ``marker`` key move the watermark.

    The watermark is the markers' highest time less ``delay``, so a stray time of another key closes no window.
    Each window is appended once; lines of windows that were closed before are dropped.
    """
    from sensorflow.functions.parsing import with_tick_columns
    sink = sink.bound(checkpoint)
    ticks = with_tick_columns(lines.where(F.col("feed") == "ticks")).where(F.col("valid") & (F.col("ts_ms") <= LAST_MS))
    ticks = ticks.select("key", "ts_ms", event_time().alias("event_time"))
    timed = ticks.where(F.col("key") == marker).withWatermark("event_time", delay).unionByName(ticks.where(F.col("key") != marker))
    sums = timed.groupBy("key", F.window("event_time", size).alias("w")).agg(F.sum("ts_ms").alias("ts_sum"), F.count(F.lit(1)).alias("lines"))
    sums = sums.select("key", F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"), "ts_sum", "lines")
    return _start(sums.writeStream.outputMode("append").foreachBatch(lambda b, i: sink.write_batch(b, i)), checkpoint, available_now, trigger_interval)


def probe_sessions(lines: DataFrame, sink: AppendTable, quarantine: AppendTable, checkpoint: str,
                   gap: str = "500 milliseconds", delay: str = "10 seconds", available_now: bool = True,
                   trigger_interval: str = "5 seconds") -> Queries:
    """Per probe, event-time sessions: readings, first time + readings - 1, temperature sum.

    ``delay`` should exceed the largest lateness so that no reading is dropped.
    """
    from sensorflow.functions.parsing import with_probe_columns
    sink = sink.bound(checkpoint)
    probes = with_probe_columns(lines.where(F.col("feed") == "probes"))
    sessions = _event_windows(probes.where("valid"), "id", "", delay,
                              [F.count(F.lit(1)).alias("readings"), F.min("ts_ms").alias("_first"),
                               F.sum("temperature").alias("temperature_sum")], session_gap=gap)
    sessions = sessions.select("id", F.col("window_start").alias("session_start"),
                               F.col("window_end").alias("session_end"), "readings",
                               (F.col("_first") + F.col("readings") - 1).alias("ts_value"), "temperature_sum")
    main = _start(sessions.writeStream.outputMode("append").foreachBatch(_without_marker(sink, "id")),
                  checkpoint + "/sessions", available_now, trigger_interval)
    bad = probes.where(~F.col("valid")).select(*lines.columns)
    side = _start(bad.writeStream.foreachBatch(lambda b, i: quarantine.bound(checkpoint).write_batch(b, i)),
                  checkpoint + "/quarantine", available_now, trigger_interval)
    return Queries(main, side)


def arrival_order_fold(readings: DataFrame, kind: str, order, sink: AppendTable, checkpoint: str,
                       size: int = 5, slide: int = 2, available_now: bool = True,
                       trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Run one per-key arrival-order fold (see ``processors.ArrivalOrderFold``) as a stream."""
    from sensorflow.streaming.processors import FOLD_OUTPUTS, ArrivalOrderFold
    _use_rocksdb(readings.sparkSession)
    sink = sink.bound(checkpoint)
    folded = readings.groupBy("id").transformWithStateInPandas(
        ArrivalOrderFold(kind, list(order), size, slide), outputStructType=FOLD_OUTPUTS[kind],
        outputMode="Append", timeMode="None")
    return _start(folded.writeStream.foreachBatch(lambda b, i: sink.write_batch(b, i)), checkpoint,
                  available_now, trigger_interval)


def rising_timer_program(messages: DataFrame, sink: AppendTable, quarantine: AppendTable, checkpoint: str,
                         interval_ms: int = 120_000, delay: str = "12 hours", available_now: bool = True,
                         trigger_interval: str = "10 seconds") -> Queries:
    """The literal rising-temperature timer program as a stream (see ``RisingTimerProgram``)."""
    from sensorflow.streaming.processors import TIMER_PROGRAM_OUTPUT, RisingTimerProgram
    return _alert_stream(messages, RisingTimerProgram(interval_ms), TIMER_PROGRAM_OUTPUT, sink, quarantine,
                         checkpoint, delay, available_now, trigger_interval)
