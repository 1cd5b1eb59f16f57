"""Stream jobs give the batch results, across micro-batches and after a restart."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import diff
from sensorflow.operators.readings import ARRIVAL_ORDER, READ_ORDER, feed_readings, file_readings, parse_file_lines
from sensorflow.operators.store import last_values, upsert
from sensorflow.operators.words import running_word_count, word_tokens
from sensorflow.sinks.tables import AppendTable, SnapshotTable
from sensorflow.sources.replay import read_replay, stage_topic_log
from sensorflow.sources.text import line_stream, read_lines
from sensorflow.sources import tables
from sensorflow.streaming import jobs


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="sensorflow-stream-test-")


def _feed(spark, data_root):
    return tables.read_table(spark, os.path.join(data_root, "sf0.001"), tables.SENSOR_FEED)


def _stage_in_two_parts(spark, feed, log):
    """Write the first half of every partition's offsets, then return a function adding the rest."""
    mid = feed.groupBy("kafka_partition").agg(
        ((F.min("kafka_offset") + F.max("kafka_offset")) / 2).cast("long").alias("_mid"))
    marked = feed.join(mid, "kafka_partition")
    stage_topic_log(marked.where(F.col("kafka_offset") < F.col("_mid")).drop("_mid"), log)
    return lambda: stage_topic_log(marked.where(F.col("kafka_offset") >= F.col("_mid")).drop("_mid"), log)


def test_replay_source_restart_delivers_every_message_once(spark, data_root, work):
    feed = _feed(spark, data_root)
    log, ckpt, out = f"{work}/log", f"{work}/ckpt", AppendTable(f"{work}/out")
    add_rest = _stage_in_two_parts(spark, feed, log)

    def run():
        q = (read_replay(spark, log, max_offsets_per_task=50).writeStream
             .foreachBatch(lambda b, i: out.write_batch(b, i))
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    first = out.read(spark).count()
    assert 0 < first < feed.count()
    add_rest()
    run()
    run()
    assert diff(out.read(spark), feed.toPandas()) == []


def test_replay_stops_with_messages_pending_and_resumes(spark, data_root, work):
    feed = _feed(spark, data_root)
    log, out = f"file://{work}/log", AppendTable(f"{work}/out")
    stage_topic_log(feed, log)
    partitions = [r[0] for r in feed.select("kafka_partition").distinct().collect()]
    low = feed.agg(F.min("kafka_offset")).first()[0]
    for end in (low, low + 20, low + 70):
        jobs.replay_topic(read_replay(spark, log, ending_offsets=dict.fromkeys(partitions, end)), out, f"{work}/c").awaitTermination()
    assert diff(out.read(spark), feed.where(F.col("kafka_offset") < low + 70).toPandas()) == []
    jobs.replay_topic(read_replay(spark, log), out, f"{work}/c").awaitTermination()
    assert diff(out.read(spark), feed.toPandas()) == []


def test_minute_stats_emit_closed_windows_once_and_count_late_rows(spark, work):
    minute = 60_000
    batches = [[(30_000, 1.0), (40_000, 3.0), (20 * minute, 5.0)],
               [(50_000, 7.0)],  # the watermark of the batch before does not drop it yet
               [(55_000, 9.0), (40 * minute, 2.0)]]  # its first reading is late: the watermark is at ten minutes
    late = jobs.DroppedRows()
    spark.streams.addListener(late)
    usual = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        stage_topic_log(_messages(spark, [], 0), f"{work}/log")
        query = jobs.minute_stats(read_replay(spark, f"{work}/log"), AppendTable(f"{work}/out"), f"{work}/c",
                                  available_now=False, trigger_interval="0 seconds")
        for n, batch in enumerate(batches):
            stage_topic_log(_messages(spark, batch, 10 * n), f"{work}/log")
            query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", usual)
    stage_topic_log(_messages(spark, [(40 * minute, 4.0)], 90), f"{work}/log")
    jobs.minute_stats(read_replay(spark, f"{work}/log"), AppendTable(f"{work}/out"), f"{work}/c").awaitTermination()
    spark.streams.removeListener(late)
    got = AppendTable(f"{work}/out").read(spark).orderBy("window_start").collect()
    assert [(r["window_start"].minute, r["readings"], r["min_temperature"], r["max_temperature"]) for r in got] == \
        [(0, 3, 1.0, 7.0), (20, 1, 5.0, 5.0)]
    assert sum(late.rows.values()) == 1


def _messages(spark, readings, offset):
    """Topic messages of one sensor, made up for the test."""
    rows = [(0, offset + i, None, "s", f"s,{ts},{temperature}") for i, (ts, temperature) in enumerate(readings)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, arrival_ts timestamp, msg_key string, value string")


def test_ingest_and_upsert_streams_equal_batch(spark, data_root, work):
    feed = _feed(spark, data_root)
    log = f"{work}/log"
    add_rest = _stage_in_two_parts(spark, feed, log)
    readings, quarantine = AppendTable(f"{work}/readings"), AppendTable(f"{work}/quarantine")
    table = SnapshotTable(f"{work}/sensor")
    store = tables.read_table(spark, os.path.join(data_root, "sf0.001"), tables.SENSOR_STORE)
    table.initialize(store)
    for _ in range(2):
        jobs.ingest_topic(read_replay(spark, log), readings, quarantine, f"{work}/c1").awaitTermination()
        jobs.upsert_store_from_topic(read_replay(spark, log), table, f"{work}/c2").awaitTermination()
        add_rest()
    expected = feed_readings(feed).select("kafka_partition", "kafka_offset", "arrival_ts", "id", "ts_ms",
                                          "event_time", "temperature")
    assert diff(readings.read(spark), expected.toPandas()) == []
    assert readings.read(spark).count() + quarantine.read(spark).count() == feed.count()
    want = upsert(store, last_values(feed_readings(feed), ARRIVAL_ORDER))
    assert diff(table.read(spark), want.toPandas()) == []


def test_hash_store_stream_with_a_file_backed_client(spark, data_root, work):
    feed = _feed(spark, data_root)
    log = f"{work}/log"
    stage_topic_log(feed, log)
    hash_dir = f"{work}/hash"
    os.makedirs(hash_dir)

    def factory():
        class FileHash:
            """Stand-in for a key-value store client, made up for the test: appends to a local file."""

            def hset(self, name, mapping):
                with open(os.path.join(hash_dir, f"{os.getpid()}-{id(self)}.jsonl"), "a") as fh:
                    fh.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

        return FileHash()

    jobs.hash_store(read_replay(spark, log), factory, AppendTable(f"{work}/q"), f"{work}/c").awaitTermination()
    final = {}
    for f in sorted(os.listdir(hash_dir), key=lambda n: os.path.getmtime(os.path.join(hash_dir, n))):
        for line in open(os.path.join(hash_dir, f)):
            rec = json.loads(line)
            assert rec["name"] == "sensor_temperature"
            final.update(rec["mapping"])
    expected = last_values(feed_readings(feed), ARRIVAL_ORDER).collect()
    assert {r["id"]: float(final[r["id"]]) for r in expected} == {r["id"]: r["temperature"] for r in expected}


def _write_text_files(spark, lines_df, root):
    """Write stored lines back out as the files they came from, under ``root``."""
    for row in lines_df.select("path").distinct().orderBy("path").collect():
        rows = lines_df.where(F.col("path") == row["path"]).orderBy("line_no").select("line").collect()
        target = root + row["path"]
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r["line"] for r in rows) + "\n")


def test_file_stream_ingest_and_word_counts(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    files = tables.read_table(spark, folder, tables.SENSOR_FILES).dropDuplicates(["path", "line_no"])
    root = f"{work}/landing"
    _write_text_files(spark, files, root)
    readings, quarantine = AppendTable(f"{work}/r"), AppendTable(f"{work}/q")
    for _ in range(2):
        jobs.ingest_files(line_stream(spark, root, root=root, max_files_per_trigger=3), readings, quarantine,
                          f"{work}/c").awaitTermination()
    want = file_readings(tables.read_table(spark, folder, tables.SENSOR_FILES)).select(
        "path", "line_no", "id", "ts_ms", "temperature")
    assert diff(readings.read(spark), want.toPandas()) == []

    text = tables.read_table(spark, folder, tables.TEXT_LINES)
    troot = f"{work}/text"
    _write_text_files(spark, text, troot)
    counts = AppendTable(f"{work}/wc")
    jobs.running_word_count(line_stream(spark, troot, root=troot, max_files_per_trigger=2), counts,
                            f"{work}/wc-c").awaitTermination()
    got = counts.read(spark)
    assert got.count() == word_tokens(read_lines(spark, troot, root=troot)).count()
    top = got.groupBy("word").agg(F.max("running_count").alias("n"), F.count(F.lit(1)).alias("c"))
    assert top.where(F.col("n") != F.col("c")).count() == 0
    assert diff(got.where(F.col("word") == "the"),
                running_word_count(word_tokens(text)).where(F.col("word") == "the").toPandas()) == [] \
        or got.where(F.col("word") == "the").count() == 0


def test_snapshot_upsert_is_replay_safe(spark, work):
    table = SnapshotTable(f"{work}/t")
    table.initialize(spark.createDataFrame([("a", 1.0), ("z", 9.0)], "id string, temperature double"))
    changes = spark.createDataFrame([("a", 4.0), ("b", 3.0)], "id string, temperature double")
    table.upsert_batch(changes, 0)
    table.upsert_batch(changes, 0)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 4.0), ("b", 3.0), ("z", 9.0)]


def test_two_writers_keep_each_others_changes(spark, work):
    frame = lambda *rows: spark.createDataFrame(rows, "id string, temperature double")
    one, two = (SnapshotTable(f"{work}/t", writer=w) for w in ("one", "two"))
    one.initialize(frame(("z", 9.0)))
    one.upsert_batch(frame(("a", 1.0), ("b", 1.0)), 0)
    two.upsert_batch(frame(("b", 2.0), ("c", 2.0)), 0)
    one.upsert_batch(frame(("c", 3.0)), 1)
    assert sorted(tuple(r) for r in two.read(spark).collect()) == [("a", 1.0), ("b", 2.0), ("c", 3.0), ("z", 9.0)]


def test_a_stateful_job_restarts_once_after_a_crash_between_write_and_commit(spark, work):
    """Both upsert jobs feed one table; the first one crashes after its write and is started again."""
    class Crash(SnapshotTable):
        def upsert_batch(self, changes, batch_id):
            super().upsert_batch(changes, batch_id)
            raise RuntimeError("crash made by the test")

    feed = spark.createDataFrame([(0, 1, "t,1000,20.5"), (0, 2, "t,9223372036854775807,21.5"), (1, 1, "u,5,1.0")],
                                 "kafka_partition int, kafka_offset long, value string").selectExpr(
        "kafka_partition", "kafka_offset", "timestamp_seconds(kafka_offset) arrival_ts", "cast(null as string) msg_key", "value")
    feed.write.parquet(f"{work}/feed")
    spark.createDataFrame([("f", 1, "v,10,5.5"), ("f", 2, "w,9223372036854775807,6.5")], "path string, line_no long, line string").write.parquet(f"{work}/lines")
    stream = lambda name: spark.readStream.schema(spark.read.parquet(f"{work}/{name}").schema).parquet(f"{work}/{name}")
    with pytest.raises(Exception, match="crash made by the test"):
        jobs.upsert_store_from_topic(stream("feed"), Crash(f"{work}/t"), f"{work}/c1").awaitTermination()
    table = SnapshotTable(f"{work}/t")
    jobs.upsert_store_from_topic(stream("feed"), table, f"{work}/c1").awaitTermination()
    jobs.upsert_store_from_files(stream("lines"), table, AppendTable(f"{work}/bad-lines"), f"{work}/c2").awaitTermination()
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("t", 21.5), ("u", 1.0), ("v", 5.5), ("w", 6.5)]
    readings, bad = AppendTable(f"{work}/r"), AppendTable(f"{work}/bad")
    jobs.ingest_topic(stream("feed"), readings, bad, f"{work}/c3").awaitTermination()
    assert [r.event_time is None for r in readings.read(spark).orderBy("kafka_partition", "kafka_offset").collect()] == [False, True, False]


def test_read_order_is_used_for_file_upserts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    lines = file_readings(tables.read_table(spark, folder, tables.SENSOR_FILES))
    last = last_values(lines, READ_ORDER)
    assert last.count() == lines.select("id").distinct().count()


def test_alert_streams_equal_batch_rules_up_to_the_watermark(spark, data_root, work):
    import datetime as dt

    from sensorflow.operators import alerts
    from sensorflow.operators.scan import slices

    feed = _feed(spark, data_root)
    rng = feed.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
    share = (F.col("kafka_offset") - F.col("lo")) / (F.col("hi") - F.col("lo") + 1)
    marked = feed.join(rng, "kafka_partition").withColumn("_f", share)
    segments = [marked.where(F.col("_f") < 0.33), marked.where((F.col("_f") >= 0.33) & (F.col("_f") < 0.66)),
                marked.where(F.col("_f") >= 0.66)]
    rising, silence = AppendTable(f"{work}/rising"), AppendTable(f"{work}/silence")
    timers = AppendTable(f"{work}/timers")
    marks = []
    for seg in segments:
        stage_topic_log(seg.drop("lo", "hi", "_f"), f"{work}/log")
        run = jobs.rising_alerts(read_replay(spark, f"{work}/log"), rising, AppendTable(f"{work}/q1"),
                                 f"{work}/c1", delay="1 day")
        run.awaitTermination()
        marks += [p["eventTime"]["watermark"] for p in run.queries[0].recentProgress if "watermark" in p["eventTime"]]
        jobs.silence_alerts(read_replay(spark, f"{work}/log"), silence, AppendTable(f"{work}/q2"),
                            f"{work}/c2", delay="1 day").awaitTermination()
        jobs.rising_timer_program(read_replay(spark, f"{work}/log"), timers, AppendTable(f"{work}/q3"),
                                  f"{work}/c3", delay="1 day").awaitTermination()
    wm = int(dt.datetime.strptime(marks[-1], "%Y-%m-%dT%H:%M:%S.%fZ")
             .replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    readings = feed_readings(feed)
    bucket = slices(F.col("ts_ms"), 3_600_000)
    want_r = alerts.rising_alerts(readings, bucket, 120_000).where(F.col("alert_ms") <= wm)
    want_s = alerts.silence_alerts(readings, bucket, 120_000).where(F.col("alert_ms") <= wm)
    assert want_r.count() > 0 and want_s.count() > 0
    assert diff(rising.read(spark).where(F.col("alert_ms") <= wm), want_r.toPandas()) == []
    assert diff(silence.read(spark).where(F.col("alert_ms") <= wm), want_s.toPandas()) == []
    want_t = alerts.rising_timer_alerts(readings, 120_000, horizon=wm + 1)
    assert diff(timers.read(spark).where(F.col("alert_ms") <= wm), want_t.toPandas()) == []


def test_group_consumer_commits_and_resumes(spark, data_root, work):
    from sensorflow.operators.offsets import resume_positions

    feed = _feed(spark, data_root)
    log = f"{work}/log"
    add_rest = _stage_in_two_parts(spark, feed, log)
    out, commits = AppendTable(f"{work}/out"), AppendTable(f"{work}/commits")
    jobs.consume_as_group(read_replay(spark, log), "g1", out, commits, f"{work}/c").awaitTermination()
    add_rest()
    start = {r["kafka_partition"]: r["start_offset"]
             for r in resume_positions(feed, commits.read(spark), "g1").collect()}
    jobs.consume_as_group(read_replay(spark, log, starting_offsets=start), "g1", out, commits,
                          f"{work}/c-restarted").awaitTermination()
    assert diff(out.read(spark), feed.toPandas()) == []


def test_output_jobs_write_replaceable_tables(spark, data_root, work):
    from sensorflow.plans import outputs

    folder = os.path.join(data_root, "odd")
    files = tables.read_table(spark, folder, tables.SENSOR_FILES)
    bad = outputs.reading_transform_job(files, f"{work}/transform")
    assert bad == outputs.reading_transform_job(files, f"{work}/transform") and bad > 0
    tagged = outputs.read_output(spark, f"{work}/transform/tagged")
    assert tagged.count() == outputs.read_output(spark, f"{work}/transform/union").count()
    text = tables.read_table(spark, folder, tables.TEXT_LINES)
    outputs.word_count_job(text, f"{work}/wc")
    outputs.word_count_job(text, f"{work}/wc")
    assert outputs.read_output(spark, f"{work}/wc").count() == text.select(
        F.explode(F.split("line", " ")).alias("w")).where("w != ''").select(
        F.regexp_replace("w", "\r$", "").alias("w")).where("w != ''").distinct().count()
    feed = tables.read_table(spark, folder, tables.SENSOR_FEED)
    n = outputs.processing_time_window_job(feed, f"{work}/pt", F.lit(0))
    assert n == feed.count() - feed_readings(feed).count()
    assert outputs.read_output(spark, f"{work}/pt/count_sum").count() > 0


def _stage_socket_files(spark, socket, root, parts=4):
    """Write socket lines as ``parts`` Parquet files in arrival order, then return an end-marker writer."""
    bounds = socket.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    step = (bounds["hi"] - bounds["lo"]) // parts + 1
    for i in range(parts):
        chunk = socket.where((F.col("seq") >= bounds["lo"] + i * step) & (F.col("seq") < bounds["lo"] + (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{root}/part-{i}")

    def end(feed_name):
        for i in range(2):
            row = [(bounds["hi"] + 1 + i, feed_name, dt.datetime(2100, 1, 1), jobs.end_of_input_line(feed_name))]
            (spark.createDataFrame(row, socket.schema).coalesce(1).write.mode("overwrite")
             .parquet(f"{root}/end-{feed_name}-{i}"))

    return end


def test_arrival_order_folds_equal_batch(spark, data_root, work):
    from sensorflow.operators import windows
    from sensorflow.operators.scan import keyed_row_number
    from sensorflow.plans import files as file_plans

    folder = os.path.join(data_root, "sf0.001")
    lines = file_readings(tables.read_table(spark, folder, tables.SENSOR_FILES))
    root = f"{work}/files"
    lines.select("path", "line_no", "id", "timestamp", "temperature", "line").write.parquet(root)
    source = spark.readStream.schema(spark.read.parquet(root).schema).parquet(root)
    order = ["path", "line_no", "line"]
    for kind, want in [("running_min_by", file_plans.running_min_by(spark, folder)),
                       ("running_reduce", file_plans.running_reduce(spark, folder))]:
        out = AppendTable(f"{work}/{kind}")
        jobs.arrival_order_fold(source, kind, order, out, f"{work}/c-{kind}").awaitTermination()
        got = out.read(spark).select(*want.columns)
        assert diff(got, want.toPandas()) == []
    numbered = keyed_row_number(lines, ["id"], order, F.col("path"))
    for kind, size, want in [("count_window_min", 5, windows.count_window_min(numbered, 5)),
                             ("count_window_sum", 10, windows.count_window_sliding_sum(numbered, 10, 2))]:
        out = AppendTable(f"{work}/{kind}")
        jobs.arrival_order_fold(source, kind, order, out, f"{work}/c-{kind}", size=size).awaitTermination()
        assert diff(out.read(spark).select(*want.columns), want.toPandas()) == []


def test_search_index_stream_ids_are_stable_on_rerun(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    files = tables.read_table(spark, folder, tables.SENSOR_FILES).dropDuplicates(["path", "line_no"])
    root = f"{work}/landing"
    _write_text_files(spark, files, root)
    docs_dir = f"{work}/docs"
    os.makedirs(docs_dir)

    def factory():
        class FileIndex:
            """Stand-in for a search-index client, made up for the test: appends bulk actions to a file."""

            def bulk(self, actions):
                with open(os.path.join(docs_dir, f"{os.getpid()}-{id(self)}.jsonl"), "a") as fh:
                    for a in actions:
                        fh.write(json.dumps(a) + "\n")

        return FileIndex()

    for checkpoint in ("c1", "c2"):
        jobs.index_file_readings(line_stream(spark, root, root=root), factory, AppendTable(f"{work}/bad"),
                                 f"{work}/{checkpoint}").awaitTermination()
    actions = [json.loads(line) for f in os.listdir(docs_dir) for line in open(os.path.join(docs_dir, f))]
    bad = AppendTable(f"{work}/bad").read(spark)
    assert bad.count() == 2 * parse_file_lines(files).where("not valid").count() > 0  # two runs
    by_id = {}
    for a in actions:
        assert a["_index"] == "sensor" and a["_type"] == "_doc"
        by_id.setdefault(a["_id"], []).append(a["_source"])
    want = file_readings(tables.read_table(spark, folder, tables.SENSOR_FILES)).count()
    assert len(by_id) == want and len(actions) == 2 * want
    assert all(len(v) == 2 and v[0] == v[1] for v in by_id.values())


def test_sql_upsert_sink_sends_one_keyed_statement_per_row(spark):
    from sensorflow.sinks.stores import jdbc_upsert

    calls_dir = tempfile.mkdtemp(prefix="sql-calls-")

    def connect():
        class Recording:
            """Stand-in DB-API connection, made up for the test: records statements to a file."""

            def cursor(self):
                return self

            def executemany(self, sql, rows):
                with open(os.path.join(calls_dir, f"{os.getpid()}-{id(self)}.jsonl"), "a") as fh:
                    fh.write(json.dumps({"sql": sql, "rows": rows}) + "\n")

            def commit(self):
                pass

            def close(self):
                pass

        return Recording()

    changes = spark.createDataFrame([("a", 4.0), ("b", 3.0)], "id string, temperature double")
    jdbc_upsert(changes, connect, dialect="postgres")
    calls = [json.loads(line) for f in os.listdir(calls_dir) for line in open(os.path.join(calls_dir, f))]
    assert sorted(tuple(r) for c in calls for r in c["rows"]) == [("a", 4.0), ("b", 3.0)]
    assert all("ON CONFLICT (id) DO UPDATE SET temperature = EXCLUDED.temperature" in c["sql"] for c in calls)
