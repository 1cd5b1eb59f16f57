"""The replay source hands on a large file in small batches."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from sensorflow.sources.replay import ReplayStreamReader


def test_a_large_file_is_read_in_small_batches(tmp_path):
    folder = tmp_path / "log" / "added-1" / "kafka_partition=3"
    folder.mkdir(parents=True)
    n = 60_000
    pq.write_table(pa.table({
        "kafka_offset": pa.array(range(n), pa.int64()), "arrival_ts": pa.array([datetime.datetime(2026, 3, 2)] * n, pa.timestamp("us", tz="UTC")),
        "msg_key": pa.nulls(n, pa.string()), "value": [f"a,{i},1" for i in range(n)]}), folder / "part-0.parquet")
    (tmp_path / "log" / "added-1" / "_SUCCESS").touch()
    reader = ReplayStreamReader({"path": str(tmp_path / "log"), "maxOffsetsPerTask": "50000"})
    batches = [b for p in reader.partitions(reader.initialOffset(), reader.latestOffset()) for b in reader.read(p)]
    assert max(b.num_rows for b in batches) <= 10_000
    assert pa.Table.from_batches(batches).column("kafka_offset").to_pylist() == list(range(n))
    assert {x for b in batches for x in b.column("kafka_partition").to_pylist()} == {3}
