"""Sinks to external stores: a key-value hash, a search index, a SQL table, a topic, the console.

Network clients are created on executors, one per partition, from a
caller-supplied factory, so nothing but the factory is shipped from the
driver and no client library is needed to import this module. Every sink
writes rows already reduced to their final form (one per key for hashes
and tables), in batches, and is safe to repeat: hash fields and documents
are overwritten by key, and the SQL upsert is keyed by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.render import labelled


def _chunks(rows: Iterable, size: int):
    chunk = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_hash(df: DataFrame, client_factory: Callable, hash_name: str = "sensor_temperature",
               field: str = "field", value: str = "value", chunk: int = 1000) -> None:
    """``HSET hash_name field value`` for every row, pipelined per partition.

    ``client_factory()`` returns an object with ``hset(name, mapping=dict)``
    (as a Redis client does).
    """

    def push(rows):
        client = client_factory()
        for part in _chunks(rows, chunk):
            client.hset(hash_name, mapping={r[field]: r[value] for r in part})
        close = getattr(client, "close", None)
        if close:
            close()

    df.select(field, value).foreachPartition(push)


def document_id(*parts: Column) -> Column:
    """Deterministic document id: SHA-1 of the parts joined by ``:``. Retries overwrite."""
    return F.sha1(F.concat_ws(":", *[p.cast("string") for p in parts]))


def index_documents(df: DataFrame, client_factory: Callable, index: str = "sensor", doc_type: str = "_doc",
                    id_col: str = "doc_id", chunk: int = 500) -> None:
    """Bulk-index every row (all columns but ``id_col``) into ``index`` under its document id.

    ``client_factory()`` returns an object with ``bulk(actions)`` taking a
    list of ``{"_index", "_type", "_id", "_source"}`` dicts.
    """
    fields = [c for c in df.columns if c != id_col]

    def push(rows):
        client = client_factory()
        for part in _chunks(rows, chunk):
            client.bulk([{"_index": index, "_type": doc_type, "_id": r[id_col],
                          "_source": {f: r[f] for f in fields}} for r in part])

    df.foreachPartition(push)


UPSERT_STATEMENTS = {
    # One statement per dialect: insert the row, or update the value when the key exists.
    "mysql": "INSERT INTO {table} ({key}, {value}) VALUES (%s, %s) ON DUPLICATE KEY UPDATE {value} = VALUES({value})",
    "postgres": ("INSERT INTO {table} ({key}, {value}) VALUES (%s, %s) "
                 "ON CONFLICT ({key}) DO UPDATE SET {value} = EXCLUDED.{value}"),
}


def jdbc_upsert(df: DataFrame, connect: Callable, table: str = "sensor", key: str = "id",
                value: str = "temperature", dialect: str = "mysql", chunk: int = 1000) -> None:
    """Upsert one row per key into a SQL table from the executors.

    ``connect()`` returns a DB-API connection. Each partition sends its
    rows with ``executemany`` in chunks and commits once; the statement
    inserts new keys and updates existing ones, so a retried partition
    leaves the same table.
    """
    sql = UPSERT_STATEMENTS[dialect].format(table=table, key=key, value=value)

    def push(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for part in _chunks(rows, chunk):
                cur.executemany(sql, [(r[key], r[value]) for r in part])
            conn.commit()
        finally:
            conn.close()

    df.select(key, value).foreachPartition(push)


def kafka_sink_options(bootstrap_servers: str, topic: str, checkpoint: str) -> dict:
    """Options for ``writeStream.format("kafka")`` publishing a ``value`` column without key."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "checkpointLocation": checkpoint}


def publish_topic(df: DataFrame, bootstrap_servers: str, topic: str, value: str = "value") -> None:
    """Write the ``value`` column of a batch to a topic, without key (needs Spark's Kafka package)."""
    (df.select(F.col(value).cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def console_lines(df: DataFrame, text_col: str, label: str | None = None) -> DataFrame:
    """Rows as console lines, ``label> text`` when a label is given."""
    return df.select(labelled(F.col(text_col), label).alias("line"))
