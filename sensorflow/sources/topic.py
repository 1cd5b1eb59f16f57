"""Reading the readings topic with Spark's Kafka source.

The Kafka connector jar must be on the cluster's classpath
(``spark-sql-kafka-0-10``). Deserializer and offset-reset consumer
properties are not forwarded: Spark's source manages offsets itself and
rejects them; ``startingOffsets`` replaces the reset policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_REJECTED = ("key.deserializer", "value.deserializer", "auto.offset.reset", "enable.auto.commit",
             "group.id")


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  group_id: str | None = None, consumer_properties: dict | None = None,
                  fail_on_data_loss: bool = True) -> dict:
    """Options for ``readStream.format("kafka")``; consumer properties get the ``kafka.`` prefix.

    ``fail_on_data_loss``: stop when messages were removed before they were read, rather than go on without them.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if group_id:
        opts["kafka.group.id"] = group_id
    for k, v in (consumer_properties or {}).items():
        if k not in _REJECTED:
            opts[f"kafka.{k}"] = str(v)
    return opts


def as_topic_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows as the stored topic's columns: partition, offset, arrival time, key, value."""
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
               group_id: str | None = None, consumer_properties: dict | None = None,
               fail_on_data_loss: bool = True) -> DataFrame:
    """The topic as a streaming DataFrame of messages (values as strings)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap_servers, topic, starting_offsets, group_id, consumer_properties,
                              fail_on_data_loss).items():
        reader = reader.option(k, v)
    return as_topic_messages(reader.load())
