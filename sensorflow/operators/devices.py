"""What the topic tells about the devices themselves: ids that are spelled in several ways, and diagnostics."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _plain(text: str) -> str:
    """Compatibility decomposition without marks, format characters and spaces, in small letters."""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] not in "MZ" and unicodedata.category(c) != "Cf").lower()


def misspelt_ids(readings: DataFrame) -> DataFrame:
    """Ids that differ from a more frequent one only in case, width, accents, spaces or invisible characters.

    Returns ``id, main_id, readings, first_ts_ms, last_ts_ms``, one row per such id. The main spelling has the most
    readings, and is the smallest of several. Ids of nothing but left-out characters are passed over.
    """
    @F.pandas_udf("string")
    def plain(ids: pd.Series) -> pd.Series:
        return ids.map(_plain)

    ids = readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    ids = ids.withColumn("plain", plain("id")).where("plain <> ''")
    main = F.min_by("id", F.struct(-F.col("readings"), F.col("id"))).over(Window.partitionBy("plain"))
    return ids.withColumn("main_id", main).where("id <> main_id").select("id", "main_id", "readings", "first_ts_ms", "last_ts_ms")


def diagnostics(messages: DataFrame) -> DataFrame:
    """One typed row for each member of each message that is one JSON object.

    Returns ``kafka_partition, kafka_offset, name, arrival_ts, kind`` and ``long_value, double_value, string_value,
    boolean_value``, of which at most the one of the kind is set. Kinds: integer (fits 64 bits), double (other numbers), string,
    boolean, null, object and array. Objects that name a member twice at any level are passed over.
    """
    value = F.col("value")
    # The parser stops after one value. In a list and in an object, what follows it must fit too, and a list shows a second value.
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}")))
    objects = (messages.where(value.rlike(r"^[ \t\n\r]*\{")).withColumn("message", F.try_parse_json(value))
               .where(inside.isNotNull() & F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()))
    members = objects.sparkSession.sql(
        "SELECT kafka_partition, kafka_offset, m.key AS name, arrival_ts, m.value, schema_of_variant(m.value) AS type "
        "FROM {objects}, LATERAL variant_explode(message) AS m", objects=objects)
    kind = F.when(F.col("type") == "BIGINT", "integer").when(F.col("type").rlike("^(DECIMAL|DOUBLE|FLOAT)"), "double")
    for prefix, name in (("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null"), ("OBJECT", "object"), ("ARRAY", "array")):
        kind = kind.when(F.col("type").startswith(prefix), name)
    typed = lambda name, type: F.when(F.col("kind") == name, F.try_variant_get("value", "$", type))
    return members.withColumn("kind", kind).select(
        "kafka_partition", "kafka_offset", "name", "arrival_ts", "kind", typed("integer", "long").alias("long_value"),
        typed("double", "double").alias("double_value"), typed("string", "string").alias("string_value"), typed("boolean", "boolean").alias("boolean_value"))
