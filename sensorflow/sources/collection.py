"""In-program collections as tables.

A program that holds a few typed records (a test, a configuration, a
hand-written sample) turns them into a DataFrame here; ``seq`` keeps the
list order, which Spark does not otherwise preserve. This is for small,
program-supplied data: anything read from storage goes through the other
sources and never through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

READING_SCHEMA = "id string, timestamp long, temperature double"


def from_collection(spark: SparkSession, records: Iterable[tuple], schema: str | StructType = READING_SCHEMA,
                    seq_col: str = "seq") -> DataFrame:
    """The records as a DataFrame with ``seq``, their 0-based position in the list."""
    rows = [(i, *r) for i, r in enumerate(records)]
    base = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = StructType([StructField(seq_col, LongType(), False), *base.fields])
    return spark.createDataFrame(rows, full)
