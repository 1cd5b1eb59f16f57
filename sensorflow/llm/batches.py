"""Shared steps of the corpus operators: work on Arrow batches of texts, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.words import slices
from sensorflow.session import new_work_dir

#: Text worked on at once inside a task.
BATCH_BYTES = 1 << 22


def rows_of(docs: DataFrame, columns: list[str] | None = None) -> F.Column:
    """The named columns (default: all) as one struct, so that added columns cannot clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in columns or docs.columns]).alias("row")


def map_slices(frame: DataFrame, schema: T.StructType, work: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Apply `work` to slices of rows whose `text` column has at most BATCH_BYTES, or one row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text"), BATCH_BYTES):
                yield pa.RecordBatch.from_arrays(work(batch.slice(start, end - start)), schema.names)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return frame.mapInArrow(each, schema)


def map_texts(docs: DataFrame, text: str, columns: list[str] | None, added: str,
              measure: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """One output row per input row: `row`, a struct of the named columns, and the added columns.

    added: DDL of the added columns. measure: gets the texts of some rows and returns the added columns.
    """
    frame = docs.select(rows_of(docs, columns), docs[f"`{text}`"].alias("text"))
    schema = T.StructType([frame.schema["row"], *T.StructType.fromDDL(added).fields])
    return map_slices(frame, schema, lambda batch: [batch.column("row"), *measure(batch.column("text"))])


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared checkpoint folder and read it back.

    It is computed once, later steps know its size, and a lost executor costs no recomputation.
    """
    spark = frame.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
