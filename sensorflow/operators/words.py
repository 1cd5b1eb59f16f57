"""Word counts over text lines: totals, running counts, top words, frequent words.

Totals are one hash aggregation with map-side combining, so a very common
word costs one partial row per task. Running counts need each word's
occurrences in file order; a word with a large share of all tokens is numbered
file by file in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.text import tokens
from sensorflow.operators.scan import hot_key_buckets, keyed_row_number

TOKEN_ORDER = ("path", "line_no", "pos")


def word_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(path, line_no, pos, word)`` for every non-empty token of every line."""
    return tokens(lines, line_col, keep=("path", "line_no"))


def word_count(toks: DataFrame) -> DataFrame:
    """``(word, count)`` over all tokens."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(toks: DataFrame) -> DataFrame:
    """Each token with ``running_count``: occurrences of that word so far in file order."""
    bucket = hot_key_buckets(toks, "word", F.col("path"))
    numbered = keyed_row_number(toks, ["word"], list(TOKEN_ORDER), bucket, name="running_count")
    return numbered.select("path", "line_no", "pos", "word", F.col("running_count").cast("long"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in byte order, with their 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition; only the final ``k`` rows are ranked.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def frequent_words(toks: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words whose count is at least ``phi`` of all tokens, with their counts.

    The counts are exact, so every error bound of a frequent-items sketch
    (no misses above ``phi``, no reports below ``phi - eps``, estimates
    within ``eps``) holds for any ``eps``. The total is a scalar subquery.
    """
    counts = word_count(toks)
    total = toks.select(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("count") >= F.lit(phi) * total)
            .select("word", F.col("count").alias("count_estimate")))
