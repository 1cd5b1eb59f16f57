"""Named jobs over lines of uploaded text files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import words
from sensorflow.plans import common


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty token of every line with its position among the line's tokens."""
    return words.word_tokens(common.text(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences per word over all lines."""
    return words.word_count(word_tokens(spark, tables_dir))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token with the count of its word so far in ``(path, line_no, pos)`` order."""
    return words.running_word_count(word_tokens(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word."""
    return words.top_words(word_count(spark, tables_dir), k)


def frequent_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all tokens, with counts."""
    return words.frequent_words(word_tokens(spark, tables_dir), phi)
