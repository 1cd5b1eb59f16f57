"""Word tokens of text lines.

Lines lose one trailing carriage return and are split on the single space
character only. Empty tokens are dropped; tabs, no-break spaces,
punctuation, case and Unicode form stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line) -> Column:
    """Drop one carriage return at the very end of the line."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def strip_bom(line) -> Column:
    """Drop a byte-order mark at the start of the line."""
    return F.regexp_replace(_col(line), "^\ufeff", "")


def word_array(line) -> Column:
    """The line's non-empty tokens, in order."""
    return F.filter(F.split(strip_one_cr(line), " ", -1), lambda t: F.length(t) > 0)


def tokens(df: DataFrame, line_col: str = "line", keep=("path", "line_no")) -> DataFrame:
    """One row per token with ``pos``, its 1-based place among the line's tokens."""
    exploded = df.select(*keep, F.posexplode(word_array(line_col)).alias("_pos0", "word"))
    return exploded.select(*keep, (F.col("_pos0") + 1).cast("int").alias("pos"), "word")
