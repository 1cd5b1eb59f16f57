"""Column expressions that parse raw text into typed fields.

Everything here is a plain ``Column`` built from Spark built-ins, so parsing
stays inside whole-stage code generation and works the same on batch and
streaming DataFrames. Text is validated with anchored regular expressions
before any cast: Spark's casts trim white space and accept forms such as
``1d`` or ``0x10`` that a reading must not contain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from comma fields: space, tab, LF, CR, FF, VT.
ASCII_SPACE = " \t\n\r\f\u000b"
# A signed base-10 integer, nothing else (\z is the absolute end of input).
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number: digits with an optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_POS_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(text) -> Column:
    """Remove ASCII white space from both ends; other characters are kept."""
    return F.btrim(_col(text), F.lit(ASCII_SPACE))


def to_long(text) -> Column:
    """The text as a BIGINT when it is a signed base-10 integer fitting 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))


def to_finite_double(text) -> Column:
    """The text as a DOUBLE when it is a finite decimal number, else null.

    NaN, Infinity and out-of-range exponents give null.
    """
    t = _col(text)
    d = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(F.abs(d) < F.lit(_POS_INF), d)


def comma_fields(text) -> Column:
    """Split on commas, keeping empty fields (trailing ones included)."""
    return F.split(_col(text), ",", -1)


def reading_struct(text) -> Column:
    """Parse ``id,timestamp,temperature`` text into a struct.

    Fields are trimmed of ASCII white space; there must be at least three;
    the id must be non-empty; the timestamp a signed 64-bit integer; the
    temperature a finite decimal number. Extra fields are ignored. The
    struct has ``valid`` and, only when valid, ``id``, ``timestamp`` and
    ``temperature`` (all null otherwise).
    """
    parts = comma_fields(text)
    rid = trim_ascii(F.get(parts, 0))
    ts = to_long(trim_ascii(F.get(parts, 1)))
    temp = to_finite_double(trim_ascii(F.get(parts, 2)))
    valid = F.coalesce(
        (F.size(parts) >= 3) & (F.length(rid) > 0) & ts.isNotNull() & temp.isNotNull(),
        F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, rid).alias("id"),
        F.when(valid, ts).alias("timestamp"),
        F.when(valid, temp).alias("temperature"),
    )


# Whole-text patterns of a valid reading (Java regex): trimmed non-empty id,
# integer timestamp, decimal temperature, optional extra fields.
_WS = "[ \\t\\n\\x0B\\f\\r]"
_ID = "[^,]*[^,\\x20\\t\\n\\x0B\\f\\r]"
# Timestamps of at most 18 significant digits always fit 64 bits, and plain
# decimals of at most 300 integer digits are always finite.
SAFE_READING = ("(?s)^" + _WS + "*" + _ID + _WS + "*," + _WS + "*[+-]?0*[0-9]{1,18}" + _WS + "*,"
                + _WS + "*[+-]?(?:[0-9]{1,300}(?:\\.[0-9]*)?|\\.[0-9]+)" + _WS + "*(?:,.*)?\\z")
GENERAL_READING = ("(?s)^" + _WS + "*(" + _ID + ")" + _WS + "*," + _WS + "*([+-]?[0-9]+)" + _WS + "*,"
                   + _WS + "*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + _WS
                   + "*(?:,.*)?\\z")


def reading_is_valid(text) -> Column:
    """True when the text is a valid reading (the rule of :func:`reading_struct`).

    Ordinary readings are decided by one anchored pattern match; only text
    with the general shape but very long numbers is cast to check that the
    timestamp fits 64 bits and the temperature is finite.
    """
    t = _col(text)
    exact = (F.regexp_extract(t, GENERAL_READING, 2).try_cast("bigint").isNotNull()
             & (F.abs(F.regexp_extract(t, GENERAL_READING, 3).try_cast("double")) < F.lit(_POS_INF)))
    return F.coalesce(F.when(t.rlike(SAFE_READING), F.lit(True))
                      .when(t.rlike(GENERAL_READING), exact)
                      .otherwise(F.lit(False)), F.lit(False))


def with_reading_columns(df, text_col: str, ts_name: str = "timestamp"):
    """Add ``valid``, ``id``, ``<ts_name>`` and ``temperature`` parsed from ``text_col``.

    Same rule as :func:`reading_struct`. Validity is one pattern match over
    the raw text, so a filter on ``valid`` that the optimizer pushes down to
    the scan stays cheap; the fields are then cut out of valid rows with one
    split. Each step is its own projection so no expression is repeated.
    """
    staged = df.withColumn("valid", reading_is_valid(text_col))
    staged = staged.withColumn("_rd_parts", F.when(F.col("valid"), comma_fields(text_col)))
    out = staged.select(*[c for c in staged.columns if c != "_rd_parts"],
                        trim_ascii(F.get(F.col("_rd_parts"), 0)).alias("id"),
                        trim_ascii(F.get(F.col("_rd_parts"), 1)).try_cast("bigint").alias(ts_name),
                        trim_ascii(F.get(F.col("_rd_parts"), 2)).try_cast("double").alias("temperature"))
    return out


# Socket line patterns (Java regex). Safe forms decide ordinary lines in one
# match; general forms need a cast to check that the time fits 64 bits.
_SAFE_INT = "[+-]?0*[0-9]{1,18}"
SAFE_TICK = "(?s)^[^-]+-" + _SAFE_INT + "(?:-.*)?\\z"
GENERAL_TICK = "(?s)^[^-]+-([+-]?[0-9]+)(?:-.*)?\\z"
SAFE_LETTER = "(?s)^[^_]+_" + _SAFE_INT + "\\z"
GENERAL_LETTER = "(?s)^[^_]+_([+-]?[0-9]+)\\z"
_PID = "[^_]*[^_\\x20\\t\\n\\x0B\\f\\r]"
SAFE_PROBE = ("(?s)^" + _WS + "*" + _PID + _WS + "*_" + _WS + "*" + _SAFE_INT + _WS + "*_" + _WS
              + "*[+-]?(?:[0-9]{1,300}(?:\\.[0-9]*)?|\\.[0-9]+)" + _WS + "*\\z")
GENERAL_PROBE = ("(?s)^" + _WS + "*" + _PID + _WS + "*_" + _WS + "*([+-]?[0-9]+)" + _WS + "*_" + _WS
                 + "*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + _WS + "*\\z")


def _matches(text, safe: str, general: str, time_group: int, temp_group: int | None = None) -> Column:
    t = _col(text)
    exact = F.regexp_extract(t, general, time_group).try_cast("bigint").isNotNull()
    if temp_group:
        exact = exact & (F.abs(F.regexp_extract(t, general, temp_group).try_cast("double")) < F.lit(_POS_INF))
    return F.coalesce(F.when(t.rlike(safe), F.lit(True)).when(t.rlike(general), exact)
                      .otherwise(F.lit(False)), F.lit(False))


def with_tick_columns(df, text_col: str = "line"):
    """Add ``valid``, ``key`` and ``ts_ms`` for ``KEY-millis`` lines (see :func:`key_millis_struct`)."""
    staged = df.withColumn("valid", _matches(text_col, SAFE_TICK, GENERAL_TICK, 1))
    staged = staged.withColumn("_tk_parts", F.when(F.col("valid"), F.split(text_col, "-", -1)))
    return staged.select(*[c for c in staged.columns if c != "_tk_parts"],
                         F.get(F.col("_tk_parts"), 0).alias("key"),
                         F.get(F.col("_tk_parts"), 1).try_cast("bigint").alias("ts_ms"))


def with_letter_columns(df, text_col: str = "line"):
    """Add ``valid``, ``key`` and ``ts_ms`` for ``LETTER_millis`` lines (see :func:`event_key_struct`)."""
    staged = df.withColumn("valid", _matches(text_col, SAFE_LETTER, GENERAL_LETTER, 1))
    t = F.col(text_col)
    return staged.select("*", F.when(F.col("valid"), F.substring_index(t, "_", 1)).alias("key"),
                         F.when(F.col("valid"), F.substring_index(t, "_", -1).try_cast("bigint")).alias("ts_ms"))


def with_probe_columns(df, text_col: str = "line"):
    """Add ``valid``, ``id``, ``ts_ms`` and ``temperature`` for probe lines (see :func:`underscore_reading_struct`)."""
    staged = df.withColumn("valid", _matches(text_col, SAFE_PROBE, GENERAL_PROBE, 1, 2))
    staged = staged.withColumn("_pb_parts", F.when(F.col("valid"), F.split(text_col, "_", -1)))
    return staged.select(*[c for c in staged.columns if c != "_pb_parts"],
                         trim_ascii(F.get(F.col("_pb_parts"), 0)).alias("id"),
                         trim_ascii(F.get(F.col("_pb_parts"), 1)).try_cast("bigint").alias("ts_ms"),
                         trim_ascii(F.get(F.col("_pb_parts"), 2)).try_cast("double").alias("temperature"))


def key_number_struct(text) -> Column:
    """First two comma fields as ``key`` and a finite ``number``; ``valid`` tells if both hold."""
    parts = comma_fields(text)
    key = trim_ascii(F.get(parts, 0))
    number = to_finite_double(trim_ascii(F.get(parts, 1)))
    valid = F.coalesce((F.size(parts) >= 2) & (F.length(key) > 0) & number.isNotNull(), F.lit(False))
    return F.struct(valid.alias("valid"), F.when(valid, key).alias("key"),
                    F.when(valid, number).alias("number"))


SAFE_KEY_NUMBER = ("(?s)^" + _WS + "*" + _ID + _WS + "*," + _WS
                   + "*[+-]?(?:[0-9]{1,300}(?:\\.[0-9]*)?|\\.[0-9]+)" + _WS + "*(?:,.*)?\\z")
GENERAL_KEY_NUMBER = ("(?s)^" + _WS + "*" + _ID + _WS + "*," + _WS
                      + "*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + _WS + "*(?:,.*)?\\z")


def with_key_number_columns(df, text_col: str = "value"):
    """Add ``valid``, ``key`` and ``number`` (see :func:`key_number_struct`), one pattern match per row."""
    t = F.col(text_col)
    exact = F.abs(F.regexp_extract(t, GENERAL_KEY_NUMBER, 1).try_cast("double")) < F.lit(_POS_INF)
    valid = F.coalesce(F.when(t.rlike(SAFE_KEY_NUMBER), F.lit(True)).when(t.rlike(GENERAL_KEY_NUMBER), exact)
                       .otherwise(F.lit(False)), F.lit(False))
    staged = df.withColumn("valid", valid)
    staged = staged.withColumn("_kv_parts", F.when(F.col("valid"), comma_fields(text_col)))
    return staged.select(*[c for c in staged.columns if c != "_kv_parts"],
                         trim_ascii(F.get(F.col("_kv_parts"), 0)).alias("key"),
                         trim_ascii(F.get(F.col("_kv_parts"), 1)).try_cast("double").alias("number"))


def key_millis_struct(text, delimiter: str = "-") -> Column:
    """``KEY<delimiter>millis`` lines: the key is the first field, the time the second.

    Nothing is trimmed: the time must be a base-10 integer with no spaces
    and the key must be non-empty. Keys keep their case.
    """
    t = _col(text)
    parts = F.split(t, _regex_literal(delimiter), -1)
    key = F.get(parts, 0)
    ts = to_long(F.get(parts, 1))
    valid = F.coalesce((F.size(parts) >= 2) & (F.length(key) > 0) & ts.isNotNull(), F.lit(False))
    return F.struct(valid.alias("valid"), F.when(valid, key).alias("key"),
                    F.when(valid, ts).alias("ts_ms"))


def event_key_struct(text, delimiter: str = "_") -> Column:
    """Key before the first delimiter and an integer time after it.

    The key is kept exactly and must be non-empty; everything after the
    first delimiter must be the integer.
    """
    t = _col(text)
    pos = F.instr(t, delimiter)
    key = F.when(pos > 0, F.substr(t, F.lit(1), pos - 1))
    rest = F.when(pos > 0, F.substr(t, pos + len(delimiter)))
    ts = to_long(rest)
    valid = F.coalesce((F.length(key) > 0) & ts.isNotNull(), F.lit(False))
    return F.struct(valid.alias("valid"), F.when(valid, key).alias("key"),
                    F.when(valid, ts).alias("ts_ms"))


def underscore_reading_struct(text) -> Column:
    """``id_millis_temperature`` lines: exactly three trimmed fields.

    An id containing ``_`` yields four fields and so an invalid line.
    """
    parts = F.split(_col(text), "_", -1)
    rid = trim_ascii(F.get(parts, 0))
    ts = to_long(trim_ascii(F.get(parts, 1)))
    temp = to_finite_double(trim_ascii(F.get(parts, 2)))
    valid = F.coalesce((F.size(parts) == 3) & (F.length(rid) > 0) & ts.isNotNull() & temp.isNotNull(),
                       F.lit(False))
    return F.struct(valid.alias("valid"), F.when(valid, rid).alias("id"),
                    F.when(valid, ts).alias("ts_ms"), F.when(valid, temp).alias("temperature"))


def classify_field(text) -> Column:
    """Kind of one trimmed field: ``integer``, ``double`` or ``string``."""
    t = _col(text)
    return (F.when(to_long(t).isNotNull(), F.lit("integer"))
            .when(to_finite_double(t).isNotNull(), F.lit("double"))
            .otherwise(F.lit("string")))


def _regex_literal(s: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in s)


#: The last millisecond that a timestamp can hold.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def event_time(ts_ms="ts_ms"):
    """Epoch milliseconds as a timestamp; null for valid numbers that no timestamp can hold."""
    c = F.col(ts_ms)
    return F.when(c.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(c))
