"""Column expressions that render typed values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(value) -> Column:
    """Shortest decimal text that reads back to the same double.

    Always plain notation with at least one fractional digit: ``39`` gives
    ``39.0`` and ``-0.0`` stays ``-0.0``. Spark's cast already produces the
    shortest digits; only its scientific form (below 1e-3 and from 1e7 on)
    is rewritten here as plain digits.
    """
    s = _col(value).cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(mantissa, "[-.]", "")
    int_len = exponent + 1
    big = F.concat(
        F.rpad(F.substr(digits, F.lit(1), int_len), int_len, F.lit("0")),
        F.lit("."),
        F.coalesce(F.nullif(F.regexp_replace(F.substr(digits, int_len + 1), "0+$", ""), F.lit("")),
                   F.lit("0")),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1),
                     F.regexp_replace(digits, "0+$", ""))
    plain = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")),
                     F.when(exponent >= 0, big).otherwise(small))
    return F.when(s.contains("E"), plain).otherwise(s)


def reading_text(rid, timestamp, temperature) -> Column:
    """``SensorReading(<id>,<timestamp>,<temperature>)``, the record's text form."""
    return F.concat(F.lit("SensorReading("), _col(rid), F.lit(","),
                    _col(timestamp).cast("string"), F.lit(","),
                    double_text(temperature), F.lit(")"))


def labelled(text, label: str | None = None) -> Column:
    """Console line with an optional ``label> `` prefix."""
    t = _col(text).cast("string")
    return F.concat(F.lit(f"{label}> "), t) if label else t
