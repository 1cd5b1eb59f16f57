"""Helpers that compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("sensor_feed", "sensor_files", "sensor_store", "socket_lines", "text_lines", "consumer_offsets")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, (int, float)) else (1, f"{x:+025.6f}")
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:23] == str(b)[:23]
    return a == b


def diff(spark_df, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and expected rows, as messages (empty when equal)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    problems = []
    if list(expected.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(expected.columns)}")
        return problems
    g = sorted(_rows(got, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    if len(g) != len(e):
        problems.append(f"row counts differ: {len(g)} vs {len(e)}")
    for a, b in zip(g, e):
        if len(problems) >= limit:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
    return problems
