"""Order-dependent scans that do not put a hot key into one task.

Row numbers, running minima, the previous or next row and the maximum over
all earlier rows are window functions over ``partitionBy(key).orderBy(...)``.
Written that way, every row of one key is sorted and scanned by a single
task; a sensor sending a third of all messages would make that task a third
of the job. The scans here split each key's ordered rows into *buckets*: a
column that never decreases along the order (a time slice, a file path, a
sequence block). The work is then done in three steps:

1. a local window over ``(key, bucket)``, which shuffles once on those
   columns, so one key is spread over as many tasks as it has buckets;
2. a summary per ``(key, bucket)`` (a count, a minimum, the first or last
   value), a partial aggregation of the input with a small shuffle;
3. a small window over the summaries, ordered by bucket, that gives each
   bucket what came before or after it; joined back on ``(key, bucket)``
   and combined with the local value.

Only keys that hold a large share of all rows need more than one bucket:
:func:`hot_key_slices` and :func:`hot_key_buckets` measure which those are and
leave every other key whole. The summary table then has one row per key and a
few more per hot key. Adaptive execution decides at run time whether to
broadcast it for the join back, based on its measured size; otherwise the
join is a sort-merge join whose large side is already partitioned by the
join keys and is not shuffled again.

With ``keys=[]`` the scan runs over the whole table in order (for example the
highest timestamp among all earlier arrivals).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

KINDS = ("row_number", "prior_max", "running_max", "prior_min", "running_min",
         "following_min", "lag", "lead")

_BUCKET = "_scan_bucket"
_RN = "_scan_rn"
_LAST = "_scan_last"


@dataclass(frozen=True)
class Scan:
    """One scan output: ``name`` receives ``kind`` applied to ``value``.

    * ``row_number``: 1-based position in the key's order (``value`` unused);
    * ``prior_max`` / ``prior_min``: over strictly earlier rows, null if none;
    * ``running_max`` / ``running_min``: over earlier rows and this one;
    * ``following_min``: over strictly later rows, null if none;
    * ``lag`` / ``lead``: the previous / next row's value, null at the ends.

    Minima and maxima skip nulls and work on structs (field by field), which
    gives "the whole record with the lowest value, earliest on ties".
    """
    name: str
    kind: str
    value: Column | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def _local_expr(kind: str, v: Column, w, rev) -> Column:
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        "row_number": lambda: F.row_number().over(w),
        "prior_max": lambda: F.max(v).over(prior),
        "running_max": lambda: F.max(v).over(upto),
        "prior_min": lambda: F.min(v).over(prior),
        "running_min": lambda: F.min(v).over(upto),
        # The minimum over later rows is a running minimum in reverse order:
        # a growing frame is linear, a shrinking one is recomputed per row.
        "following_min": lambda: F.min(v).over(rev.rowsBetween(Window.unboundedPreceding, -1)),
        "lag": lambda: F.lag(v).over(w),
        "lead": lambda: F.lead(v).over(w),
    }[kind]()


def _summary_expr(kind: str, v: Column, order_struct: Column) -> Column:
    return {
        "row_number": lambda: F.count(F.lit(1)),
        "prior_max": lambda: F.max(v),
        "running_max": lambda: F.max(v),
        "prior_min": lambda: F.min(v),
        "running_min": lambda: F.min(v),
        "following_min": lambda: F.min(v),
        "lag": lambda: F.max_by(v, order_struct),
        "lead": lambda: F.min_by(v, order_struct),
    }[kind]()


def _carry_expr(kind: str, s: Column, cw, cw_rev) -> Column:
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "row_number": lambda: F.coalesce(F.sum(s).over(before), F.lit(0)),
        "prior_max": lambda: F.max(s).over(before),
        "running_max": lambda: F.max(s).over(before),
        "prior_min": lambda: F.min(s).over(before),
        "running_min": lambda: F.min(s).over(before),
        "following_min": lambda: F.min(s).over(cw_rev.rowsBetween(Window.unboundedPreceding, -1)),
        "lag": lambda: F.lag(s).over(cw),
        "lead": lambda: F.lead(s).over(cw),
    }[kind]()


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "row_number":
        return local + carry
    if kind in ("prior_max", "running_max"):
        return F.greatest(local, carry)
    if kind in ("prior_min", "running_min", "following_min"):
        return F.least(local, carry)
    if kind == "lag":
        return F.when(F.col(_RN) == 1, carry).otherwise(local)
    return F.when(F.col(_LAST), carry).otherwise(local)


def ordered_scan(df: DataFrame, keys, order, bucket: Column | str, scans: list[Scan]) -> DataFrame:
    """Add one column per :class:`Scan`, computed in ``order`` within each key.

    ``order`` must be a total order within a key (ties make row numbers and
    lags arbitrary, as with any window). ``bucket`` must never decrease
    along ``order`` within a key; any such column gives the same result, and
    it only decides how the work is split. Pass a column name to reuse a
    bucket column across several scans.
    """
    keys = list(keys)
    order = list(order)
    if isinstance(bucket, str):
        # An existing column: kept in the output, so a later scan with the
        # same keys and bucket finds the rows already clustered.
        bucket_name, staged = bucket, df
    else:
        bucket_name, staged = _BUCKET, df.withColumn(_BUCKET, bucket)
    part = keys + [bucket_name]
    values = {}
    for i, s in enumerate(scans):
        if s.value is not None:
            values[i] = f"_scan_v{i}"
            staged = staged.withColumn(values[i], s.value)

    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    rev = Window.partitionBy(*part).orderBy(*[c.desc() for c in order_cols])
    local_cols = [F.row_number().over(w).alias(_RN), F.lead(F.lit(1)).over(w).isNull().alias(_LAST)]
    for i, s in enumerate(scans):
        v = F.col(values[i]) if i in values else None
        local_cols.append(_local_expr(s.kind, v, w, rev).alias(f"_scan_l{i}"))
    local = staged.select("*", *local_cols)

    # The summary is aggregated from the input, not from the window's output:
    # it is a partial (map-side) aggregation with a small shuffle, where the
    # window's output would have to be shuffled a second time in full.
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    summary = staged.groupBy(*part).agg(*[
        _summary_expr(s.kind, F.col(values[i]) if i in values else None, order_struct).alias(f"_scan_s{i}")
        for i, s in enumerate(scans)])
    cw = Window.partitionBy(*keys).orderBy(bucket_name) if keys else Window.orderBy(bucket_name)
    cw_rev = (Window.partitionBy(*keys) if keys else Window).orderBy(F.col(bucket_name).desc())
    carry = summary.select(*part, *[
        _carry_expr(s.kind, F.col(f"_scan_s{i}"), cw, cw_rev).alias(f"_scan_c{i}") for i, s in enumerate(scans)])

    joined = local.join(carry, on=part, how="inner")
    out = joined.select("*", *[
        _combine(s.kind, F.col(f"_scan_l{i}"), F.col(f"_scan_c{i}")).alias(s.name)
        for i, s in enumerate(scans)])
    drop = [_RN, _LAST] + list(values.values()) + ([_BUCKET] if bucket_name == _BUCKET else [])
    drop += [f"_scan_{p}{i}" for i in range(len(scans)) for p in ("l", "c")]
    return out.drop(*drop)


MIN_ROWS_PER_BUCKET = 10_000
MAX_ROWS_PER_BUCKET = 1_000_000


def slice_width(df: DataFrame, value: Column, rows_per_bucket: int | None = None) -> int:
    """Width of equal slices of ``value`` holding about ``rows_per_bucket`` rows each.

    One aggregate pass whose single row comes back to the driver: the row
    count and the 0.1 % and 99.9 % quantiles of ``value``, so a few stray
    timestamps far from the rest do not stretch the range. With the width,
    ``floor(value / width)`` puts at most about ``rows_per_bucket`` rows of
    any one key into a bucket when rows are spread evenly over the range.

    By default a bucket holds a quarter of the rows one core would get
    (between 10 thousand and 1 million rows), so even a key holding most
    of the data is spread over every core.
    """
    row = df.agg(F.count(value).alias("n"),
                 F.percentile_approx(value, [0.001, 0.999], 1000).alias("q")).first()
    if not row or not row["n"] or row["q"] is None:
        return 1
    if rows_per_bucket is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_bucket = min(MAX_ROWS_PER_BUCKET, max(MIN_ROWS_PER_BUCKET, row["n"] // (4 * cores)))
    lo, hi = (int(x) for x in row["q"])
    span = hi - lo + 1
    buckets = max(1, math.ceil(row["n"] / max(1, rows_per_bucket)))
    return max(1, math.ceil(span / buckets))


def slices(value: Column, width: int) -> Column:
    """Bucket column ``floor(value / width)``; never decreases as ``value`` grows.

    Declared non-null (a null value falls into bucket 0), so joins on the
    bucket do not make the optimizer infer and push down null checks.
    """
    return F.coalesce(F.floor(value / F.lit(width)).cast("long"), F.lit(0).cast("long"))


def _hot_keys(df: DataFrame, key: str, rows_per_bucket: int | None, *more: Column) -> tuple[list, int, int, Row]:
    """Keys with more rows than a task should hold, that number, rows of the largest key, and further aggregates.

    One aggregate pass with a frequent-items sketch. By default a task should hold a quarter of one
    core's rows, so there are at most four such keys per core, however large the input.
    """
    most = 4 * df.sparkSession.sparkContext.defaultParallelism
    top = F.expr(f"approx_top_k(`{key}`, {most}, {max(1024, 8 * most)})")
    row = df.agg(F.count(F.lit(1)).alias("n"), top.alias("top"), *more).first()
    limit = rows_per_bucket or max(MIN_ROWS_PER_BUCKET, row["n"] // most)
    hot = [x["item"] for x in row["top"] if x["count"] > limit]
    return hot, limit, max((x["count"] for x in row["top"]), default=0), row


def hot_key_slices(df: DataFrame, key: str, value: Column, rows_per_bucket: int | None = None) -> Column:
    """Bucket column for a scan per ``key`` in the order of ``value``, a whole number.

    A key that holds a large share of the rows is cut into equal slices of ``value``, of at most about
    a million rows; each other key is one bucket. The sketch may miss or add a key near the limit,
    which changes how the work is split and never the result.
    """
    hot, limit, largest, row = _hot_keys(df, key, rows_per_bucket,
                                         F.percentile_approx(value, [0.001, 0.999], 1000).alias("q"))
    if not hot:
        return F.lit(0).cast("long")
    lo, hi = (int(x) for x in row["q"])
    width = math.ceil((hi - lo + 1) / math.ceil(largest / min(limit, MAX_ROWS_PER_BUCKET)))
    return F.when(F.col(key).isin(hot), slices(value, width)).otherwise(F.lit(0).cast("long"))


def hot_key_buckets(df: DataFrame, key: str, part: Column, rows_per_bucket: int | None = None) -> Column:
    """Bucket column that divides the keys holding a large share of the rows by ``part``, a text, and no others."""
    hot = _hot_keys(df, key, rows_per_bucket)[0]
    return F.when(F.col(key).isin(hot), part).otherwise(F.lit("")) if hot else F.lit("")


def keyed_row_number(df: DataFrame, keys, order, bucket: Column, name: str = "row_no") -> DataFrame:
    """1-based position of each row in its key's order."""
    return ordered_scan(df, keys, order, bucket, [Scan(name, "row_number")])
