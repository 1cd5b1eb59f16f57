"""Keyed windows: time windows, count windows and sessions.

Time windows are half-open and aligned to the epoch. On TIMESTAMP columns
they use Spark's ``window`` (one grouping column, partial aggregation, also
valid in streams); on epoch-millisecond BIGINT columns the window starts
are computed arithmetically and exploded, which is exact and needs no time
zone. Count windows and sessions depend on the order of a key's rows and
are computed per ``(key, bucket)`` with a small carry between buckets (see
:mod:`sensorflow.operators.scan`), so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.readings import ARRIVAL_ORDER


def time_window_agg(df: DataFrame, keys, time_col: str, size: str, slide: str | None, aggs) -> DataFrame:
    """Group by keys and ``window(time_col, size, slide)``; emit ``window_start`` and ``window_end``.

    A row falls into every window holding its time (one when tumbling).
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *rest)


def processing_time_min(readings: DataFrame, size: str = "5 seconds", time_col: str = "arrival_ts") -> DataFrame:
    """Per id and processing-time window: lowest temperature and the ts_ms of the last arrival."""
    last = F.max_by("ts_ms", F.struct(*ARRIVAL_ORDER))
    return time_window_agg(readings, ["id"], time_col, size, None,
                           [F.min("temperature").alias("min_temperature"), last.alias("last_timestamp")])


def sliding_min(readings: DataFrame, size: str = "5 seconds", slide: str = "3 seconds",
                time_col: str = "arrival_ts") -> DataFrame:
    """Per id and sliding window: lowest temperature."""
    return time_window_agg(readings, ["id"], time_col, size, slide,
                           [F.min("temperature").alias("min_temperature")])


def sliding_avg(readings: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                time_col: str = "event_time") -> DataFrame:
    """Per id and sliding event-time window: reading count and mean temperature."""
    return time_window_agg(readings, ["id"], time_col, size, slide,
                           [F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")])


def minute_stats(readings: DataFrame, size: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Per id and tumbling window: count, min, max and mean temperature."""
    return time_window_agg(readings, ["id"], time_col, size, None, [
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature")])


def hourly_as_published(readings: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """Per id and hour of ``ts_ms``, count and mean temperature as first published and as corrected by late arrivals.

    An hour is published ``delay_ms`` after its end, from what had arrived
    before that moment: 0 readings and a null mean if nothing had. An hour
    whose start is below all 64-bit numbers has a null start and isn't published.
    """
    hour = 3_600_000
    start = F.try_subtract("ts_ms", F.pmod("ts_ms", F.lit(hour)))
    in_time = F.unix_millis("arrival_ts") - F.lit(hour + delay_ms) < F.col("hour_start")
    early = F.when(in_time, F.col("temperature"))
    return (readings.withColumn("hour_start", start).groupBy("id", "hour_start")
            .agg(F.count(early).alias("published_readings"), F.avg(early).alias("published_avg"),
                 F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")))


def ms_window_starts(ts: Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Array of the starts of every ``[s, s + size)`` window holding ``ts``; ``s`` a multiple of slide."""
    slide_ms = slide_ms or size_ms
    last = ts - F.pmod(ts, F.lit(slide_ms))
    if slide_ms == size_ms:
        return F.array(last)
    first = (F.floor((ts - F.lit(size_ms)) / F.lit(slide_ms)).cast("long") + 1) * F.lit(slide_ms)
    return F.sequence(first, last, F.lit(slide_ms).cast("long"))


def with_ms_windows(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """One row per (row, window) with BIGINT ``window_start`` and ``window_end``."""
    return (df.withColumn("window_start", F.explode(ms_window_starts(F.col(ts_col), size_ms, slide_ms)))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def event_window_reduce(df: DataFrame, size_ms: int, slide_ms: int | None = None,
                        key: str = "id", ts_col: str = "ts_ms", value: str = "temperature") -> DataFrame:
    """Per key and epoch-ms window: ``readings``, ``ts_value`` = lowest time + readings - 1, value sum.

    The reducer ``(first time + 1 per further row, sum of values)`` is
    written in its order-free form, which equals it on ordered input.
    """
    windows = with_ms_windows(df, ts_col, size_ms, slide_ms)
    return (windows.groupBy(key, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("readings"), F.min(ts_col).alias("_first"),
                 F.sum(value).alias("temperature_sum"))
            .select(key, "window_start", "window_end", "readings",
                    (F.col("_first") + F.col("readings") - 1).alias("ts_value"), "temperature_sum"))


def count_window_min(numbered: DataFrame, size: int = 5, key: str = "id", n_col: str = "row_no",
                     value: str = "temperature") -> DataFrame:
    """Lowest value of each consecutive group of ``size`` rows per key; incomplete groups dropped.

    ``numbered`` carries each row's 1-based position in its key's order.
    Grouping by ``(key, group_no)`` spreads a hot key over many groups.
    """
    group_no = (F.floor((F.col(n_col) - 1) / F.lit(size)) + 1).cast("long")
    return (numbered.groupBy(key, group_no.alias("group_no"))
            .agg(F.min(value).alias("min_temperature"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == size).drop("_n"))


def count_window_sliding_sum(numbered: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                             n_col: str = "row_no", value: str = "temperature", block: int = 10_000) -> DataFrame:
    """At every ``slide``-th row of a key, the sum of its last ``size`` rows (fewer at the start).

    A key's rows are cut into blocks of ``block`` successive rows, so no key is
    held whole. The last ``size - 1`` rows of a block also go to the next
    one, whose first sums need them.
    """
    n = F.col(n_col)
    own, last_use = (F.floor((n + ahead) / F.lit(block)).cast("long") for ahead in (-1, size - 2))
    spread = numbered.select(key, n.alias("reading_no"), F.col(value).alias("_v"), own.alias("_own"),
                             F.explode(F.sequence(own, last_use)).alias("_block"))
    w = Window.partitionBy(key, "_block").orderBy("reading_no").rowsBetween(1 - size, 0)
    sums = spread.select(key, "reading_no", F.sum("_v").over(w).alias("temperature_sum"),
                         F.count(F.lit(1)).over(w).alias("readings"), (F.col("_own") == F.col("_block")).alias("_here"))
    return sums.where(F.col("_here") & (F.col("reading_no") % slide == 0)).drop("_here")


def _apart(later: Column, earlier: Column, gap_ms: int) -> Column:
    """Whether two times are more than the gap apart; a difference beyond 64 bits is."""
    return F.coalesce(F.try_subtract(later, earlier) > gap_ms, F.lit(True))


def session_starts(df: DataFrame, gap_ms: int, bucket: Column, key: str = "id", ts_col: str = "ts_ms",
                   tiebreak=(), previous: str | None = None) -> DataFrame:
    """Add ``session_start``: rows of a key at most ``gap_ms`` apart chain into one session.

    With ``previous``, also add ``previous_value``: that column's value in the key's row before, null if none.

    Exactly ``gap_ms`` apart still joins. One bucketed pass: inside each
    ``(key, bucket)`` a row opens a session when it is more than the gap
    after the previous row, and its session starts at the latest opening so
    far. Only a bucket's first row cannot tell locally; the summary table
    decides it from the previous bucket's last time and carries the latest
    opening of earlier buckets forward.
    """
    order = [F.col(ts_col), *[F.col(c) for c in tiebreak]]
    part = [key, "_ss_bucket"]
    ts = F.col(ts_col)
    staged = df.withColumn("_ss_bucket", bucket)
    value = F.lit(None) if previous is None else F.col(previous)
    w = Window.partitionBy(*part).orderBy(*order)
    local = (staged
             .withColumn("_ss_rn", F.row_number().over(w))
             .withColumn("_ss_previous", F.lag(value).over(w))
             .withColumn("_ss_open", F.when((F.col("_ss_rn") > 1) & _apart(ts, F.lag(ts_col).over(w), gap_ms), ts))
             .withColumn("_ss_local", F.max("_ss_open").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    summary = staged.groupBy(*part).agg(F.min(ts_col).alias("_s_first"), F.max(ts_col).alias("_s_last"),
                                        F.max_by(value, F.struct(*order)).alias("_s_value"))
    opens = local.groupBy(*part).agg(F.max("_ss_open").alias("_s_open"))
    cw = Window.partitionBy(key).orderBy("_ss_bucket")
    prev_last = F.lag("_s_last").over(cw)
    first_open = prev_last.isNull() | _apart(F.col("_s_first"), prev_last, gap_ms)
    carry = (summary.join(opens, part, "left")
             .withColumn("_c_first_open", first_open)
             .withColumn("_c_bucket_open", F.greatest("_s_open", F.when(F.col("_c_first_open"), F.col("_s_first"))))
             .withColumn("_c_before", F.max("_c_bucket_open").over(cw.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_c_value", F.lag("_s_value").over(cw))
             .select(*part, "_s_first", "_c_first_open", "_c_before", "_c_value"))
    start = (F.when(F.col("_ss_local").isNotNull(), F.col("_ss_local"))
             .when(F.col("_c_first_open"), F.col("_s_first"))
             .otherwise(F.col("_c_before")))
    joined = local.join(carry, part)
    before = F.when(F.col("_ss_rn") == 1, F.col("_c_value")).otherwise(F.col("_ss_previous")).alias("previous_value")
    return joined.select(*df.columns, start.alias("session_start"), *([] if previous is None else [before]))


def sessions(df: DataFrame, gap_ms: int, bucket: Column, aggs, key: str = "id", ts_col: str = "ts_ms",
             tiebreak=()) -> DataFrame:
    """One row per session: ``session_start``, ``session_end`` = last time + gap (null beyond 64 bits), and ``aggs``."""
    tagged = session_starts(df, gap_ms, bucket, key, ts_col, tiebreak)
    return (tagged.groupBy(key, "session_start")
            .agg(F.max(ts_col).alias("_last"), *aggs)
            .withColumn("session_end", F.try_add("_last", F.lit(gap_ms)))
            .drop("_last"))
