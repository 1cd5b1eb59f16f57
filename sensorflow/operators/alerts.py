"""Per-sensor alerts over event time: rising temperature and silence.

Each id's readings are taken in ``(ts_ms, arrival order)``. A timer at ``T``
fires after every reading with time at or before ``T`` and before any later
one. ``horizon`` is how far time has advanced: the highest valid time of the
whole input in batch, the watermark in a stream; timers at or beyond it
have not fired yet.

* :func:`rising_alerts` - the intended rule: a rise at ``t`` alerts at
  ``t + interval`` unless the id falls by then. It is a closed form over
  the previous and the next falling reading, computed with bucketed scans.
* :func:`rising_timer_alerts` - the rule as a timer program: each rise sets a
  timer, a fall cancels only the newest remembered timer, any firing forgets
  it. That is a true sequential fold, but a pause longer than the interval
  lets every timer fire, so each id is folded from pause to pause, on its own
  task if need be. Rows stream through Arrow batches with a small state (last
  temperature, pending timers).
* :func:`silence_alerts` - after a reading at ``t`` with next time ``n``,
  alerts at ``t + k * interval`` while before ``n`` and the horizon.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.readings import ARRIVAL_ORDER
from sensorflow.operators.scan import Scan, ordered_scan
from sensorflow.operators.windows import session_starts

DEFAULT_INTERVAL_MS = 120_000
EVENT_ORDER = ("ts_ms", *ARRIVAL_ORDER)
_ALERT_RUN = 10_000


def highest_time(readings: DataFrame, ts_col: str = "ts_ms") -> Column:
    """The highest time of the input, as a scalar subquery usable in expressions."""
    return readings.select(F.max(ts_col)).scalar()


def with_neighbours(readings: DataFrame, bucket: Column, order=EVENT_ORDER) -> DataFrame:
    """Each reading with the id's previous temperature, next time and next falling time.

    One bucketed pass (see :mod:`sensorflow.operators.scan`): inside each
    ``(id, bucket)`` the previous temperature, the next time and the first
    later fall come from window functions over one shuffle. Only a bucket's
    first row cannot tell locally whether it is a fall; the summary table
    knows, from the previous bucket's last temperature, and carries the
    first fall of every later bucket back. The rising and silence rules both
    start from this, so computing several alert kinds shares the work.
    """
    o = [F.col(c) for c in order]
    part = ["id", "_nb_bucket"]
    staged = readings.select("id", "temperature", *order).withColumn("_nb_bucket", bucket)
    w = Window.partitionBy(*part).orderBy(*o)
    rev = Window.partitionBy(*part).orderBy(*[c.desc() for c in o])
    local = (staged
             .withColumn("_nb_rn", F.row_number().over(w))
             .withColumn("_nb_prev", F.lag("temperature").over(w))
             .withColumn("_nb_next", F.lead("ts_ms").over(w))
             .withColumn("_nb_fall", F.when(F.col("temperature") < F.col("_nb_prev"), F.col("ts_ms")))
             .withColumn("_nb_next_fall", F.min("_nb_fall").over(rev.rowsBetween(Window.unboundedPreceding, -1))))
    first = F.struct(*o)
    summary = staged.groupBy(*part).agg(
        F.min_by("ts_ms", first).alias("_s_first_ts"), F.min_by("temperature", first).alias("_s_first_t"),
        F.max_by("temperature", first).alias("_s_last_t"))
    falls = local.where(F.col("_nb_rn") > 1).groupBy(*part).agg(F.min("_nb_fall").alias("_s_fall"))
    cw = Window.partitionBy("id").orderBy("_nb_bucket")
    cw_rev = Window.partitionBy("id").orderBy(F.col("_nb_bucket").desc())
    prev_last = F.lag("_s_last_t").over(cw)
    carry = (summary.join(falls, part, "left")
             .withColumn("_c_prev_t", prev_last)
             .withColumn("_c_next_first", F.lead("_s_first_ts").over(cw))
             .withColumn("_c_bucket_fall", F.least(
                 F.col("_s_fall"), F.when(F.col("_s_first_t") < F.col("_c_prev_t"), F.col("_s_first_ts"))))
             .withColumn("_c_later_fall",
                         F.min("_c_bucket_fall").over(cw_rev.rowsBetween(Window.unboundedPreceding, -1)))
             .select(*part, "_c_prev_t", "_c_next_first", "_c_later_fall"))
    joined = local.join(carry, part)
    return joined.select(
        "id", "temperature", *order,
        F.when(F.col("_nb_rn") == 1, F.col("_c_prev_t")).otherwise(F.col("_nb_prev")).alias("_prev_t"),
        F.coalesce(F.col("_nb_next"), F.col("_c_next_first")).alias("_next_ts"),
        F.least(F.col("_nb_next_fall"), F.col("_c_later_fall")).alias("_next_fall"))


def rising_from(neighbours: DataFrame, horizon: Column, interval_ms: int = DEFAULT_INTERVAL_MS) -> DataFrame:
    """Rising alerts from :func:`with_neighbours` output."""
    due = F.try_add("ts_ms", F.lit(interval_ms))  # null beyond 64 bits, which no horizon passes
    fires = ((F.col("temperature") > F.col("_prev_t"))
             & (F.col("_next_fall").isNull() | (F.col("_next_fall") > due))
             & (due < horizon))
    return (neighbours.where(fires)
            .select("id", due.alias("alert_ms"), F.lit(interval_ms).cast("long").alias("interval_ms"))
            .dropDuplicates(["id", "alert_ms"]))


def silence_from(neighbours: DataFrame, horizon: Column, interval_ms: int = DEFAULT_INTERVAL_MS,
                 repeat: bool = True) -> DataFrame:
    """Silence alerts from a DataFrame with each reading's next time ``_next_ts``.

    A silence of more milliseconds than 64 bits hold gives none.
    """
    limit = F.least(F.coalesce(F.col("_next_ts"), horizon), horizon)
    count = F.floor((F.try_subtract(limit, F.col("ts_ms")) - F.lit(1)) / F.lit(interval_ms)).cast("long")
    if not repeat:
        count = F.least(count, F.lit(1).cast("long"))
    # A long silence is cut into runs of alerts first, so that no row holds all their numbers.
    run = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_count"), F.lit(_ALERT_RUN).cast("long")))
    due = neighbours.withColumn("_count", count).where("_count >= 1").withColumn("_from", run)
    due = due.withColumn("_k", F.explode(F.sequence("_from", F.least(F.col("_count"), F.col("_from") + F.lit(_ALERT_RUN - 1)))))
    return due.select("id", (F.col("ts_ms") + F.col("_k") * F.lit(interval_ms)).alias("alert_ms"),
                      F.col("ts_ms").alias("last_ts_ms"), F.col("temperature").alias("last_temperature"))


def rising_alerts(readings: DataFrame, bucket: Column, interval_ms: int = DEFAULT_INTERVAL_MS,
                  horizon: Column | None = None, order=EVENT_ORDER) -> DataFrame:
    """``(id, alert_ms, interval_ms)`` for every rise not followed by a fall within the interval.

    A rise is a temperature above the id's previous one, a fall one below;
    equal readings change nothing and the first reading is no rise. A fall
    at exactly ``t + interval`` still cancels. Rises sharing an alert time
    give one row.
    """
    horizon = horizon if horizon is not None else highest_time(readings)
    return rising_from(with_neighbours(readings, bucket, order), horizon, interval_ms)


_FOLDED = ("id", "session_start", "previous_value", "ts_ms", "temperature")


def _timer_fold(interval_ms: int, horizon: int):
    """Per-partition fold over rows sorted by (id, stretch, time, arrival); a stretch lies between two pauses."""

    def run(batches):
        cur = None
        last = 0.0
        remembered = None
        pending: set[int] = set()
        heap: list[int] = []
        out_ids: list[str] = []
        out_ms: list[int] = []

        def fire_before(limit):
            nonlocal remembered
            while heap and heap[0] < limit:
                t = heapq.heappop(heap)
                if t in pending:
                    pending.discard(t)
                    if t < horizon:
                        out_ids.append(cur[0])
                        out_ms.append(t)
                        remembered = None

        for pdf in batches:
            for *key, before, ts, temp in zip(*[pdf[c].tolist() for c in _FOLDED], strict=True):
                if key != cur:
                    if cur is not None:
                        fire_before(horizon)
                    cur, last, remembered = key, before, None
                    pending.clear()
                    heap.clear()
                fire_before(ts)
                if temp < last:
                    if remembered is not None:
                        pending.discard(remembered)
                    remembered = None
                elif temp > last:
                    t = ts + interval_ms
                    if t not in pending:
                        pending.add(t)
                        heapq.heappush(heap, t)
                    remembered = t
                last = temp
            if out_ids:
                yield pd.DataFrame({"id": out_ids, "alert_ms": out_ms})
                out_ids, out_ms = [], []
        if cur is not None:
            fire_before(horizon)
        if out_ids:
            yield pd.DataFrame({"id": out_ids, "alert_ms": out_ms})

    return run


def rising_timer_alerts(readings: DataFrame, interval_ms: int = DEFAULT_INTERVAL_MS, horizon: int | None = None,
                        order=EVENT_ORDER, bucket: Column | None = None) -> DataFrame:
    """``(id, alert_ms)`` for every timer firing of the timer program (see module doc).

    State starts at temperature 0.0 with no remembered timer, so a first
    reading above zero is a rise. ``horizon`` defaults to the highest time,
    fetched as one scalar. An id that never pauses for longer than the
    interval is folded by one task, in constant memory. ``bucket`` splits the
    search for pauses, as in the other alert rules.
    """
    if horizon is None:
        horizon = readings.agg(F.max("ts_ms")).first()[0]
    if horizon is None:
        horizon = 0
    stretches = session_starts(readings.select("id", "temperature", *order), interval_ms, F.lit(0) if bucket is None else bucket,
                               tiebreak=[c for c in order if c != "ts_ms"], previous="temperature")
    ordered = (stretches.withColumn("previous_value", F.coalesce("previous_value", F.lit(0.0)))
               .repartition("id", "session_start").sortWithinPartitions("id", "session_start", *order).select(*_FOLDED))
    return ordered.mapInPandas(_timer_fold(int(interval_ms), int(horizon)), "id string, alert_ms long")


def silence_alerts(readings: DataFrame, bucket: Column, interval_ms: int = DEFAULT_INTERVAL_MS,
                   horizon: Column | None = None, repeat: bool = True, order=EVENT_ORDER) -> DataFrame:
    """``(id, alert_ms, last_ts_ms, last_temperature)`` for every silence alert.

    After a reading at ``t`` whose next reading of the id is at ``n``,
    alerts fire at ``t + k * interval`` (``k = 1, 2, ...``, or only ``k = 1``
    when ``repeat`` is false) while that time is before ``n`` (a reading at
    exactly that time prevents it) and before the horizon. The reported
    reading is the last one at or before the alert.
    """
    horizon = horizon if horizon is not None else highest_time(readings)
    staged = readings.select("id", "temperature", *order).withColumn("_alert_bucket", bucket)
    with_next = ordered_scan(staged, ["id"], order, "_alert_bucket",
                             [Scan("_next_ts", "lead", F.col("ts_ms"))])
    return silence_from(with_next, horizon, interval_ms, repeat)


def silence_gaps(readings: DataFrame, bucket: Column, interval_ms: int = DEFAULT_INTERVAL_MS) -> DataFrame:
    """Per id, each pair of consecutive distinct times further apart than the interval; ``gap_ms`` is null beyond 64 bits."""
    times = readings.select("id", "ts_ms").distinct().withColumn("_gap_bucket", bucket)
    with_next = ordered_scan(times, ["id"], ["ts_ms"], "_gap_bucket", [Scan("_next", "lead", F.col("ts_ms"))])
    gap = F.try_subtract("_next", "ts_ms")
    return (with_next.where(F.col("_next").isNotNull() & F.coalesce(gap > interval_ms, F.lit(True)))
            .select("id", F.col("ts_ms").alias("gap_start_ms"), F.col("_next").alias("gap_end_ms"), gap.alias("gap_ms")))


def rising_episodes(readings: DataFrame, bucket: Column, interval_ms: int = DEFAULT_INTERVAL_MS, order=EVENT_ORDER) -> DataFrame:
    """Per id, each stretch without a fall that lasts at least the interval and ends warmer than it began.

    Equal temperatures and silences do not end a stretch. Returns ``start_ms``, ``end_ms``, the temperatures
    of the first and last reading, and the number of readings.
    """
    at, temperature = F.struct(*order), F.col("temperature")
    staged = readings.select("id", "temperature", *order).withColumn("_bucket", bucket)
    before = ordered_scan(staged, ["id"], order, "_bucket", [Scan("_before", "lag", temperature)])
    begins = F.when(F.col("_before").isNull() | (temperature < F.col("_before")), at)
    pieces = ordered_scan(before, ["id"], order, "_bucket", [Scan("_begin", "running_max", begins)])
    found = pieces.groupBy("id", "_begin").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"),
        F.min_by("temperature", at).alias("start_temperature"), F.max_by("temperature", at).alias("end_temperature"),
        F.count(F.lit(1)).alias("readings"))
    lasts = F.coalesce(F.try_subtract("end_ms", "start_ms") >= interval_ms, F.lit(True))  # null: too long for a number
    return found.where(lasts & (F.col("end_temperature") > F.col("start_temperature"))).drop("_begin")


def delivery_gaps(readings: DataFrame, slices_by: Callable[[DataFrame, Column], Column],
                  interval_ms: int = DEFAULT_INTERVAL_MS) -> DataFrame:
    """Per id, each pause in arrivals longer than the interval, and the readings taken in it that came late.

    A reading is late when it arrived more than the interval after its time. ``slices_by(frame, time)`` gives
    the bucket column for scans per id in the order of a time. No id's readings are joined with its gaps: both
    are put in one order, where each reading finds the latest gap that began before it.
    """
    timed = readings.select("id", F.unix_micros("arrival_ts").alias("at"), F.try_multiply("ts_ms", F.lit(1000)).alias("taken"))
    arrivals = timed.select("id", "at").distinct()
    following = ordered_scan(arrivals, ["id"], ["at"], slices_by(arrivals, F.col("at")), [Scan("until", "lead", F.col("at"))])
    gaps = following.where(F.col("until") - F.col("at") > interval_ms * 1000)
    late = timed.where(F.col("taken") < F.col("at") - interval_ms * 1000)
    events = gaps.select("id", "at", "until").unionByName(
        late.select("id", F.col("taken").alias("at"), F.lit(None).cast("long").alias("until")))
    is_gap = F.col("until").isNotNull()
    # A gap comes before the readings taken at its very start.
    order = [F.col("at"), F.col("until").isNull()]
    latest = ordered_scan(events, ["id"], order, slices_by(events, F.col("at")),
                          [Scan("gap", "running_max", F.when(is_gap, F.struct("at", "until")))])
    return (latest.where(F.col("gap").isNotNull()).groupBy("id", "gap")
            .agg(F.count_if(~is_gap & (F.col("at") < F.col("gap.until"))).alias("delayed_readings"))
            .select("id", F.timestamp_micros("gap.at").alias("gap_start"), F.timestamp_micros("gap.until").alias("gap_end"),
                    "delayed_readings"))
