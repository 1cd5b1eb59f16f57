"""Stateful processors for ``groupBy(key).transformWithStateInPandas``.

Each keeps a small value per key in the state store (RocksDB), which is
checkpointed with the query, so counts survive a stop and restart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

RUNNING_COUNT_OUTPUT = "path string, line_no long, pos int, word string, running_count long"


class RunningWordCount(StatefulProcessor):
    """Numbers each word's occurrences 1, 2, ... across micro-batches.

    Within a micro-batch a word's rows are numbered in ``(path, line_no,
    pos)`` order; the state holds how many were numbered before. Only the
    batch's rows of one word are held at a time.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True)
        batch = batch.sort_values(["path", "line_no", "pos"], kind="mergesort")
        before = self.seen.get()[0] if self.seen.exists() else 0
        batch["running_count"] = range(before + 1, before + 1 + len(batch))
        self.seen.update((before + len(batch),))
        yield batch[["path", "line_no", "pos", "word", "running_count"]]

    def close(self) -> None:
        pass


_WAITING = np.dtype([("ts_ms", "i8"), ("arrival_us", "i8"), ("kafka_partition", "i8"), ("kafka_offset", "i8"), ("temperature", "f8")])
_CHUNK = 10_000
RISING_OUTPUT = "id string, alert_ms long, interval_ms long"
SILENCE_OUTPUT = "id string, alert_ms long, last_ts_ms long, last_temperature double"


class _EventTimeAlerts(StatefulProcessor):
    """Shared part of the alert processors: buffer rows until the watermark passes them.

    Rows of a sensor arrive out of order. They wait in a map state until
    the watermark reaches their time and are then applied in ``(ts_ms,
    arrival)`` order, so the result does not depend on how micro-batches
    were cut. One event-time timer per sensor, at the earliest pending
    time (a buffered row or a due alert), makes progress even when the
    sensor sends nothing more. Until that time new rows are only added.
    The map holds chunks of packed rows under their earliest time. They are
    taken in that order, so of a busy sensor only chunks that overlap in
    time are in memory together.
    Input rows need ``ts_ms``, ``temperature``, ``arrival_ts``,
    ``kafka_partition`` and ``kafka_offset``.
    """

    def __init__(self, interval_ms: int):
        self.interval_ms = int(interval_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getMapState("buffer", StructType([StructField("first", LongType()), StructField("number", LongType())]),
                                         StructType([StructField("rows", BinaryType())]))
        self.waiting = handle.getValueState("next", StructType([StructField("timer", LongType()), StructField("chunks", LongType())]))
        self.init_state(handle)

    def init_state(self, handle) -> None:
        raise NotImplementedError

    def load(self) -> None:
        """Read the sensor's state into memory, where the next three methods work."""
        raise NotImplementedError

    def apply_row(self, ts_ms: int, temperature: float) -> None:
        raise NotImplementedError

    def flush_until(self, key, limit_ms: int, out) -> None:
        """Emit what is due strictly before ``limit_ms``."""
        raise NotImplementedError

    def next_due(self) -> int | None:
        raise NotImplementedError

    def store(self) -> None:
        raise NotImplementedError

    def _set_timer(self, before: int | None, at: int | None) -> None:
        if before != at:
            if before is not None:
                self.handle.deleteTimer(before)
            if at is not None:
                self.handle.registerTimer(at)
        self.waiting.update((at, self.chunks))

    def _keep(self, rows: np.ndarray) -> None:
        """Add rows, which are in order of time, to the waiting ones."""
        for i in range(0, len(rows), _CHUNK):
            chunk = rows[i:i + _CHUNK]
            self.buffer.updateValue((int(chunk["ts_ms"][0]), self.chunks), (chunk.tobytes(),))
            self.chunks += 1

    def _apply(self, key, rows: np.ndarray, until: int, out) -> np.ndarray:
        """Apply the rows up to a time, in order, and return the others."""
        rows = rows[np.lexsort([rows[f] for f in reversed(_WAITING.names)])]
        n = int(np.searchsorted(rows["ts_ms"], until, "right"))
        for ts_ms, temperature in zip(rows["ts_ms"][:n].tolist(), rows["temperature"][:n].tolist()):
            self.flush_until(key, ts_ms, out)
            self.apply_row(ts_ms, temperature)
        return rows[n:]

    def _advance(self, key, watermark: int, timer: int | None):
        self.load()
        out, taken, size, enough = [], [np.empty(0, _WAITING)], 0, 5 * _CHUNK
        chunks = sorted(self.buffer.keys())
        due = [c for c in chunks if c[0] <= watermark]
        for chunk in due:
            if size > enough:  # no later chunk has rows before this one's first
                taken = [self._apply(key, np.concatenate(taken), chunk[0] - 1, out)]
                size = len(taken[0])
                enough = max(5 * _CHUNK, 2 * size)
                if out:
                    yield pd.DataFrame(out, columns=self.columns)
                    out = []
            taken.append(np.frombuffer(self.buffer.getValue(chunk)[0], _WAITING))
            size += len(taken[-1])
            self.buffer.removeKey(chunk)
        rest = self._apply(key, np.concatenate(taken), watermark, out)
        self.flush_until(key, watermark + 1, out)
        self.store()
        self._keep(rest)
        times = [int(rest["ts_ms"][0]) if len(rest) else None, chunks[len(due)][0] if len(due) < len(chunks) else None, self.next_due()]
        self._set_timer(timer, min((t for t in times if t is not None), default=None))
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def handleInputRows(self, key, rows, timerValues):
        timer, self.chunks = self.waiting.get() if self.waiting.exists() else (None, 0)
        earliest = timer
        for batch in rows:
            new = np.empty(len(batch), _WAITING)
            for name in _WAITING.names:
                new[name] = batch["arrival_ts"].astype("int64") // 1000 if name == "arrival_us" else batch[name]
            new = new[np.argsort(new["ts_ms"], kind="stable")]
            self._keep(new)
            first = int(new["ts_ms"][0])
            earliest = first if earliest is None else min(first, earliest)
        watermark = timerValues.getCurrentWatermarkInMs()
        if earliest > watermark:
            self._set_timer(timer, earliest)
        else:
            yield from self._advance(key, watermark, timer)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.chunks = self.waiting.get()[1]
        yield from self._advance(key, timerValues.getCurrentWatermarkInMs(), None)

    def close(self) -> None:
        pass


def _put(state, values) -> None:
    """Replace a list state of single numbers."""
    if values:
        state.put([(v,) for v in sorted(values)])
    else:
        state.clear()


class RisingAlerts(_EventTimeAlerts):
    """Alert ``interval`` after a rise unless the sensor falls by then (a fall at the deadline counts)."""

    columns = ["id", "alert_ms", "interval_ms"]

    def init_state(self, handle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("t", DoubleType())]))
        self.due = handle.getListState("due", StructType([StructField("at", LongType())]))

    def load(self) -> None:
        self.temperature = self.last.get()[0] if self.last.exists() else None
        self.alerts = {d[0] for d in self.due.get()} if self.due.exists() else set()

    def store(self) -> None:
        if self.temperature is not None:
            self.last.update((self.temperature,))
        _put(self.due, self.alerts)

    def flush_until(self, key, limit_ms, out) -> None:
        fired = {d for d in self.alerts if d < limit_ms}
        out.extend((key[0], d, self.interval_ms) for d in sorted(fired))
        self.alerts -= fired

    def apply_row(self, ts_ms, temperature) -> None:
        if self.temperature is not None:
            if temperature > self.temperature:
                self.alerts.add(ts_ms + self.interval_ms)
            elif temperature < self.temperature:
                self.alerts.clear()
        self.temperature = temperature

    def next_due(self):
        return min(self.alerts, default=None)


class SilenceAlerts(_EventTimeAlerts):
    """Alert every ``interval`` of silence after a reading, reporting that reading."""

    columns = ["id", "alert_ms", "last_ts_ms", "last_temperature"]

    def __init__(self, interval_ms: int, repeat: bool = True):
        super().__init__(interval_ms)
        self.repeat = repeat

    def init_state(self, handle) -> None:
        self.last = handle.getValueState("last", StructType([
            StructField("ts", LongType()), StructField("t", DoubleType()), StructField("next", LongType())]))

    def load(self) -> None:
        self.reading = self.last.get() if self.last.exists() else (None, None, None)

    def store(self) -> None:
        if self.reading[0] is not None:
            self.last.update(tuple(self.reading))

    def flush_until(self, key, limit_ms, out) -> None:
        ts, temp, due = self.reading
        while due is not None and due < limit_ms:
            out.append((key[0], due, ts, temp))
            due = due + self.interval_ms if self.repeat else None
        self.reading = (ts, temp, due)

    def apply_row(self, ts_ms, temperature) -> None:
        self.reading = (ts_ms, temperature, ts_ms + self.interval_ms)

    def next_due(self):
        return self.reading[2]


CLOCK_SILENCE_OUTPUT = "id string, first_us long, until_us long, last_us long, last_ts_ms long, last_temperature double"
_RUN_OF_ALERTS = 10_000


def ends_of_pauses(interval_ms: int):
    """For ``mapInPandas``: the rows of a sensor that can begin or end a pause in arrivals longer than ``interval_ms``.

    Between the first and the last arrival of one interval of the clock no such pause lies, so each batch keeps
    only those two. A busy sensor then sends few rows to its state.
    """
    interval_us = 1000 * int(interval_ms)

    def run(batches):
        for rows in batches:
            rows = rows.sort_values(["arrival_us", "kafka_partition", "kafka_offset"])
            place = pd.DataFrame({"id": rows["id"], "valid": rows["valid"], "part": rows["arrival_us"] // interval_us})
            yield rows[~place.duplicated(keep="first") | ~place.duplicated(keep="last")]

    return run


class SilenceByClock(StatefulProcessor):
    """Alert every ``interval`` after a sensor's last arrival, by the clock, until it sends again.

    Rows need ``arrival_us`` (microseconds), ``kafka_partition``, ``kafka_offset``, ``valid``, ``ts_ms`` and
    ``temperature``; invalid ones are passed over. The clock is the processing time, or else the watermark.
    Successive alerts of one silence are one row, with the times of the first and the last of them. A sensor's
    state is loaded once for a batch and stored once.
    """

    def __init__(self, interval_ms: int, processing_time: bool):
        self.interval_us = 1000 * int(interval_ms)
        self.processing_time = processing_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", StructType([
            StructField("at", LongType()), StructField("ts", LongType()), StructField("t", DoubleType()), StructField("due", LongType())]))

    def _alerts(self, key, state: tuple, before: int, out: list) -> tuple:
        """Emit what is due before a time, and return the state after that."""
        at, ts, t, due = state
        while due < before:
            until = due + min((before - 1 - due) // self.interval_us, _RUN_OF_ALERTS - 1) * self.interval_us
            out.append((key[0], due, until, at, ts, t))
            due = until + self.interval_us
        return at, ts, t, due

    def _store(self, before: tuple | None, state: tuple) -> None:
        """Keep the state, with a timer just after the next alert is due."""
        self.last.update(state)
        old, new = before and before[3] // 1000 + 1, state[3] // 1000 + 1
        if old != new:
            if old is not None:
                self.handle.deleteTimer(old)
            self.handle.registerTimer(new)

    @staticmethod
    def _frame(out: list):
        if out:
            yield pd.DataFrame(out, columns=["id", "first_us", "until_us", "last_us", "last_ts_ms", "last_temperature"])

    def handleInputRows(self, key, rows, timerValues):
        fields = ["arrival_us", "kafka_partition", "kafka_offset", "ts_ms", "temperature"]
        batch = pd.concat([r.loc[r["valid"], fields] for r in rows], ignore_index=True).sort_values(fields[:3])
        if batch.empty:
            return
        before = state = self.last.get() if self.last.exists() else None
        out = []
        for at, ts, t in zip(batch["arrival_us"].tolist(), batch["ts_ms"].tolist(), batch["temperature"].tolist()):
            if state is not None:
                self._alerts(key, state, at, out)
            state = (int(at), int(ts), float(t), int(at) + self.interval_us)
        self._store(before, state)
        yield from self._frame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        now = timerValues.getCurrentProcessingTimeInMs() if self.processing_time else timerValues.getCurrentWatermarkInMs()
        out = []
        before = self.last.get()
        self._store(before, self._alerts(key, before, 1000 * now + 1, out))
        yield from self._frame(out)

    def close(self) -> None:
        pass


FOLD_OUTPUTS = {
    "running_min_by": "id string, path string, line_no long, min_timestamp long, min_temperature double",
    "running_reduce": "id string, path string, line_no long, timestamp long, temperature double",
    "count_window_min": "id string, group_no long, min_temperature double",
    "count_window_sum": "id string, reading_no long, temperature_sum double, readings long",
}


class ArrivalOrderFold(StatefulProcessor):
    """Per-key folds over rows in arrival order, one small state per key.

    Rows of a key are sorted by the ``order`` columns within each
    micro-batch; micro-batches follow each other in arrival order. Kinds:

    * ``running_min_by``: the coldest record so far, earliest on ties;
    * ``running_reduce``: minimum so far, own timestamp + 1 after the first row;
    * ``count_window_min``: minimum of every complete group of ``size`` rows;
    * ``count_window_sum``: at every ``slide``-th row, the sum of the last ``size``.

    Rows need ``temperature`` and ``timestamp``; the running kinds also
    ``path`` and ``line_no``.
    """

    def __init__(self, kind: str, order: list[str], size: int = 5, slide: int = 2):
        self.kind = kind
        self.order = list(order)
        self.size = size
        self.slide = slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("fold", StructType([
            StructField("n", LongType()), StructField("t", DoubleType()), StructField("ts", LongType())]))
        self.recent = handle.getListState("recent", StructType([StructField("t", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="mergesort")
        n, low, low_ts = self.state.get() if self.state.exists() else (0, None, None)
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        out = []
        for rec in batch.itertuples(index=False):
            n += 1
            t = rec.temperature
            if self.kind == "running_min_by":
                if low is None or t < low:
                    low, low_ts = t, rec.timestamp
                out.append((key[0], rec.path, rec.line_no, low_ts, low))
            elif self.kind == "running_reduce":
                low = t if low is None else min(low, t)
                out.append((key[0], rec.path, rec.line_no, rec.timestamp + (1 if n > 1 else 0), low))
            elif self.kind == "count_window_min":
                low = t if low is None or (n - 1) % self.size == 0 else min(low, t)
                if n % self.size == 0:
                    out.append((key[0], n // self.size, low))
            else:
                recent = (recent + [t])[-self.size:]
                if n % self.slide == 0:
                    out.append((key[0], n, float(sum(recent)), len(recent)))
        self.state.update((n, low, low_ts))
        if self.kind == "count_window_sum":
            self.recent.put([(x,) for x in recent])
        if out:
            cols = [c.split()[0] for c in FOLD_OUTPUTS[self.kind].split(", ")]
            yield pd.DataFrame(out, columns=cols)

    def close(self) -> None:
        pass


TIMER_PROGRAM_OUTPUT = "id string, alert_ms long"


class RisingTimerProgram(_EventTimeAlerts):
    """The rising-temperature timer program, applied in event-time order.

    Each rise above the last temperature (starting at 0.0) sets a timer at
    ``time + interval`` and remembers it; a fall cancels only the remembered
    timer and forgets it; any firing forgets it too. Timers fire once the
    watermark has passed them and every reading up to them was applied.
    """

    columns = ["id", "alert_ms"]

    def init_state(self, handle) -> None:
        self.vars = handle.getValueState("vars", StructType([
            StructField("last", DoubleType()), StructField("remembered", LongType())]))
        self.pending = handle.getListState("pending", StructType([StructField("at", LongType())]))

    def load(self) -> None:
        self.temperature, self.remembered = self.vars.get() if self.vars.exists() else (0.0, None)
        self.timers = {p[0] for p in self.pending.get()} if self.pending.exists() else set()

    def store(self) -> None:
        self.vars.update((self.temperature, self.remembered))
        _put(self.pending, self.timers)

    def flush_until(self, key, limit_ms, out) -> None:
        fired = {t for t in self.timers if t < limit_ms}
        if fired:
            out.extend((key[0], t) for t in sorted(fired))
            self.timers -= fired
            self.remembered = None

    def apply_row(self, ts_ms, temperature) -> None:
        if temperature < self.temperature:
            self.timers.discard(self.remembered)
            self.remembered = None
        elif temperature > self.temperature:
            self.remembered = ts_ms + self.interval_ms
            self.timers.add(self.remembered)
        self.temperature = temperature

    def next_due(self):
        return min(self.timers, default=None)
