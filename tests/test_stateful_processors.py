"""How often the stateful processors use their state, with a store in memory in place of Spark's."""

from types import SimpleNamespace

import pandas as pd
import pytest

from sensorflow.streaming.processors import RisingAlerts, RisingTimerProgram, SilenceAlerts, SilenceByClock, ends_of_pauses


class Store:
    """States and timers of one key; counts how often a state is used."""

    def __init__(self):
        self.calls, self.timers = 0, set()
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.discard
        self.listTimers = lambda: iter(self.timers)

    def getValueState(self, name, schema):
        held = []

        def use(f):
            def run(*args):
                self.calls += 1
                return f(*args)
            return run

        return SimpleNamespace(exists=use(lambda: bool(held)), get=use(lambda: held[0]), update=use(lambda v: held.__setitem__(slice(None), [v])))

    def getListState(self, name, schema):
        held = []
        return SimpleNamespace(exists=lambda: bool(held), get=lambda: iter(held), put=lambda v: held.__setitem__(slice(None), v), clear=held.clear)

    def getMapState(self, name, key_schema, value_schema):
        self.map = {}
        return SimpleNamespace(keys=lambda: iter(self.map), getValue=self.map.get, updateValue=self.map.__setitem__, removeKey=self.map.pop)


def test_a_busy_sensor_loads_its_clock_state_once():
    second = 1_000_000
    at = [i * second // 100 for i in range(50_000)] + [900 * second]  # 500 s without a pause, then 400 s of silence
    rows = pd.DataFrame({"id": "a", "valid": True, "arrival_us": at, "kafka_partition": 0, "kafka_offset": range(len(at)), "ts_ms": range(len(at)), "temperature": 1.5})
    kept = list(ends_of_pauses(120_000)([rows]))
    assert sum(map(len, kept)) <= 12
    for batches in (kept, [rows]):
        store, processor = Store(), SilenceByClock(120_000, False)
        processor.init(store)
        (alerts,) = processor.handleInputRows(("a",), iter(batches), None)
        assert store.calls <= 3 and store.timers == {1_020_001}
        assert alerts.values.tolist() == [["a", at[-2] + 120 * second, at[-2] + 360 * second, at[-2], 49_999, 1.5]]


@pytest.mark.parametrize("make", [RisingAlerts, RisingTimerProgram, SilenceAlerts])
def test_waiting_rows_are_kept_in_chunks_and_applied_in_order(make):
    n = 120_000
    rows = pd.DataFrame({"ts_ms": [i * 1000 + (i // 5000) * 300_000 for i in range(n)], "arrival_ts": pd.Timestamp("2026-03-02"), "kafka_partition": 0,
                         "kafka_offset": range(n), "temperature": [float(i % 1000) for i in range(n)]})
    end = SimpleNamespace(getCurrentWatermarkInMs=lambda: int(rows["ts_ms"].max()) + 60_000)
    start, middle = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0), SimpleNamespace(getCurrentWatermarkInMs=lambda: 40_000_000)
    found = []
    for order, steps in ((rows, [end]), (rows.sample(frac=1, random_state=1), [middle, end])):
        store, processor = Store(), make(120_000)
        processor.init(store)
        batches = [order.iloc[i:i + 7000] for i in range(0, n, 7000)]
        alerts = list(processor.handleInputRows(("a",), iter(batches), start))
        assert all(len(v[0]) <= 400_000 for v in store.map.values())
        for step in steps:
            store.timers.clear()
            alerts += processor.handleExpiredTimer(("a",), step, None)
        assert not store.map
        found.append(pd.concat(alerts).values.tolist())
    assert found[0] == found[1] and len(found[0]) > 20
