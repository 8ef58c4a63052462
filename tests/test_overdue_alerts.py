"""Overdue alerts from a stream that stops and goes on, against a plain look at all events."""

import random
from datetime import UTC, datetime

import pandas as pd
from log_samples import make_log
from shipflow.streaming import alerts

HOUR = 3600
START = 1_500_000_000


def run(spark, folder, waves, allowed):
    """Feed each wave of events, with a stop after it; returns the alerts after every wave."""
    known = spark.createDataFrame(list(allowed.items()), "business string, allowed bigint")
    after = []
    for wave in waves:
        rows = [(t, f"s{t}", f"r{t}", business, kind, datetime.fromtimestamp(at, UTC)) for t, business, kind, at in wave]
        spark.createDataFrame(rows, alerts.EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(alerts.EVENTS_SCHEMA).parquet(f"{folder}/in")
        alerts.start_overdue_alerts(stream, known, f"{folder}/out", f"{folder}/state").awaitTermination()
        found = alerts.raised_alerts(spark, f"{folder}/out").selectExpr("transc_id", "src_id", "trg_id", "unix_seconds(due_at) due")
        after.append(sorted((r.transc_id, r.due) for r in found.collect() if (r.src_id, r.trg_id) == (f"s{r.transc_id}", f"r{r.transc_id}")))
    return after


def expected(events, allowed):
    last = max(at for *_, at in events)
    delivered = {t: at for t, _, kind, at in events if kind == "delivered"}
    due = {t: at + allowed[b] for t, b, kind, at in events if kind == "sent" and b in allowed}
    return sorted((t, d) for t, d in due.items() if d < last and not delivered.get(t, d + 1) <= d)


def test_alerts_across_stops(spark, scratch):
    rng, allowed, events = random.Random(4), {"express": 5 * HOUR, "": 9 * HOUR}, []
    for i in range(60):
        business, sent = rng.choice(["express", "", "unknown"]), START + rng.randrange(40) * HOUR
        events.append((f"t{i}", business, "sent", sent))
        if rng.random() < 0.7:
            events.append((f"t{i}", business, "delivered", sent + rng.randrange(14) * HOUR))
    events.sort(key=lambda e: (e[3], e[2] == "delivered"))
    waves = [events[:35], events[35:36], events[36:]]
    seen = []
    for wave, found in zip(waves, run(spark, scratch, waves, allowed), strict=True):
        seen += wave
        assert found == expected(seen, allowed)
    assert found


def test_an_alert_needs_a_later_event(spark, scratch):
    waves = [[("a", "x", "sent", START)], [("b", "x", "sent", START + HOUR)], [("c", "x", "sent", START + HOUR + 1)],
             [("a", "x", "delivered", START + 2 * HOUR)]]
    assert run(spark, scratch, waves, {"x": HOUR}) == [[], [], [("a", START + HOUR)], [("a", START + HOUR)]]


def test_allowances_are_whole_hours(spark):
    times = [("a", "00:00:00", "01:00:00"), ("a", "00:00:00", "02:00:00"), ("b", "00:00:00", "00:30:01"),
             ("c", "02:00:00", "01:00:00"), ("d", "00:00:00", "00:00:00"), (None, "00:00:00", "00:10:00")]
    log = make_log(spark, [{"src_main_business": b, "ship_timestamp": f"2017-07-01 {s}", "deliver_timestamp": f"2017-07-01 {d}"}
                           for b, s, d in times])
    found = {r.business: r.allowed for r in alerts.allowances(log, "2017-08-01 00:00:00").collect()}
    assert found == {"a": 3 * HOUR, "b": 2 * HOUR, "d": 0, "": HOUR}
    assert alerts.allowances(log, "2017-07-01 00:00:00").count() == 0


def test_shipments_followed_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(alerts, "GROUPS", 1)
    waves = [[("a", "x", "sent", START), ("b", "x", "sent", START), ("c", "x", "sent", START + 1)],
             [("b", "x", "delivered", START + HOUR), ("d", "x", "sent", START + HOUR + 1)], [("c", "x", "delivered", START + HOUR + 2)]]
    assert run(spark, scratch, waves, {"x": HOUR}) == [[], [("a", START + HOUR)], [("a", START + HOUR), ("c", START + HOUR + 1)]]


class State(list):
    """What a group keeps between batches, and when it wants to be called."""
    hasTimedOut, watermark, timer = False, 0, None
    exists, get = property(bool), property(list)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        self.timer = at

    def update(self, value):
        self[:] = value

    def remove(self):
        self.clear()


def test_odd_events_of_a_group():
    """No id, repeated and unknown ids; a group without alerts returns no rows at all."""
    state, columns = State(), ["transc_id", "src_id", "trg_id", "due", "delivered"]
    watch = lambda *rows: [tuple(r) for f in alerts._watch((1,), iter([pd.DataFrame(rows, columns=columns)]), state) for r in f.itertuples(index=False)]
    frames = alerts._watch((1,), iter([pd.DataFrame([(None, "a", None, 10, False), ("x", "b", "c", 20, False)], columns=columns)]), state)
    assert list(frames) == [] and state.timer == 10_000
    assert watch(("x", "other", "c", 5, False), ("unknown", "b", "c", 1, True)) == []
    assert watch((None, "a", None, 12, True), (None, "a", None, 10, True)) == [] and state.timer == 20_000
    assert watch(("x", "b", "c", 25, True), ("x", "b", "c", 21, True)) == [("x", "b", "c", 20)] and not state.exists
    assert watch(("y", None, None, 30, False)) == []
    state.hasTimedOut, state.watermark = True, 30_001
    assert watch() == [("y", None, None, 30)] and not state.exists
