"""Streaming jobs on small landing folders built here, against batch answers.

Every user id, city and reading below is made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import tempfile

from loomwork.plans import customers as C
from loomwork.streaming import changes as SX
from loomwork.streaming import sensors as SS


def _b64(s: str) -> str:
    return base64.b64encode(s.encode("utf-8")).decode("ascii")


def _drop(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _brute_windows(rows, length, slide, delay):
    """Per-row watermark over rows in arrival order, then window aggregates."""
    kept, late = [], []
    for sid, t, v, rec in rows:
        earlier = [r[1] for r in rows if r[3] < rec]
        seen = max(earlier) if earlier else None
        (late if seen is not None and t < seen - delay else kept).append((sid, t, v))
    out = {}
    for sid, t, v in kept:
        epoch = dt.datetime(1970, 1, 1)
        last = epoch + ((t - epoch) // slide) * slide
        for k in range(length // slide):
            start = last - k * slide
            out.setdefault((sid, start), []).append(v)
    return {k: (len(vs), max(vs)) for k, vs in out.items()}, len(late)


def test_sensor_windows_match_per_row_watermark(spark):
    root = tempfile.mkdtemp(prefix="loomwork-sensor-")
    landing = os.path.join(root, "landing")
    base = dt.datetime(2022, 3, 1)
    schema = "id string, timestamp timestamp, value double, properties map<string,string>, received_at timestamp"
    waves = [
        [("s1", base + dt.timedelta(minutes=m), float(m), None, base + dt.timedelta(minutes=m, seconds=5))
         for m in range(0, 30, 3)],
        [("s1", base + dt.timedelta(minutes=5), 99.0, None, base + dt.timedelta(minutes=40)),       # late
         ("s1", base + dt.timedelta(minutes=25), 50.0, None, base + dt.timedelta(minutes=40)),      # on time
         ("s2", base + dt.timedelta(minutes=31), 1.0, None, base + dt.timedelta(minutes=41))],
        [("s2", base + dt.timedelta(minutes=m), 2.0, None, base + dt.timedelta(minutes=m + 1)) for m in range(45, 70, 7)],
    ]
    for w in waves:
        _drop(spark, w, schema, landing)
    paths = SS.run_sensor_windows(spark, landing, root, length_min=10, slide_min=5)
    got = {(r.id, r.window_start): (r.readings, r.max_value) for r in SS.final_windows(spark, paths).collect()}
    rows = [(sid, t, v, rec) for w in waves for sid, t, v, _, rec in w]
    want, n_late = _brute_windows(rows, dt.timedelta(minutes=10), dt.timedelta(minutes=5), dt.timedelta(minutes=10))
    assert got == want
    assert SS.late_rows(spark, paths).count() == n_late == 1


def test_rows_received_together_in_two_batches_do_not_see_each_other(spark):
    root = tempfile.mkdtemp(prefix="loomwork-ties-")
    landing = os.path.join(root, "landing")
    base = dt.datetime(2022, 3, 1)
    schema = "id string, timestamp timestamp, value double, properties map<string,string>, received_at timestamp"

    def reading(minute, received):
        return ("s1", base + dt.timedelta(minutes=minute), float(minute), None, base + dt.timedelta(minutes=received))

    waves = [[reading(1, 2), reading(50, 60)], [reading(3, 60), reading(55, 60)], [], [reading(4, 60), reading(6, 61), reading(47, 61)]]
    for wave in waves:
        _drop(spark, wave, schema, landing)
        paths = SS.run_sensor_windows(spark, landing, root)
    rows = [(sid, t, v, rec) for w in waves for sid, t, v, _, rec in w]
    want, n_late = _brute_windows(rows, *(dt.timedelta(minutes=10) for _ in range(3)))
    assert {(r.id, r.window_start): (r.readings, r.max_value) for r in SS.final_windows(spark, paths).collect()} == want
    assert SS.late_rows(spark, paths).count() == n_late == 1


def test_resent_readings_are_dropped_however_late(spark):
    root = tempfile.mkdtemp(prefix="loomwork-dedup-")
    landing = os.path.join(root, "landing")
    base = dt.datetime(2022, 3, 1)
    schema = "id string, timestamp timestamp, value double, properties map<string,string>, received_at timestamp"

    def reading(sensor, day, received):
        return (sensor, base + dt.timedelta(days=day), float(received), None, base + dt.timedelta(days=received, minutes=1))

    _drop(spark, [reading("s1", 0, 0), reading(None, 0, 0)], schema, landing)
    _drop(spark, [reading("s1", 3, 3)], schema, landing)
    SS.run_sensor_dedup(spark, landing, root)
    _drop(spark, [(None, None, 1.0, None, base)], schema, landing)
    _drop(spark, [reading("s1", 0, 9), reading(None, 0, 9), reading("s2", 0, 9), reading("s1", 3, 9)], schema, landing)
    kept = SS.read_deduped(spark, SS.run_sensor_dedup(spark, landing, root)).collect()
    assert sorted((r.id or "", (r.timestamp - base).days, r.value) for r in kept) == [
        ("", 0, 0.0), ("s1", 0, 0.0), ("s1", 3, 3.0), ("s2", 0, 9.0)
    ]


def test_streaming_history_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="loomwork-cdc-")
    landing = os.path.join(root, "landing")
    t0 = dt.datetime(2022, 1, 1)

    def row(k, name, op, ts, f):
        email = None if op == "DELETE" else f"{name.lower()}@example.test"
        return (k, None if op == "DELETE" else name, email, "1 Main St", "Testville", "ZZ", "00000", op, ts, f, t0)

    files = [
        [row(1, "Ann", "NEW", 100, "f1"), row(2, "Bob", "NEW", 100, "f1")],
        [row(1, "Ann", "DELETE", 300, "f2"), row(2, "Bob", "UPDATE", 200, "f2")],
        [row(1, "Anna", "UPDATE", 200, "f3"), row(2, "Bob", "UPDATE", 200, "f3")],   # late update, replayed row
    ]
    for f in files:
        spark.createDataFrame(f, C.RAW_CUSTOMER_SCHEMA).coalesce(1).write.mode("append").json(landing)
    SX.run_customers_stream_scd2(spark, landing, root)
    got = sorted((r["customer_id"], r["name"], r["__START_AT"], r["__END_AT"])
                 for r in SX.latest_history(spark, root).collect())
    allrows = spark.createDataFrame([r for f in files for r in f], C.RAW_CUSTOMER_SCHEMA)
    want = sorted((r["customer_id"], r["name"], r["__START_AT"], r["__END_AT"])
                  for r in C.history(C.clean_changes(allrows)).collect())
    assert got == want
    assert [g for g in got if g[0] == 1][-1][3] is not None   # key 1 ends with the delete


def test_streaming_rate_alerts_keep_state_between_batches(spark):
    from loomwork.plans.sensors import rate_alerts

    root = tempfile.mkdtemp(prefix="loomwork-rate-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "alerts")
    base = dt.datetime(2022, 3, 1)
    schema = "id string, timestamp timestamp, value double, properties map<string,string>, received_at timestamp"
    values = [20.0, 20.0, 45.0, 44.0, 44.0, float("nan"), 10.0, 10.5, None, 80.0, 81.0, 81.0]
    rows = [("s1", base + dt.timedelta(minutes=5 * i), v, None, base + dt.timedelta(minutes=5 * i, seconds=3))
            for i, v in enumerate(values)]
    for part in (rows[:4], rows[4:8], rows[8:]):
        _drop(spark, part, schema, landing)
    SS.run_sensor_rate_alerts(spark, landing, out, os.path.join(root, "_ckpt"), spike=0.01)
    got = sorted((r.timestamp, r.severity) for r in spark.read.parquet(out).collect())
    batch = spark.createDataFrame(rows, schema).filter("value IS NOT NULL AND NOT isnan(value)")
    want = sorted((r.timestamp, r.severity) for r in rate_alerts(batch, spike=0.01).collect())
    assert got == want and len(want) > 0
