"""Operators on small rows built here, with edge cases, against hand-worked answers.

All names, emails and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.functions.columns import parse_utc_timestamp
from loomwork.operators import quality as Q
from loomwork.operators.ordering import dense_number
from loomwork.operators.timeseries import sessionize
from loomwork.plans.orders import business_days
from loomwork.plans.pricelists import _repair, split_csv_line


def test_timestamp_text(spark):
    rows = [("2022-01-08 02:24:28",), ("2022-01-08T02:24:28Z",), ("",), ("n/a",), ("03/14/2022 10:00",),
            ("2022-13-01 00:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_utc_timestamp("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2022, 1, 8, 2, 24, 28)
    assert got[2:] == [None] * 5


def test_business_days(spark):
    rows = [("2022-03-04", "2022-03-07", 1), ("2022-03-07", "2022-03-07", 0), ("2022-03-08", "2022-03-07", 0),
            ("2022-03-05", "2022-03-14", 5), ("2022-03-01", "2022-03-31", 22)]
    df = spark.createDataFrame(rows, "a string, b string, want int")
    out = df.select(business_days(F.to_date("a"), F.to_date("b")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in out)


CHANGES = [
    # key, seq, op, name
    (1, 10, "NEW", "a"),
    (1, 20, "UPDATE", "b"),
    (1, 30, "DELETE", None),
    (1, 25, "UPDATE", "late"),      # sequenced before the delete, arrives after it
    (2, 10, "NEW", "x"),
    (2, 20, "DELETE", None),
    (2, 30, "NEW", "back"),         # key returns after a delete
    (3, 5, "DELETE", None),         # delete of a key never seen
    (4, 1, "NEW", "p"),
    (4, 1, "NEW", "p"),             # replayed row
]


def _changes(spark, rows):
    return spark.createDataFrame(rows, "k bigint, seq bigint, op string, name string")


def test_expectations(spark):
    df = spark.createDataFrame([(1, "Y"), (2, None), (None, "N")], "id int, flag string")
    kept, counts = Q.apply_expectations(df, [Q.Rule("flag_ok", F.col("flag").isin("Y", "N"), Q.DROP)])
    assert kept.count() == 2 and counts["flag_ok"] == 1
    with pytest.raises(Q.ExpectationFailed):
        Q.apply_expectations(df, [Q.Rule("id_ok", F.col("id").isNotNull(), Q.FAIL)])
    valid, bad = Q.quarantine(df, [Q.Rule("id_ok", F.col("id").isNotNull()), Q.Rule("flag_ok", F.col("flag") == "Y")])
    assert valid.count() + bad.count() == df.count()
    assert sorted(r.failed_rules for r in bad.collect()) == [["flag_ok"], ["id_ok", "flag_ok"]]


def test_dense_number(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), rng.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int, u int")
    out = dense_number(df, ["x", "u"], "n", group_cols=["g"], partitions=7).collect()
    for g in "abc":
        mine = sorted((r.x, r.u, r.n) for r in out if r.g == g)
        assert [n for _, _, n in mine] == list(range(1, len(mine) + 1))


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2022, 3, 1)
    events = []
    for user in ("u1", "u2", "hot"):
        t = base
        for _ in range(400 if user == "hot" else 60):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 200]))
            events.append((user, t))
    df = spark.createDataFrame(events, "user string, ts timestamp")
    got = {(r.user, r.ts): r.session_index for r in sessionize(df, "user", "ts", 1800, bucket_seconds=3600).collect()}
    for user in ("u1", "u2", "hot"):
        ts = sorted(t for u, t in events if u == user)
        idx, prev = 0, None
        for t in ts:
            if prev is not None and (t - prev).total_seconds() > 1800:
                idx += 1
            assert got[(user, t)] == idx
            prev = t


def test_csv_split_and_repair():
    fields = split_csv_line('ITM-1,"Oak, round",12.50,extra')
    assert [f["text"] for f in fields] == ["ITM-1", "Oak, round", "12.50", "extra"]
    assert fields[1]["quoted"] and not fields[0]["quoted"]
    assert _repair(split_csv_line("ITM-2,Lamp,$1,234.50")) == {"name": "Lamp", "price": 1234.5}
    assert _repair(split_csv_line("ITM-3,Lamp, brass edition,99.90")) == {"name": "Lamp, brass edition",
                                                                           "price": 99.9}
    assert _repair(split_csv_line("ITM-4,Lamp,N/A")) is None


def test_tolerance_join_matches_brute_force(spark):
    from loomwork.operators.joins import join_tolerance

    rng = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    left = [(rng.randint(1, 3), base + dt.timedelta(seconds=rng.randint(0, 3600)), i) for i in range(150)]
    right = [(rng.randint(1, 3), base + dt.timedelta(seconds=rng.randint(0, 3600)), j) for j in range(150)]
    ldf = spark.createDataFrame(left, "k int, lt timestamp, li int")
    rdf = spark.createDataFrame(right, "k int, rt timestamp, ri int")
    got = sorted((r.li, r.ri) for r in join_tolerance(ldf, rdf, "k", "lt", "rt", 60).collect())
    want = sorted((a[2], b[2]) for a in left for b in right if a[0] == b[0] and abs((a[1] - b[1]).total_seconds()) <= 60)
    assert got == want


def test_neighbors_across_buckets(spark):
    from loomwork.operators.timeseries import neighbors

    rng = random.Random(11)
    base = dt.datetime(2022, 3, 1)
    rows = []
    for key, n in (("hot", 500), ("a", 30), ("b", 3)):
        ts = sorted({base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6)) for _ in range(n)})
        rows += [(key, t, rng.choice([None, 1.0, 2.0, 3.0])) for t in ts]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = {(r.k, r.t): (r["__prev"], r["__next"]) for r in
           neighbors(df, "k", "t", ["v"], F.col("v").isNotNull(), bucket_seconds=3600).collect()}
    for key in ("hot", "a", "b"):
        series = sorted((t, v) for k, t, v in rows if k == key)
        for i, (t, _) in enumerate(series):
            before = [s for s in series[:i] if s[1] is not None]
            after = [s for s in series[i + 1:] if s[1] is not None]
            prev, nxt = got[(key, t)]
            assert (prev["t"] if prev else None) == (before[-1][0] if before else None)
            assert (nxt["t"] if nxt else None) == (after[0][0] if after else None)


def test_row_chunks_keep_whole_windows(spark):
    from pyspark.sql import Window

    from loomwork.operators.timeseries import row_chunks

    rng = random.Random(4)
    base = dt.datetime(2022, 3, 1)
    rows = [(k, base + dt.timedelta(seconds=i * 7 + rng.randint(0, 3)), float(rng.randint(0, 50)))
            for k, n in (("hot", 400), ("x", 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    full = Window.partitionBy("k").orderBy("t").rowsBetween(-4, 2)
    want = {(r.k, r.t): r.s for r in df.select("k", "t", F.sum("v").over(full).alias("s")).collect()}
    ch = row_chunks(df, "k", "t", before=4, after=2, chunk=13)
    w = Window.partitionBy("k", "__chunk").orderBy("t").rowsBetween(-4, 2)
    got = ch.select("k", "t", "__ctx", F.sum("v").over(w).alias("s")).filter(~F.col("__ctx")).collect()
    assert len(got) == len(rows)
    assert all(want[(r.k, r.t)] == r.s for r in got)


def test_entities_of_half_characters_and_text_ends(spark):
    from loomwork.functions.columns import parse_utc_timestamp
    from loomwork.plans.corpus import decode_entities

    row = spark.createDataFrame([("a&#xD800;b&#65;", "2022-01-01 00:00:00\n")], "t string, at string")
    decoded, time = row.select(decode_entities("t"), parse_utc_timestamp("at")).first()
    assert decoded == "a\ufffdbA" and time is None


def test_many_work_folders_in_one_session(spark):
    from loomwork.session import checkpoint_root, work_dir

    root = checkpoint_root(spark)
    paths = {work_dir(spark, "many") for _ in range(300)}
    assert len(paths) == 300 and checkpoint_root(spark) == root


def test_regression_imputation_is_exact_on_linear_data(spark, tmp_path, monkeypatch):
    from loomwork.plans import health

    # income = 100 BMI + 50 Age, missing in every other made-up record
    rows = [(k, 20.0 + k % 7, 30.0 + k % 11, None if k % 2 else 100 * (20.0 + k % 7) + 50 * (30.0 + k % 11)) for k in range(200)]
    frame = spark.createDataFrame(rows, "ID long, BMI double, Age double, income double")
    monkeypatch.setattr(health, "records", lambda *_: frame)
    for row in health.health_impute_regression(spark, str(tmp_path), rounds=1).collect():
        assert abs(row["income"] - (100 * row["BMI"] + 50 * row["Age"])) < 1e-6
