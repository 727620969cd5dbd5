"""Pipelines with fail rules: a bad file changes nothing.  All records are made up for the tests."""

from __future__ import annotations

import glob
import json
import os

import pytest

from loomwork.operators.quality import ExpectationFailed
from loomwork.plans import customers, health, orders

ORDER = {"order_id": 1, "order_timestamp": "2022-03-01 23:30:00", "customer_id": 7, "notifications": "Y", "source_file": "a"}
CHANGE = {
    "customer_id": 7, "name": "A", "email": "a@example.com", "address": "1 Road", "city": "X", "state": "CA", "zip_code": "1",
    "operation": "NEW", "timestamp": 1646128800,
}
RECORD = ["1,p1,2022-03-01,1,0.0,25.0,41.0,3.0,10", "2,p2,2022-03-02,0,1.0,31.0,25.0,3.0,20"]
HEADER = "ID,PII,date,HighCholest,HighBP,BMI,Age,Education,income"


def _orders(landing, name, **changes):
    (landing / name).write_text(json.dumps(ORDER | changes) + "\n")


def _changes(landing, name, **changes):
    (landing / name).write_text(json.dumps(CHANGE | changes) + "\n")


def _records(landing, name, bad=False, **_):
    (landing / name).write_text("\n".join([HEADER, RECORD[0], RECORD[1].replace("p2", "") if bad else RECORD[1]]) + "\n")


CASES = [
    (orders.run_orders_medallion, _orders, {"customer_id": None}, "gold"),
    (customers.run_customers_pipeline, _changes, {"customer_id": None}, "history"),
    (health.run_health_pipeline, _records, {"bad": True}, "gold"),
]


@pytest.mark.parametrize("mend", ["corrected", "removed"])
@pytest.mark.parametrize("run,write,bad,result", CASES, ids=[c[0].__name__ for c in CASES])
def test_bad_file_changes_no_table(spark, tmp_path, run, write, bad, result, mend):
    landing, root = tmp_path / "landing", str(tmp_path / "tables")
    landing.mkdir()

    def state():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/[a-z]*/**/*.parquet", recursive=True)}

    write(landing, "first")
    run(spark, str(landing), root)
    before, rows = state(), spark.read.parquet(f"{root}/bronze").count()
    write(landing, "second", **bad)
    write(landing, "third", order_id=3, timestamp=1646128900)
    for _ in range(2):
        with pytest.raises(ExpectationFailed):
            run(spark, str(landing), root)
        assert state() == before
    if mend == "corrected":
        write(landing, "second", order_id=2, timestamp=1646128800 + 50)
    else:
        (landing / "second").unlink()
    out = run(spark, str(landing), root)
    files = 3 if mend == "corrected" else 2
    assert spark.read.parquet(out["bronze"]).count() == files * rows
    assert {f: t for f, t in state().items() if "/bronze/" in f or "/silver/" in f}.items() >= {
        f: t for f, t in before.items() if "/bronze/" in f or "/silver/" in f
    }.items()
    again = run(spark, str(landing), root)
    assert spark.read.parquet(again["bronze"]).count() == files * rows and spark.read.parquet(again[result]).count() > 0


def test_times_are_utc_in_any_session(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    _orders(tmp_path / "landing", "first")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = orders.run_orders_medallion(spark, str(tmp_path / "landing"), str(tmp_path / "tables"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert spark.read.parquet(out["silver"]).where("order_timestamp = '2022-03-01 23:30:00'").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
