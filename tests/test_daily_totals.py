"""Daily order totals that are kept and added to from run to run; the orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from loomwork.operators.stored import StoredTable
from loomwork.plans.orders import fold_daily_orders

SCHEMA = "order_id long, order_timestamp string, customer_id long, notifications string, source_file string, file_modified timestamp"


def test_each_run_reads_only_new_files(spark, tmp_path, monkeypatch):
    root, landing = str(tmp_path / "totals"), str(tmp_path / "raw")

    def arrive(file, hour, *times):
        rows = [(1, t, 1, "Y", file, dt.datetime(2022, 3, 1, hour)) for t in times]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)

    def run():
        found = fold_daily_orders(spark.read.parquet(landing), root).collect()
        return {str(r[0]): r[1] for r in found}

    arrive("a", 1, "n/a")
    assert run() == {}
    arrive("b", 2, "2022-02-01 10:00:00", "2022-02-01T11:00:00Z")
    assert run() == {"2022-02-01": 2}
    versions = StoredTable(spark, root)._versions()
    assert run() == {"2022-02-01": 2} and StoredTable(spark, root)._versions() == versions
    # Another file of the same time, and a late row for an old day.
    arrive("c", 2, "2022-02-01 12:00:00")
    arrive("d", 3, "2022-01-05 12:00:00", "2022-02-02 12:00:00")
    write = StoredTable.replace
    monkeypatch.setattr(StoredTable, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(StoredTable, "replace", write)
    assert run() == run() == {"2022-01-05": 1, "2022-02-01": 3, "2022-02-02": 1}
