"""Stored tables: changes, history from snapshots and layouts.  Names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from loomwork.operators.stored import StoredTable, row_differences, write_bucketed, write_clustered
from loomwork.plans import maintenance
from oracle import assert_same

CASES = [
    (maintenance.sensor_daily_backfill, maintenance.SENSOR_DAILY_BACKFILL_SQL),
    (maintenance.employee_table_changes, maintenance.EMPLOYEE_TABLE_CHANGES_SQL),
    (maintenance.customer_merge_evolve, maintenance.CUSTOMER_MERGE_EVOLVE_SQL),
    (maintenance.order_sales_bucketed, maintenance.ORDER_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_backfill_leaves_files_of_other_days_alone(spark, sf_small, tmp_path, monkeypatch):
    state, write = [], maintenance.overwrite_partitions

    def watched(rows, path, by):
        write(rows, path, by)
        state.append({f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=*/*.parquet")})

    monkeypatch.setattr(maintenance, "overwrite_partitions", watched)
    replaced = {str(r[0]) for r in maintenance.sensor_daily_backfill(spark, sf_small, root=str(tmp_path)).where("replaced").select("day").distinct().collect()}
    first, second = state
    same = {f for f in first if second.get(f) == first[f]}
    kept, gone = ({f.split("day=")[1][:10] for f in files} for files in (same, first.keys() - same))
    assert kept and kept.isdisjoint(replaced) and gone <= replaced


def test_customer_history_follows_its_snapshots(spark, sf_small, tmp_path):
    history = maintenance.customers_scd2_snapshots(spark, sf_small, root=str(tmp_path)).cache()
    changes = spark.read.parquet(f"{sf_small}/customer_cdc.parquet")
    for date in ("2022-02-01", "2022-04-01", "2022-07-01"):
        valid = history.where(F.lit(date).cast("date").between(F.col("effective_date"), F.col("end_date")))
        assert row_differences(valid.select("customer_id", "name", "address"), maintenance.customer_snapshot(changes, date)) == (0, 0)


def test_stored_table_changes(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path / "t"))
    stored.replace(spark.createDataFrame([(1, 10.0), (2, None), (None, 5.0)], "id int, pay double"))
    stored.insert(spark.createDataFrame([(7.0, 3, "x")], "pay double, id int, extra string"))
    stored.update({"pay": F.col("pay") + 1}, F.col("id") > 1)
    stored.delete(F.col("pay") >= 10)
    assert {tuple(r) for r in stored.read().collect()} == {(2, None), (3, 8.0), (None, 5.0)}
    assert stored.read(0).count() == 4
    # A version that was not written to its end does not count.
    os.remove(tmp_path / "t" / "version-2" / "_SUCCESS")
    assert {tuple(r) for r in stored.read().collect()} == {(1, 10.0), (2, None), (3, 8.0), (None, 5.0)}


def test_bucketed_tables_join_without_moving_rows(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 90).alias("o_orderkey"), F.lit("x").alias("o_orderpriority"), F.lit("2022-03-05").cast("date").alias("o_orderdate"))
    lines = spark.range(500).select((F.col("id") % 70).alias("l_orderkey"), F.lit(1.0).alias("l_extendedprice"), F.lit(0.0).alias("l_discount"))
    stored = [write_bucketed(df, f"bucketed_{key}", str(tmp_path / key), key, 4) for df, key in ((rows, "o_orderkey"), (lines, "l_orderkey"))]
    plan = maintenance.monthly_sales(*stored)._jdf.queryExecution().executedPlan().toString()
    below_join = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in below_join and plan.count("Exchange hashpartitioning") == 1
    assert len(glob.glob(str(tmp_path / "o_orderkey" / "*.parquet"))) == 4


def test_filters_on_either_column_skip_files(spark, sf_mid, tmp_path):
    rows = [tuple(r) for r in maintenance.sales_line_layout(spark, sf_mid, root=str(tmp_path)).collect()]
    count = spark.read.parquet(f"{sf_mid}/lineitem.parquet").count()
    assert [r[:4] for r in rows] == [("l_shipdate", count, 0, 0), ("l_partkey", count, 0, 0)]
    assert all(r[4] >= 64 and 0 < r[5] <= 0.3 for r in rows)


def test_layout_keeps_odd_rows(spark, odd_dir, tmp_path):
    lines = spark.createDataFrame([(None, float("nan")), (None, None), (1, 2.0), (1, 2.0)], "a int, b double")
    write_clustered(lines, str(tmp_path / "odd"), ["a", "b"], 4)
    assert row_differences(lines, spark.read.parquet(str(tmp_path / "odd"))) == (0, 0)
    assert row_differences(lines, lines.distinct()) == (1, 0)
    assert {r["missing"] + r["extra"] for r in maintenance.sales_line_layout(spark, odd_dir).collect()} == {0}
