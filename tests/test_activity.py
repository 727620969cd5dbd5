"""Streams that feed one table or look up others; ids and addresses are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loomwork.sources.tables import table, table_stream
from loomwork.streaming import activity
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(activity.shop_activity_stream(spark, data_dir), activity.SHOP_ACTIVITY_SQL, data_dir)
    assert_same(activity.order_notifications(spark, data_dir), activity.ORDER_NOTIFICATIONS_SQL, data_dir)


def _write(spark, data_dir, name, schema, *rows):
    spark.createDataFrame([*rows], schema).coalesce(1).write.mode("append").parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_a_failed_feed_holds_up_no_other_and_loses_nothing(spark, tmp_path, monkeypatch):
    data, root = str(tmp_path / "data"), str(tmp_path / "out")
    order, change = "order_id long, order_timestamp string, source_file string", "customer_id long, operation string, timestamp long, source_file string"
    for k in range(3):
        _write(spark, data, "raw_orders", order, (k, "2022-03-01 10:00:00", f"o{k}"))
        _write(spark, data, "customer_cdc", change, (k, "NEW", 1646128800, f"c{k}"))

    def run():
        return activity.run_shop_activity({
            "orders": table_stream(spark, data, "raw_orders", files_per_batch=1), "customers": table_stream(spark, data, "customer_cdc"),
        }, root)

    write = activity.write_batch

    def stop_after_writing(df, target, batch_id):
        write(df, target, batch_id)
        if target.endswith("source=orders") and batch_id == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(activity, "write_batch", stop_after_writing)
    with pytest.raises(StreamingQueryException):
        run()
    stored = activity.read_activity(spark, os.path.join(root, "activity"))
    assert stored.where("source = 'customers'").count() == 3
    monkeypatch.setattr(activity, "write_batch", write)
    _write(spark, data, "raw_orders", order, (3, "n/a", "o3"), (None, None, "o3"))
    path = run()
    run()
    rows = activity.read_activity(spark, path).where("source = 'orders'").groupBy("source_file").count().collect()
    assert {r[0]: r[1] for r in rows} == {"o0": 1, "o1": 1, "o2": 1, "o3": 2}
    assert activity.read_activity(spark, path).where("event_time IS NULL").count() == 2


def test_notices_follow_the_tables_and_are_sent_once(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "out")
    status = "order_id long, order_status string, status_timestamp string"
    change = "customer_id long, email string, operation string, timestamp long"
    _write(spark, data, "raw_orders", "order_id long, customer_id long, notifications string", (1, 7, "Y"), (2, 8, "Y"), (3, 7, "N"), (4, None, "Y"))
    _write(spark, data, "customer_cdc", change, (7, "old@example.com", "NEW", 1), (8, "b@example.com", "NEW", 1))
    _write(spark, data, "raw_order_status", status, (1, "placed", "2022-03-01 10:00:00"), (3, "placed", "2022-03-01 10:00:00"), (4, "placed", "2022-03-01 10:00:00"))

    def run():
        return activity.run_order_notifications(
            table_stream(spark, data, "raw_order_status"), lambda: table(spark, data, "raw_orders"), lambda: table(spark, data, "customer_cdc"), root
        )

    run()
    _write(spark, data, "customer_cdc", change, (7, "new@example.com", "UPDATE", 2), (8, None, "DELETE", 2))
    _write(spark, data, "raw_order_status", status, (1, "placed", "2022-03-01T10:00:00Z"), (1, "delivered", "2022-03-05 10:00:00"), (2, "placed", "2022-03-02 10:00:00"))
    found = spark.read.parquet(run()).select("order_id", "order_status", "email", F.col("batch_id")).collect()
    assert sorted(map(tuple, found)) == [(1, "delivered", "new@example.com", 1), (1, "placed", "old@example.com", 0)]
