"""Several feeds of the shop in one table, and notices that a stream of events sets off.

* ``run_shop_activity``: orders, status events and customer changes arrive as streams of
  their own and are appended to one table.  Each stream has its own checkpoint and its own
  partitions, so one may lag, stop and start again without touching the rows of the others.
* ``run_order_notifications``: every status event is looked up in the order and customer
  tables as they are when it arrives, to tell whom to notify.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.columns import epoch_seconds, parse_utc_timestamp
from loomwork.plans.orders import UTC_TIME_SQL
from loomwork.session import work_dir
from loomwork.sources.tables import table, table_stream
from loomwork.streaming.runner import read_batches, run_available, run_together, write_batch

ACTIVITY_SCHEMA = "entity_id bigint, activity string, event_time timestamp, source_file string"

#: For each feed: its table, and the id, activity and time of a row.
FEEDS = {
    "orders": ("raw_orders", lambda: (F.col("order_id"), F.lit("order"), parse_utc_timestamp("order_timestamp"))),
    "order_status": ("raw_order_status", lambda: (F.col("order_id"), F.col("order_status"), parse_utc_timestamp("status_timestamp"))),
    "customers": ("customer_cdc", lambda: (F.col("customer_id"), F.col("operation"), epoch_seconds("timestamp"))),
}


def run_shop_activity(feeds: dict[str, DataFrame], root: str) -> str:
    """Append what is new in each feed to the activity table under ``root``; returns its path.

    ``feeds`` maps names of ``FEEDS`` to streams of their raw rows.  A batch that is repeated
    after a stop replaces its own rows, so every input row is in the table exactly once.
    """
    target = os.path.join(root, "activity")

    def append(name: str, batch: DataFrame, batch_id: int) -> None:
        columns = zip(("entity_id", "activity", "event_time"), FEEDS[name][1]())
        write_batch(batch.select(*(c.alias(n) for n, c in columns), "source_file"), os.path.join(target, f"source={name}"), batch_id)

    run_together({name: (stream, partial(append, name)) for name, stream in feeds.items()}, os.path.join(root, "_checkpoints"))
    return target


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The activity table: source, entity_id, activity, event_time, source_file."""
    rows = spark.read.schema(f"{ACTIVITY_SCHEMA}, source string, batch_id bigint").parquet(path)
    return rows.select("source", "entity_id", "activity", "event_time", "source_file")


def shop_activity_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders, order status events and customer changes in one activity table, one row per row received."""
    feeds = {name: table_stream(spark, data_dir, source) for name, (source, _) in FEEDS.items()}
    return read_activity(spark, run_shop_activity(feeds, root or work_dir(spark, "shop_activity_stream")))


# --------------------------------------------------------------------------
# Whom to notify of an order's progress

NOTICE_SCHEMA = "order_id bigint, order_status string, status_time timestamp, customer_id bigint, email string"
_NOTICE_KEY = ["order_id", "order_status", "status_time", "customer_id"]


def run_order_notifications(
    events: DataFrame, orders: Callable[[], DataFrame], customers: Callable[[], DataFrame], root: str
) -> str:
    """Append a notice for each new status event whose customer asked for notices; returns the table's path.

    ``orders`` and ``customers`` are called for every batch, so a changed row counts from the
    next batch on.  The address is that of the customer's last change; deleted customers and
    those without an address get no notice.  An event that was sent before, in whatever file
    or run, notifies nobody again.
    """
    target = os.path.join(root, "notices")
    day = F.unix_date(F.to_date("status_time"))

    def notify(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        due = batch.select("order_id", "order_status", parse_utc_timestamp("status_timestamp").alias("status_time")).dropna().distinct()
        listed = orders().where("notifications = 'Y'").select("order_id", "customer_id").distinct()
        due = due.join(listed, "order_id").persist()
        last = customers().where("operation IS NOT NULL").join(due.select("customer_id"), "customer_id", "left_semi").groupBy(
            "customer_id"
        ).agg(F.max(F.struct("timestamp", "email", "operation")).alias("last"))
        reachable = last.where("last.operation <> 'DELETE' AND last.email IS NOT NULL").select("customer_id", "last.email")
        days = due.agg(F.collect_set(day)).first()[0]
        # Only notices of the same days can be repeats.
        sent = read_batches(spark, target, NOTICE_SCHEMA, upto=batch_id).where(day.isin(days)).select(_NOTICE_KEY)
        write_batch(due.join(sent, _NOTICE_KEY, "left_anti").join(reachable, "customer_id").select(*_NOTICE_KEY, "email"), target, batch_id)
        due.unpersist()

    run_available(events, notify, os.path.join(root, "_checkpoints", "notices"))
    return target


def order_notifications(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Status events of orders whose customers want to be notified, with the address to write to."""
    path = run_order_notifications(
        table_stream(spark, data_dir, "raw_order_status"), lambda: table(spark, data_dir, "raw_orders"),
        lambda: table(spark, data_dir, "customer_cdc"), root or work_dir(spark, "order_notifications"),
    )
    return read_batches(spark, path, NOTICE_SCHEMA).drop("batch_id")


SHOP_ACTIVITY_SQL = f"""
SELECT 'orders' AS source, order_id AS entity_id, 'order' AS activity,
       {UTC_TIME_SQL.format(c="order_timestamp")} AS event_time, source_file FROM raw_orders
UNION ALL
SELECT 'order_status', order_id, order_status, {UTC_TIME_SQL.format(c="status_timestamp")}, source_file FROM raw_order_status
UNION ALL
SELECT 'customers', customer_id, operation, CAST(to_timestamp(timestamp) AS TIMESTAMP), source_file FROM customer_cdc
"""

ORDER_NOTIFICATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, order_status, {UTC_TIME_SQL.format(c="status_timestamp")} AS status_time FROM raw_order_status),
o AS (SELECT DISTINCT order_id, customer_id FROM raw_orders WHERE notifications = 'Y'),
c AS (SELECT DISTINCT ON (customer_id) customer_id, email, operation FROM customer_cdc WHERE operation IS NOT NULL
      ORDER BY customer_id, timestamp DESC NULLS LAST, email DESC NULLS LAST, operation DESC NULLS LAST)
SELECT order_id, order_status, status_time, customer_id, email
FROM s JOIN o USING (order_id) JOIN c USING (customer_id)
WHERE order_status IS NOT NULL AND status_time IS NOT NULL AND email IS NOT NULL AND operation <> 'DELETE'
"""
