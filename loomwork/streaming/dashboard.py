"""One ready-made row per customer, kept up to date from three event feeds.

Each batch adds its events, reduced to what the rows need, to a log, and writes new rows for
the customers that it touches.  A reader takes the last row of every customer.  The rows follow
from the log alone, so the order of arrival does not matter and replaying all feeds gives
the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.columns import epoch_seconds, parse_utc_timestamp
from loomwork.plans.orders import UTC_TIME_SQL
from loomwork.session import work_dir
from loomwork.sources.tables import table_stream
from loomwork.streaming.runner import read_batches, run_available, write_batch

EVENT_SCHEMA = "feed string, customer_id bigint, order_id bigint, at timestamp, name string, operation string"
ROW_SCHEMA = "customer_id bigint, name string, total_orders bigint, last_order timestamp, open_orders bigint, listed boolean"


def dashboard_events(changes: DataFrame, orders: DataFrame, status: DataFrame) -> DataFrame:
    """The three feeds as one: customer changes, orders, and the end of orders."""
    no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    changed = changes.where("customer_id IS NOT NULL AND operation IS NOT NULL AND timestamp IS NOT NULL").select(
        F.lit("customer").alias("feed"), "customer_id", no_id.alias("order_id"), epoch_seconds("timestamp").alias("at"), "name", "operation"
    )
    placed = orders.where("customer_id IS NOT NULL AND order_id IS NOT NULL").select(
        F.lit("order"), "customer_id", "order_id", parse_utc_timestamp("order_timestamp"), no_text, no_text
    )
    ended = status.where("order_id IS NOT NULL AND order_status IN ('delivered', 'canceled')").select(
        F.lit("end"), no_id, "order_id", F.lit(None).cast("timestamp"), no_text, no_text
    )
    return changed.union(placed).union(ended)


def customer_rows(events: DataFrame) -> DataFrame:
    """The row of every customer in ``events``; ``listed`` is false for deleted and for unknown ones."""
    last = events.where("feed = 'customer'").groupBy("customer_id").agg(F.max(F.struct("at", "name", "operation")).alias("last"))
    ended = events.where("feed = 'end'").select("order_id").distinct().withColumn("ended", F.lit(True))
    orders = events.where("feed = 'order'").groupBy("customer_id", "order_id").agg(F.max("at").alias("at")).join(ended, "order_id", "left")
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"), F.max("at").alias("last_order"), F.expr("count_if(ended IS NULL)").alias("open_orders")
    )
    return last.join(totals, "customer_id", "full").select(
        "customer_id", "last.name", F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "last_order",
        F.coalesce("open_orders", F.lit(0)).alias("open_orders"), F.coalesce(F.col("last.operation") != "DELETE", F.lit(False)).alias("listed"),
    )


def run_customer_dashboard(changes: DataFrame, orders: DataFrame, status: DataFrame, root: str) -> str:
    """Take in what is new in the three streams; returns the path of the stored rows."""
    log, target = os.path.join(root, "events"), os.path.join(root, "rows")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.distinct(), log, batch_id)
        events = read_batches(spark, log, EVENT_SCHEMA, upto=batch_id + 1)
        new = events.where(F.col("batch_id") == batch_id)
        known = events.where("feed = 'order'")
        touched = new.where("customer_id IS NOT NULL").select("customer_id").union(
            known.join(new.where("feed = 'end'").select("order_id"), "order_id", "left_semi").select("customer_id")
        ).distinct()
        theirs = events.join(touched, "customer_id", "left_semi").unionByName(events.where("feed = 'end'"))
        write_batch(customer_rows(theirs), target, batch_id)

    run_available(dashboard_events(changes, orders, status), update, os.path.join(root, "_checkpoints"))
    return target


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The last row of each customer who is not deleted."""
    rows = read_batches(spark, path, ROW_SCHEMA)
    columns = ["name", "total_orders", "last_order", "open_orders"]
    last = rows.groupBy("customer_id").agg(F.max_by(F.struct(*columns, "listed"), "batch_id").alias("row"))
    return last.where("row.listed").select("customer_id", *(f"row.{c}" for c in columns))


def customer_dashboard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every customer's name, orders, last order and orders still open, from the streams of all three feeds."""
    feeds = (table_stream(spark, data_dir, name) for name in ("customer_cdc", "raw_orders", "raw_order_status"))
    return read_dashboard(spark, run_customer_dashboard(*feeds, root or work_dir(spark, "customer_dashboard")))


CUSTOMER_DASHBOARD_SQL = f"""
WITH c AS (SELECT DISTINCT ON (customer_id) customer_id, name, operation FROM customer_cdc
           WHERE customer_id IS NOT NULL AND operation IS NOT NULL AND "timestamp" IS NOT NULL
           ORDER BY customer_id, "timestamp" DESC, name DESC NULLS LAST, operation DESC),
o AS (SELECT customer_id, order_id, max({UTC_TIME_SQL.format(c="order_timestamp")}) AS t FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL),
e AS (SELECT DISTINCT order_id FROM raw_order_status WHERE order_status IN ('delivered', 'canceled')),
n AS (SELECT customer_id, count(*) AS total_orders, max(t) AS last_order, count(*) FILTER (WHERE e.order_id IS NULL) AS open_orders
      FROM o LEFT JOIN e USING (order_id) GROUP BY 1)
SELECT customer_id, name, coalesce(total_orders, 0) AS total_orders, last_order, coalesce(open_orders, 0) AS open_orders
FROM c LEFT JOIN n USING (customer_id) WHERE operation <> 'DELETE'
"""
