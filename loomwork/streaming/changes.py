"""Streaming change feeds and stream-to-stream joins of the shop's raw drops.

* ``run_customers_stream_scd2``: customer change files stream in; each
  micro-batch appends its clean changes to a change log and rebuilds the
  type 2 history of only the keys it touched, so a late or replayed change
  is placed by its sequence.  Each batch writes a complete history version
  keyed by batch id; the latest committed version is the table.
* ``run_order_status_join``: orders and status events as two streams joined
  on order id within seven days, with watermarks bounding the join state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.columns import parse_utc_timestamp
from loomwork.operators import quality as Q
from loomwork.plans import customers as C
from loomwork.plans.orders import RAW_ORDER_SCHEMA, VALID_AFTER
from loomwork.streaming.runner import file_stream, read_batches, run_available, write_batch

HISTORY_SCHEMA = (
    "customer_id bigint, name string, email string, address string, city string, state string, "
    "zip_code string, timestamp_datetime timestamp, __START_AT timestamp, __END_AT timestamp"
)
CHANGE_SCHEMA = C.RAW_CUSTOMER_SCHEMA
COMMIT_SCHEMA = "version bigint"


def latest_history(spark: SparkSession, root: str) -> DataFrame:
    """The history version of the last committed batch."""
    commits = read_batches(spark, os.path.join(root, "commits"), COMMIT_SCHEMA)
    last = commits.agg(F.max("batch_id")).first()[0]
    hist = read_batches(spark, os.path.join(root, "history"), HISTORY_SCHEMA)
    if last is None:
        return hist.drop("batch_id")
    return hist.filter(F.col("batch_id") == last).drop("batch_id")


def run_customers_stream_scd2(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = 1) -> None:
    """Keep the customer type 2 history current as change files arrive.

    A NULL customer_id stops the stream before anything of its batch is
    written.  NULL operations and non-delete rows with a bad email are
    dropped.
    """
    log = os.path.join(root, "changes")
    history = os.path.join(root, "history")
    commits = os.path.join(root, "commits")

    def handle(batch: DataFrame, batch_id: int) -> None:
        Q.expect_fail(batch, [Q.Rule("valid_id", F.col("customer_id").isNotNull())])
        write_batch(C.clean_changes(batch), log, batch_id)
        fresh = read_batches(spark, log, CHANGE_SCHEMA).filter(F.col("batch_id") == batch_id)
        touched = fresh.select("customer_id").distinct()
        changes = read_batches(spark, log, CHANGE_SCHEMA).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        rebuilt = C.history(changes.join(touched, "customer_id", "left_semi"))
        done = read_batches(spark, commits, COMMIT_SCHEMA, upto=batch_id).agg(F.max("batch_id")).first()[0]
        if done is None:
            kept = spark.createDataFrame([], HISTORY_SCHEMA)
        else:
            prev = read_batches(spark, history, HISTORY_SCHEMA).filter(F.col("batch_id") == done).drop("batch_id")
            kept = prev.join(touched, "customer_id", "left_anti")
        write_batch(kept.unionByName(rebuilt.select(*kept.columns)), history, batch_id)
        write_batch(spark.createDataFrame([(batch_id,)], COMMIT_SCHEMA), commits, batch_id)

    stream = file_stream(spark, landing, CHANGE_SCHEMA, fmt="json", files_per_batch=files_per_batch)
    run_available(stream, handle, os.path.join(root, "_checkpoints", "scd2"))


STATUS_SCHEMA = (
    "order_id bigint, order_status string, status_timestamp string, source_file string, file_modified timestamp"
)


def run_order_status_join(spark: SparkSession, orders_landing: str, status_landing: str, out: str,
                          checkpoint: str, within_days: int = 7, delay: str = "30 days",
                          files_per_batch: int | None = 1) -> None:
    """Pair each order with the status events within ``within_days`` after it.

    Both sides carry an event-time watermark of ``delay``; Spark keeps an
    order in the join state until the status watermark passes its bound,
    and drops state beyond it.
    """
    orders = file_stream(spark, orders_landing, RAW_ORDER_SCHEMA, fmt="json", files_per_batch=files_per_batch).select(
        F.col("order_id").alias("o_id"), parse_utc_timestamp("order_timestamp").alias("order_timestamp")
    ).filter(F.col("order_timestamp") > F.lit(VALID_AFTER).cast("timestamp")).withWatermark("order_timestamp", delay)
    status = file_stream(spark, status_landing, STATUS_SCHEMA, fmt="json", files_per_batch=files_per_batch).select(
        "order_id", "order_status", parse_utc_timestamp("status_timestamp").alias("status_time")
    ).filter(F.col("status_time").isNotNull()).withWatermark("status_time", delay)
    cond = (
        (F.col("o_id") == F.col("order_id"))
        & (F.col("status_time") >= F.col("order_timestamp"))
        & (F.col("status_time") <= F.col("order_timestamp") + F.expr(f"INTERVAL {within_days} DAYS"))
    )
    joined = orders.join(status, cond).select("order_id", "order_timestamp", "order_status", "status_time")
    q = (
        joined.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
