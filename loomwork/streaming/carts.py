"""Carts left without a purchase, found in the stream of click events.

Each batch adds its additions and purchases to a log and works out the carts of the users in it
anew, so a late message corrects or withdraws what was stored before.  Whether a cart has been
left long enough depends on the latest event of all, so it is told when the table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.timeseries import neighbors
from loomwork.plans.clicks import _DECODED, _ITEM_ROWS, PURCHASE
from loomwork.session import work_dir
from loomwork.sources.messages import decode_messages
from loomwork.sources.tables import table_stream
from loomwork.streaming.runner import read_batches, run_available, write_batch

EVENT_SCHEMA = "user_id string, at timestamp, added boolean, bought boolean, item_ids array<string>"
CART_SCHEMA = "user_id string, started_at timestamp, last_added timestamp, item_ids array<string>"
PATIENCE = "INTERVAL 24 HOURS"


def unbought_carts(events: DataFrame) -> DataFrame:
    """Carts without a purchase in the 24 hours after their last addition.

    An addition starts a cart if it is the user's first, follows a purchase, or comes more than
    24 hours after the addition before.  At equal times purchases follow additions.  Every step
    looks at neighbours in time day by day, so no user's events gather in one task.
    """
    times = events.groupBy("user_id", "at").agg(
        F.bool_or("added").alias("added"), F.bool_or("bought").alias("bought"), F.flatten(F.collect_set("item_ids")).alias("item_ids")
    )
    times = neighbors(times, "user_id", "at", [], cond=F.col("added")).withColumn("before", F.col("__prev.t")).drop("__prev", "__next")
    times = neighbors(times, "user_id", "at", [], cond=F.col("bought"))
    additions = times.where("added").select(
        "user_id", "at", "item_ids", F.when(F.col("bought"), F.col("at")).otherwise(F.col("__next.t")).alias("purchase"),
        F.expr(f"before IS NULL OR coalesce(__prev.t >= before, false) OR at > before + {PATIENCE}").alias("starts"),
    )
    carts = neighbors(additions, "user_id", "at", [], cond=F.col("starts"), include_current=True).groupBy(
        "user_id", F.col("__prev.t").alias("started_at")
    ).agg(
        F.max("at").alias("last_added"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        F.max_by("purchase", "at").alias("purchase"),
    )
    return carts.where(f"purchase IS NULL OR purchase > last_added + {PATIENCE}").drop("purchase")


def run_carts(messages: DataFrame, root: str) -> None:
    """Take in what is new in the message stream and store the carts of its users under ``root``."""
    log, users, carts, clock = (os.path.join(root, name) for name in ("events", "users", "carts", "clock"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = decode_messages(batch).where("user_id IS NOT NULL AND event_timestamp IS NOT NULL")
        at, added, bought = F.timestamp_micros("event_timestamp"), F.col("event_name") == "add_item", F.col("event_name") == PURCHASE
        write_batch(events.agg(F.max(at).alias("latest")), clock, batch_id)
        items = F.filter(F.transform("items", lambda i: i["item_id"]), lambda i: i.isNotNull())
        wanted = events.where(added | bought).select(
            "user_id", at.alias("at"), added.alias("added"), bought.alias("bought"), F.when(added, F.coalesce(items, F.array())).otherwise(F.array()).cast("array<string>").alias("item_ids")
        )
        write_batch(wanted.distinct(), log, batch_id)
        known = read_batches(spark, log, EVENT_SCHEMA, upto=batch_id + 1)
        touched = known.where(F.col("batch_id") == batch_id).select("user_id").distinct()
        write_batch(unbought_carts(known.join(touched, "user_id", "left_semi")), carts, batch_id)
        write_batch(touched, users, batch_id)

    run_available(messages, update, os.path.join(root, "_checkpoints"))


def read_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """The carts that the latest event of any user leaves more than 24 hours behind."""
    last = read_batches(spark, os.path.join(root, "users"), "user_id string").groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    latest = read_batches(spark, os.path.join(root, "clock"), "latest timestamp").agg(F.max("latest")).first()[0]
    carts = read_batches(spark, os.path.join(root, "carts"), CART_SCHEMA).join(last, ["user_id", "batch_id"], "left_semi")
    return carts.where(F.col("last_added") + F.expr(PATIENCE) < F.lit(latest).cast("timestamp")).drop("batch_id")


def abandoned_carts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Carts left for more than 24 hours without a purchase, with their items."""
    root = root or work_dir(spark, "abandoned_carts")
    run_carts(table_stream(spark, data_dir, "click_log"), root)
    return read_abandoned_carts(spark, root)


ABANDONED_CARTS_SQL = f"""
WITH {_DECODED}, {_ITEM_ROWS},
v AS MATERIALIZED (SELECT topic, partition, "offset", user_id, event_name, event_timestamp AS t FROM e WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
b AS (SELECT user_id, t FROM v WHERE event_name = 'finalize'),
a AS (SELECT DISTINCT user_id, t FROM v WHERE event_name = 'add_item'),
p AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before FROM a),
s AS (SELECT *, CASE WHEN before IS NULL OR t - before > 86400000000
                       OR EXISTS (SELECT 1 FROM b WHERE b.user_id = p.user_id AND b.t >= p.before AND b.t < p.t) THEN 1 ELSE 0 END AS starts FROM p),
c AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t) AS cart FROM s),
g AS (SELECT user_id, cart, min(t) AS first, max(t) AS last FROM c GROUP BY ALL),
i AS (SELECT DISTINCT c.user_id, c.cart, item_id FROM c JOIN items ON items.user_id = c.user_id AND items.event_timestamp = c.t
      WHERE items.event_name = 'add_item' AND item_id IS NOT NULL)
SELECT user_id, make_timestamp(first) AS started_at, make_timestamp(last) AS last_added,
       coalesce((SELECT list(item_id ORDER BY item_id) FROM i WHERE i.user_id = g.user_id AND i.cart = g.cart), []) AS item_ids
FROM g WHERE last + 86400000000 < (SELECT max(t) FROM v)
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = g.user_id AND b.t >= g.last AND b.t <= g.last + 86400000000)
"""
