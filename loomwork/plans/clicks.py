"""Click-stream jobs over the message log.

Every job starts from the distinct, decoded messages: one per (key, topic,
partition, offset), with the click event fields read by the declared schema.
Event times are epoch microseconds; broker times epoch milliseconds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.operators.ordering import dense_number
from loomwork.operators.timeseries import minute_window_counts, sessionize
from loomwork.session import work_dir
from loomwork.sources.messages import base64_text, decoded, json_shape
from loomwork.sources.tables import table

# Reference time of the click reports.
NOW = "2022-04-01 00:00:00"

# Device labels of the revenue pivot, with their output columns.
DEVICE_COLUMNS = [
    ("iOS", "ios"),
    ("Android", "android"),
    ("macOS", "macos"),
    ("Windows", "windows"),
    ("Linux", "linux"),
    ("Chrome OS", "chrome_os"),
]

PURCHASE = "finalize"


def _ts(s: str):
    return F.lit(s).cast("timestamp")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded messages of the click log."""
    return decoded(table(spark, data_dir, "click_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with ``event_time`` (event_timestamp as microseconds)."""
    return clicks(spark, data_dir).withColumn("event_time", F.timestamp_micros("event_timestamp"))


def purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each purchase message."""
    p = events(spark, data_dir).filter(F.col("event_name") == PURCHASE)
    return p.select("user_id", "device", "geo", "event_time", F.explode("items").alias("item"))


# --------------------------------------------------------------------------


def click_events_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded click event flattened into plain columns."""
    e = events(spark, data_dir)
    return e.select(
        "topic", "partition", "offset", "user_id", "event_name", "device", "traffic_source", "event_time",
        F.timestamp_micros("user_first_touch_timestamp").alias("first_touch_time"),
        F.col("geo.city").alias("city"), F.col("geo.state").alias("state"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("ecommerce.unique_items").alias("unique_items"),
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("item_count"),
    )


def click_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every event; events without items keep one empty row."""
    e = clicks(spark, data_dir)
    x = e.select("topic", "partition", "offset", "user_id", "event_name",
                 F.posexplode_outer("items").alias("item_pos", "item"))
    return x.select(
        "topic", "partition", "offset", "user_id", "event_name", F.col("item_pos").cast("int"),
        *[F.col(f"item.{c}").alias(c) for c in
          ["item_id", "item_name", "quantity", "price_in_usd", "item_revenue_in_usd", "coupon"]],
    )


def click_json_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages counted by the shape of their JSON payload, exposing schema drift."""
    msgs = table(spark, data_dir, "click_log").dropDuplicates(["key", "topic", "partition", "offset"])
    shaped = msgs.select(json_shape(base64_text("value")).alias("shape"))
    return shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("message_count"))


def click_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event timestamp settled into one bigint column, with its JSON type.

    Whole numbers are kept; text is kept when it is only ASCII digits.
    """
    e = clicks(spark, data_dir).filter("decodable")
    v = F.try_parse_json("value_text")
    field = F.variant_get(v, "$.event_timestamp", "variant")
    kind = F.schema_of_variant(field)
    raw_type = (
        F.when(field.isNull(), "missing")
        .when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BIGINT", "number")
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"), "number")
        .otherwise(F.lower(kind))
    )
    as_text = F.try_variant_get(field, "$", "string")
    as_double = F.try_variant_get(field, "$", "double")
    value = (
        F.when(kind == "BIGINT", F.try_variant_get(field, "$", "bigint"))
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"),
              F.when(as_double == F.floor(as_double), F.try_variant_get(field, "$", "bigint")))
        .when(kind == "STRING", F.when(as_text.rlike("^[0-9]+$"), as_text.try_cast("bigint")))
    )
    return e.select("topic", "partition", "offset", raw_type.alias("raw_type"), value.alias("event_timestamp"))


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, split after more than 30 minutes of inactivity."""
    e = events(spark, data_dir).filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    s = sessionize(e.select("user_id", "event_time"), "user_id", "event_time", 30 * 60)
    out = s.groupBy("user_id", "session_index").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return out.withColumn(
        "duration_seconds", (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    )


def event_rate_anomalies(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Recent 5-minute event rates marked HIGH or LOW against each event's baseline."""
    e = events(spark, data_dir).filter(F.col("event_name").isNotNull() & F.col("event_timestamp").isNotNull())
    # Statistics are taken on the integer counts and scaled afterwards, so a
    # window equal to a constant baseline compares exactly equal.
    wins = minute_window_counts(e, "event_name", "event_time", 5)
    t_now = _ts(now)
    base = wins.filter(
        (F.col("window_start") >= t_now - F.expr("INTERVAL 2 HOURS"))
        & (F.col("window_start") < t_now - F.expr("INTERVAL 30 MINUTES"))
    ).groupBy("event_name").agg(F.avg("events").alias("__mean"), F.stddev_samp("events").alias("__sd"))
    recent = wins.filter(
        (F.col("window_start") >= t_now - F.expr("INTERVAL 30 MINUTES")) & (F.col("window_start") < t_now)
    )
    j = recent.join(base, "event_name").select(
        "event_name", "window_start", "events", "__mean", "__sd",
        (F.col("events") / 300.0).alias("rate"), (F.col("__mean") / 300.0).alias("historical_avg_rate"),
    )
    status = (
        F.when(F.col("events") > F.col("__mean") + 2 * F.col("__sd"), "HIGH")
        .when(F.col("events") < F.col("__mean") - 2 * F.col("__sd"), "LOW")
        .otherwise("NORMAL")
    )
    return j.select("event_name", "window_start", F.col("rate").alias("current_rate"), "historical_avg_rate",
                    status.alias("anomaly_status"))


def click_dashboard(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """The last hour of traffic against the hour before it."""
    e = events(spark, data_dir)
    t_now = _ts(now)
    hour = F.expr("INTERVAL 1 HOUR")
    period = (
        F.when((F.col("kafka_timestamp") >= t_now - hour) & (F.col("kafka_timestamp") < t_now), "current")
        .when((F.col("kafka_timestamp") >= t_now - 2 * hour) & (F.col("kafka_timestamp") < t_now - hour), "previous")
    )
    delay = (F.col("timestamp") * 1000 - F.col("event_timestamp")) / 1e6
    agg = e.withColumn("period", period).filter(F.col("period").isNotNull()).groupBy("period").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(F.col("event_name") == "view").alias("views"),
        F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
        F.sum("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        F.avg(delay).alias("avg_delay_seconds"),
    )
    periods = spark.createDataFrame([("current",), ("previous",)], "period string")
    j = periods.join(agg, "period", "left")
    return j.select(
        "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["total_events", "unique_users", "views", "purchases"]],
        "revenue", "avg_delay_seconds",
    )


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime purchases, spend, favourite item and value segment of every user."""
    e = events(spark, data_dir).filter(F.col("user_id").isNotNull())
    users = e.select("user_id").distinct()
    purchases = e.filter(F.col("event_name") == PURCHASE)
    orders = purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.min("event_time").alias("first_purchase"), F.max("event_time").alias("last_purchase"),
    )
    items = purchases.select("user_id", F.explode("items").alias("it")).select(
        "user_id", F.col("it.item_id").alias("item_id"),
        (F.col("it.quantity") * F.col("it.price_in_usd")).alias("spend"),
    )
    spent = items.groupBy("user_id").agg(F.sum("spend").alias("total_spent"))
    per_item = items.filter(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(
        F.sum("spend").alias("spend")
    )
    favourite = per_item.groupBy("user_id").agg(
        F.min_by("item_id", F.struct(F.col("spend").isNull(), -F.col("spend"), F.col("item_id"))).alias(
            "preferred_item"
        )
    )
    j = users.join(orders, "user_id", "left").join(spent, "user_id", "left").join(favourite, "user_id", "left")
    segment = (
        F.when(F.col("total_spent") > 400, "High Value")
        .when(F.col("total_spent") > 200, "Medium Value")
        .otherwise("Low Value")
    )
    return j.select(
        "user_id", F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"), "total_spent",
        "first_purchase", "last_purchase", "preferred_item", segment.alias("customer_segment"),
    )


def top_items_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling items by revenue in every state."""
    it = purchase_items(spark, data_dir).select(
        F.col("geo.state").alias("state"), F.col("item.item_id").alias("item_id"),
        F.col("item.item_revenue_in_usd").alias("rev"), F.col("item.quantity").alias("qty"),
    ).filter(F.col("state").isNotNull() & F.col("item_id").isNotNull())
    agg = it.groupBy("state", "item_id").agg(F.sum("rev").alias("revenue"), F.sum("qty").alias("units"))
    w = Window.partitionBy("state").orderBy(F.col("revenue").desc_nulls_last(), F.col("item_id"))
    ranked = agg.withColumn("item_rank", F.row_number().over(w)).filter(F.col("item_rank") <= k)
    return ranked.select("state", "item_rank", "item_id", "revenue", "units")


def item_revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue pivoted into one column per device type, plus the total."""
    it = purchase_items(spark, data_dir).select(
        "device", F.col("item.item_id").alias("item_id"), F.col("item.item_revenue_in_usd").alias("rev")
    ).filter(F.col("item_id").isNotNull())
    return it.groupBy("item_id").agg(
        *[F.sum(F.when(F.col("device") == label, F.col("rev"))).alias(col) for label, col in DEVICE_COLUMNS],
        F.sum("rev").alias("total_revenue"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue by state and city with state subtotals and a grand total."""
    p = events(spark, data_dir).filter(F.col("event_name") == PURCHASE).select(
        F.col("geo.state").alias("state"), F.col("geo.city").alias("city"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("rev"),
    )
    r = p.rollup("state", "city").agg(
        (F.grouping("state") + F.grouping("city")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("purchases"), F.sum("rev").alias("revenue"),
    )
    return r.select("state", "city", "grouping_level", "purchases", "revenue")


def daily_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog++), and the exact event count."""
    e = events(spark, data_dir).filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return e.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"), F.count(F.lit(1)).alias("events")
    )


def revenue_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated purchase revenue quantiles per device (rank error about 1/accuracy)."""
    p = events(spark, data_dir).filter(F.col("event_name") == PURCHASE).select(
        "device", F.col("ecommerce.purchase_revenue_in_usd").alias("rev")
    ).filter(F.col("device").isNotNull() & F.col("rev").isNotNull())
    q = p.groupBy("device").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rev", [0.25, 0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return q.select("device", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p90", "p99"])])


def user_feature_table(spark: SparkSession, data_dir: str, as_of: str = "2022-03-25 00:00:00") -> DataFrame:
    """One row of behaviour features per user, using only events before ``as_of``."""
    cut = _ts(as_of)
    e = events(spark, data_dir).filter(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull() & (F.col("event_time") < cut)
    )
    added = F.when(
        F.col("event_name") == "add_item",
        F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0))),
    )
    feats = e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_name").alias("distinct_event_names"),
        F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
        F.coalesce(F.sum("ecommerce.purchase_revenue_in_usd"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(added), F.lit(0)).cast("bigint").alias("items_added"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"),
        F.max("event_time").alias("last_seen"),
    )
    devices = e.filter(F.col("device").isNotNull()).groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n"))
    top = devices.groupBy("user_id").agg(F.min_by("device", F.struct(-F.col("n"), F.col("device"))).alias("top_device"))
    j = feats.join(top, "user_id", "left")
    return j.select(
        "user_id", "events", "distinct_event_names", "purchases", "revenue", "items_added", "active_days",
        "last_seen", ((F.unix_micros(cut) - F.unix_micros("last_seen")) / 86_400_000_000).alias("days_since_last"),
        "top_device",
    )


def user_activity_accumulate(spark: SparkSession, data_dir: str, mark: str = "2022-03-20 00:00:00") -> DataFrame:
    """Per-user counters merged with activity past the high-water mark.

    The stored counters cover messages before ``mark``; the new batch takes
    messages after the greatest stored activity time, is aggregated, and is
    merged in: counts add and the later activity time is kept.
    """
    e = clicks(spark, data_dir).filter(F.col("user_id").isNotNull())
    target = e.filter(F.col("kafka_timestamp") < _ts(mark)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activity_count"), F.max("kafka_timestamp").alias("last_activity")
    )
    high_water = target.agg(F.max("last_activity")).first()[0]
    newer = e if high_water is None else e.filter(F.col("kafka_timestamp") > F.lit(high_water))
    source = (
        newer.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("kafka_timestamp").alias("last"))
    )
    j = target.join(source, "user_id", "full")
    return j.select(
        "user_id",
        (F.coalesce("activity_count", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("activity_count"),
        F.greatest("last_activity", "last").alias("last_activity"),
    )


def click_normalized(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split decoded clicks into user and item dimensions and an event-item fact.

    Writes the three tables and returns the fact table.
    """
    root = root or work_dir(spark, "click_normalized")
    e = events(spark, data_dir)
    users = e.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.timestamp_micros("user_first_touch_timestamp")).alias("first_touch_time"),
        F.max_by("device", "event_time").alias("last_device"),
        F.max_by("traffic_source", "event_time").alias("last_traffic_source"),
    )
    x = e.select("topic", "partition", "offset", "user_id", "event_name", "event_time",
                 F.posexplode("items").alias("item_pos", "it"))
    items = x.filter(F.col("it.item_id").isNotNull()).groupBy(F.col("it.item_id").alias("item_id")).agg(
        F.max_by("it.item_name", "event_time").alias("item_name"),
        F.max_by("it.price_in_usd", "event_time").alias("price_in_usd"),
    )
    fact = x.select(
        "topic", "partition", "offset", "item_pos", "user_id", "event_name", "event_time",
        F.col("it.item_id").alias("item_id"), F.col("it.quantity").alias("quantity"),
        F.col("it.item_revenue_in_usd").alias("item_revenue_in_usd"), F.col("it.coupon").alias("coupon"),
    )
    users.write.mode("overwrite").parquet(os.path.join(root, "dim_user"))
    items.write.mode("overwrite").parquet(os.path.join(root, "dim_item"))
    fact.write.mode("overwrite").parquet(os.path.join(root, "fact_event_item"))
    return spark.read.parquet(os.path.join(root, "fact_event_item"))


# --------------------------------------------------------------------------
# The raw log: offsets, replay, re-keying


def log_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last offset, messages and deliveries of every topic partition."""
    log = table(spark, data_dir, "click_log")
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("messages"), F.count(F.lit(1)).alias("deliveries"),
        F.timestamp_millis(F.min("timestamp")).alias("first_time"),
        F.timestamp_millis(F.max("timestamp")).alias("last_time"),
    )


def log_replay(spark: SparkSession, data_dir: str, topic: str = "clickstream", partition: int = 3) -> DataFrame:
    """Replay one topic partition from its median offset, once per message, in order."""
    log = table(spark, data_dir, "click_log").filter((F.col("topic") == topic) & (F.col("partition") == partition))
    msgs = log.groupBy("offset").agg(F.min_by(F.struct("key", "value", "timestamp"), "timestamp").alias("m"))
    numbered = dense_number(msgs, ["offset"], "__rank")
    total = numbered.agg(F.max("__rank")).first()[0] or 0
    start = (total + 1) // 2
    out = numbered.filter(F.col("__rank") >= F.lit(start))
    return out.select(
        (F.col("__rank") - F.lit(start) + 1).cast("bigint").alias("replay_seq"), "offset",
        F.col("m.key").alias("key"), F.col("m.value").alias("value"),
        F.timestamp_millis("m.timestamp").alias("kafka_timestamp"),
    )


def log_rekey(spark: SparkSession, data_dir: str, partitions: int = 32) -> DataFrame:
    """Spread messages over ``partitions`` new partitions by key, keeping each key's order.

    A key's messages share the partition ``pmod(xxhash64(key), n)``; NULL-key
    messages are spread by their coordinates.  Positions inside each new
    partition follow (timestamp, topic, partition, offset).
    """
    log = table(spark, data_dir, "click_log").dropDuplicates(["topic", "partition", "offset"])
    target = F.when(
        F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))
    ).otherwise(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(partitions))).cast("int")
    keyed = log.select("topic", "partition", "offset", "key", "timestamp", target.alias("new_partition"))
    numbered = dense_number(keyed, ["timestamp", "topic", "partition", "offset"], "new_offset",
                            group_cols=["new_partition"], start=0)
    return numbered.select("topic", "partition", "offset", "key", "new_partition", "new_offset")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.


def _typed(field: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN json_type(js, '$.{field}') = 'VARCHAR' THEN js->>'$.{field}' END"
    if kind == "bigint":
        return (f"CASE WHEN json_type(js, '$.{field}') IN ('UBIGINT', 'BIGINT') "
                f"THEN CAST(js->>'$.{field}' AS BIGINT) END")
    return (f"CASE WHEN json_type(js, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(js->>'$.{field}' AS DOUBLE) END")


_DECODED = f"""
m AS (SELECT DISTINCT ON (key, topic, partition, "offset") * FROM click_log),
d AS (SELECT *, try(decode(from_base64(value))) AS txt FROM m),
j AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt) = 'OBJECT'
                     THEN CAST(txt AS JSON) END AS js FROM d),
e AS (SELECT topic, partition, "offset", "timestamp", js,
        {_typed('user_id', 'string')} AS user_id, {_typed('event_name', 'string')} AS event_name,
        {_typed('device', 'string')} AS device, {_typed('traffic_source', 'string')} AS traffic_source,
        {_typed('event_timestamp', 'bigint')} AS event_timestamp,
        {_typed('user_first_touch_timestamp', 'bigint')} AS user_first_touch_timestamp,
        {_typed('geo.city', 'string')} AS city, {_typed('geo.state', 'string')} AS state,
        {_typed('ecommerce.purchase_revenue_in_usd', 'double')} AS revenue,
        {_typed('ecommerce.total_item_quantity', 'bigint')} AS total_item_quantity,
        {_typed('ecommerce.unique_items', 'bigint')} AS unique_items,
        CASE WHEN json_type(js, '$.items') = 'ARRAY' THEN CAST(json_array_length(js, '$.items') AS INTEGER) END
          AS item_count
      FROM j)"""

CLICK_EVENTS_FLAT_SQL = f"""
WITH {_DECODED}
SELECT topic, partition, "offset", user_id, event_name, device, traffic_source,
       make_timestamp(event_timestamp) AS event_time, make_timestamp(user_first_touch_timestamp) AS first_touch_time,
       city, state, revenue AS purchase_revenue_in_usd, total_item_quantity, unique_items, item_count
FROM e
"""

CLICK_SESSIONS_SQL = f"""
WITH {_DECODED},
x AS (SELECT user_id, event_timestamp AS us FROM e WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 1800000000 THEN 1 ELSE 0 END AS nw
      FROM x WINDOW w AS (PARTITION BY user_id ORDER BY us)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY us ROWS UNBOUNDED PRECEDING) - 1 AS sid FROM g)
SELECT user_id, CAST(sid AS INTEGER) AS session_index, make_timestamp(min(us)) AS session_start,
       make_timestamp(max(us)) AS session_end, count(*) AS event_count, (max(us) - min(us)) / 1e6 AS duration_seconds
FROM s GROUP BY user_id, sid
"""

_ITEMS = f"""
{_DECODED},
it AS (SELECT e.device, e.state, e.user_id,
         CASE WHEN json_type(i.value, '$.item_id') = 'VARCHAR' THEN i.value->>'$.item_id' END AS item_id,
         CASE WHEN json_type(i.value, '$.item_revenue_in_usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(i.value->>'$.item_revenue_in_usd' AS DOUBLE) END AS rev,
         CASE WHEN json_type(i.value, '$.quantity') IN ('UBIGINT', 'BIGINT')
              THEN CAST(i.value->>'$.quantity' AS BIGINT) END AS qty
       FROM e, json_each(e.js, '$.items') i
       WHERE e.event_name = 'finalize' AND json_type(e.js, '$.items') = 'ARRAY')"""

TOP_ITEMS_PER_STATE_SQL = f"""
WITH {_ITEMS},
a AS (SELECT state, item_id, sum(rev) AS revenue, sum(qty) AS units FROM it
      WHERE state IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY revenue DESC NULLS LAST, item_id) AS item_rank FROM a)
SELECT state, CAST(item_rank AS INTEGER) AS item_rank, item_id, revenue, units FROM r WHERE item_rank <= 3
"""

ITEM_REVENUE_BY_DEVICE_SQL = f"""
WITH {_ITEMS}
SELECT item_id,
  {", ".join(f"sum(rev) FILTER (WHERE device = '{label}') AS {col}" for label, col in DEVICE_COLUMNS)},
  sum(rev) AS total_revenue
FROM it WHERE item_id IS NOT NULL GROUP BY item_id
"""

REVENUE_ROLLUP_SQL = f"""
WITH {_DECODED}
SELECT state, city, CAST(grouping(state) + grouping(city) AS INTEGER) AS grouping_level,
       count(*) AS purchases, sum(revenue) AS revenue
FROM e WHERE event_name = 'finalize' GROUP BY ROLLUP (state, city)
"""

CLICK_DASHBOARD_SQL = f"""
WITH {_DECODED},
p AS (SELECT *, CASE
        WHEN make_timestamp("timestamp" * 1000) >= TIMESTAMP '2022-03-31 23:00:00'
             AND make_timestamp("timestamp" * 1000) < TIMESTAMP '2022-04-01 00:00:00' THEN 'current'
        WHEN make_timestamp("timestamp" * 1000) >= TIMESTAMP '2022-03-31 22:00:00'
             AND make_timestamp("timestamp" * 1000) < TIMESTAMP '2022-03-31 23:00:00' THEN 'previous' END AS period
      FROM e),
a AS (SELECT period, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
        count(*) FILTER (WHERE event_name = 'view') AS views,
        count(*) FILTER (WHERE event_name = 'finalize') AS purchases, sum(revenue) AS revenue,
        avg(("timestamp" * 1000 - event_timestamp) / 1e6) AS avg_delay_seconds
      FROM p WHERE period IS NOT NULL GROUP BY period)
SELECT l.period, coalesce(total_events, 0) AS total_events, coalesce(unique_users, 0) AS unique_users,
       coalesce(views, 0) AS views, coalesce(purchases, 0) AS purchases, revenue, avg_delay_seconds
FROM (VALUES ('current'), ('previous')) l(period) LEFT JOIN a USING (period)
"""

LOG_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages, count(*) AS deliveries,
       make_timestamp(min("timestamp") * 1000) AS first_time, make_timestamp(max("timestamp") * 1000) AS last_time
FROM click_log GROUP BY topic, partition
"""

LOG_REPLAY_SQL = """
WITH p AS (SELECT DISTINCT ON ("offset") "offset", key, value, "timestamp" FROM click_log
           WHERE topic = 'clickstream' AND partition = 3 ORDER BY "offset", "timestamp"),
r AS (SELECT *, row_number() OVER (ORDER BY "offset") AS rk, count(*) OVER () AS n FROM p)
SELECT rk - CAST(ceil(n / 2) AS BIGINT) + 1 AS replay_seq, "offset", key, value,
       make_timestamp("timestamp" * 1000) AS kafka_timestamp
FROM r WHERE rk >= ceil(n / 2)
"""


def _typed_on(expr: str, field: str, kind: str) -> str:
    path = f"'$.{field}'"
    if kind == "string":
        return f"CASE WHEN json_type({expr}, {path}) = 'VARCHAR' THEN {expr}->>{path} END"
    if kind == "bigint":
        return (f"CASE WHEN json_type({expr}, {path}) IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST({expr}->>{path} AS BIGINT) END")
    return (f"CASE WHEN json_type({expr}, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST({expr}->>{path} AS DOUBLE) END")


_ITEM_ROWS = f"""
ir AS (SELECT e.*, g.i, json_extract(e.js, '$.items[' || g.i || ']') AS it
       FROM e, generate_series(0, CASE WHEN json_type(e.js, '$.items') = 'ARRAY'
                                       THEN CAST(json_array_length(e.js, '$.items') AS BIGINT) ELSE 0 END - 1) g(i)),
items AS (SELECT topic, partition, "offset", user_id, event_name, device, state, event_timestamp, i,
                 {_typed_on('it', 'item_id', 'string')} AS item_id, {_typed_on('it', 'item_name', 'string')} AS item_name,
                 {_typed_on('it', 'quantity', 'bigint')} AS quantity, {_typed_on('it', 'price_in_usd', 'double')} AS price,
                 {_typed_on('it', 'item_revenue_in_usd', 'double')} AS rev, {_typed_on('it', 'coupon', 'string')} AS coupon
          FROM ir)"""

CLICK_ITEMS_SQL = f"""
WITH {_DECODED}, {_ITEM_ROWS}
SELECT topic, partition, "offset", user_id, event_name, CAST(i AS INTEGER) AS item_pos, item_id, item_name,
       quantity, price AS price_in_usd, rev AS item_revenue_in_usd, coupon FROM items
UNION ALL
SELECT topic, partition, "offset", user_id, event_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM e
WHERE coalesce(json_type(js, '$.items') = 'ARRAY' AND json_array_length(js, '$.items') > 0, false) = false
"""

USER_LIFETIME_VALUE_SQL = f"""
WITH {_DECODED}, {_ITEM_ROWS},
u AS (SELECT DISTINCT user_id FROM e WHERE user_id IS NOT NULL),
o AS (SELECT user_id, count(*) AS total_orders, make_timestamp(min(event_timestamp)) AS first_purchase,
             make_timestamp(max(event_timestamp)) AS last_purchase
      FROM e WHERE event_name = 'finalize' AND user_id IS NOT NULL GROUP BY 1),
it AS (SELECT user_id, item_id, quantity * price AS spend FROM items WHERE event_name = 'finalize' AND user_id IS NOT NULL),
sp AS (SELECT user_id, sum(spend) AS total_spent FROM it GROUP BY 1),
fav AS (SELECT user_id, item_id FROM (
          SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY sum(spend) DESC NULLS LAST, item_id) AS rn
          FROM it WHERE item_id IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)
SELECT u.user_id, coalesce(o.total_orders, 0) AS total_orders, sp.total_spent, o.first_purchase, o.last_purchase,
       fav.item_id AS preferred_item,
       CASE WHEN sp.total_spent > 400 THEN 'High Value' WHEN sp.total_spent > 200 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM u LEFT JOIN o USING (user_id) LEFT JOIN sp USING (user_id) LEFT JOIN fav USING (user_id)
"""

USER_FEATURE_TABLE_SQL = f"""
WITH {_DECODED},
x AS (SELECT *, make_timestamp(event_timestamp) AS t,
        CASE WHEN event_name = 'add_item' AND json_type(js, '$.items') = 'ARRAY' THEN
          (SELECT coalesce(sum({_typed_on('j.value', 'quantity', 'bigint')}), 0) FROM json_each(js, '$.items') j) END AS added
      FROM e WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
        AND make_timestamp(event_timestamp) < TIMESTAMP '2022-03-25 00:00:00'),
f AS (SELECT user_id, count(*) AS events, count(DISTINCT event_name) AS distinct_event_names,
             count(*) FILTER (WHERE event_name = 'finalize') AS purchases, coalesce(sum(revenue), 0) AS revenue,
             CAST(coalesce(sum(added), 0) AS BIGINT) AS items_added, count(DISTINCT CAST(t AS DATE)) AS active_days,
             max(t) AS last_seen FROM x GROUP BY 1),
td AS (SELECT user_id, device FROM (SELECT user_id, device, row_number() OVER (PARTITION BY user_id
        ORDER BY count(*) DESC, device) AS rn FROM x WHERE device IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)
SELECT f.user_id, events, distinct_event_names, purchases, revenue, items_added, active_days, last_seen,
       epoch_us(TIMESTAMP '2022-03-25 00:00:00' - last_seen) / 86400e6 AS days_since_last, td.device AS top_device
FROM f LEFT JOIN td USING (user_id)
"""

USER_ACTIVITY_ACCUMULATE_SQL = f"""
WITH {_DECODED}
SELECT user_id, count(*) AS activity_count, max(make_timestamp("timestamp" * 1000)) AS last_activity
FROM e WHERE user_id IS NOT NULL GROUP BY user_id
"""

EVENT_RATE_ANOMALIES_SQL = f"""
WITH {_DECODED},
w AS (SELECT event_name, date_trunc('minute', make_timestamp(event_timestamp)) - k * INTERVAL 1 MINUTE AS window_start
      FROM e, range(5) r(k) WHERE event_name IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT event_name, window_start, count(*) AS n FROM w GROUP BY ALL),
b AS (SELECT event_name, avg(n) AS m, stddev_samp(n) AS sd FROM c
      WHERE window_start >= TIMESTAMP '2022-03-31 22:00:00' AND window_start < TIMESTAMP '2022-03-31 23:30:00'
      GROUP BY 1)
SELECT c.event_name, c.window_start, c.n / 300.0 AS current_rate, b.m / 300.0 AS historical_avg_rate,
       CASE WHEN c.n > b.m + 2 * b.sd THEN 'HIGH' WHEN c.n < b.m - 2 * b.sd THEN 'LOW' ELSE 'NORMAL' END AS anomaly_status
FROM c JOIN b USING (event_name)
WHERE c.window_start >= TIMESTAMP '2022-03-31 23:30:00' AND c.window_start < TIMESTAMP '2022-04-01 00:00:00'
"""

CLICK_JSON_SHAPES_SQL = """
WITH m AS (SELECT DISTINCT ON (key, topic, partition, "offset") * FROM click_log),
d AS (SELECT try(decode(from_base64(value))) AS txt FROM m),
j AS (SELECT CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS js
      FROM d),
s AS (SELECT CASE WHEN js IS NULL THEN 'invalid' ELSE (
        SELECT string_agg(k || ':' || CASE json_type(js, '$."' || k || '"')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END, ',' ORDER BY k)
        FROM unnest(json_keys(js)) t(k)) END AS shape FROM j)
SELECT shape, count(*) AS message_count FROM s GROUP BY shape
"""

CLICK_MIXED_TYPES_SQL = f"""
WITH {_DECODED},
t AS (SELECT topic, partition, "offset", json_type(js, '$.event_timestamp') AS jt, js->>'$.event_timestamp' AS raw
      FROM e WHERE js IS NOT NULL)
SELECT topic, partition, "offset",
  CASE WHEN jt IS NULL THEN 'missing' WHEN jt = 'NULL' THEN 'null' WHEN jt = 'VARCHAR' THEN 'string' ELSE 'number' END
    AS raw_type,
  CASE WHEN jt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(raw AS BIGINT)
       WHEN jt = 'DOUBLE' AND CAST(raw AS DOUBLE) = floor(CAST(raw AS DOUBLE)) THEN TRY_CAST(CAST(raw AS DOUBLE) AS BIGINT)
       WHEN jt = 'VARCHAR' AND regexp_matches(raw, '^[0-9]+$') THEN TRY_CAST(raw AS BIGINT) END AS event_timestamp
FROM t
"""
