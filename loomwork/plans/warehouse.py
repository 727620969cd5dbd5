"""Relational reports over the star schema (lineitem, orders, customer, part,
supplier, nation, region) and the ``events`` stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.joins import join_asof as asof
from loomwork.operators.text import top_k
from loomwork.sources.tables import table


def agg_grouped(spark: SparkSession, data_dir: str, ship_until: str = "1998-09-02") -> DataFrame:
    """Pricing summary of shipped line items by return flag and line status.

    The date filter reaches the Parquet scan; the aggregate combines map-side
    per flag and status before the shuffle.
    """
    li = table(spark, data_dir, "lineitem").filter(F.col("l_shipdate") <= F.lit(ship_until).cast("timestamp_ntz"))
    disc = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return li.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"), F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(disc).alias("sum_disc_price"), F.sum(disc * (1 + F.col("l_tax"))).alias("sum_charge"),
        F.avg("l_quantity").alias("avg_qty"), F.avg("l_extendedprice").alias("avg_price"),
        F.avg("l_discount").alias("avg_disc"), F.count(F.lit(1)).alias("count_order"),
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items denormalized with their order, customer, nation, region, part and supplier.

    The fact table joins each dimension on its key; small dimensions
    (nation, region) are broadcast by adaptive execution, large ones shuffle.
    """
    li = table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
                                                   "l_quantity", "l_extendedprice", "l_discount")
    o = table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate")
    c = table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_nationkey")
    n = table(spark, data_dir, "nation").select(F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey")
    r = table(spark, data_dir, "region").select(F.col("r_regionkey").alias("n_regionkey"), "r_name")
    p = table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_brand")
    s = table(spark, data_dir, "supplier").select(F.col("s_suppkey").alias("l_suppkey"), "s_name")
    j = li.join(o, "l_orderkey").join(c, "o_custkey").join(n, "c_nationkey").join(r, "n_regionkey") \
        .join(p, "l_partkey").join(s, "l_suppkey")
    return j.select(
        "l_orderkey", "l_linenumber", "o_orderdate", "c_name", "n_name", "r_name", "p_name", "p_brand", "s_name",
        "l_quantity", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
    )


def join_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the same user's latest view at or before it (NULL if none;
    views at the same instant resolve to the greatest view id)."""
    ev = table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type")
    purchases = ev.filter(F.col("event_type") == "purchase").select("event_id", "ts", "user_id")
    views = ev.filter(F.col("event_type") == "view").select(
        "user_id", F.col("ts").alias("view_ts"), F.col("event_id").alias("view_id")
    )
    out = asof(purchases, views, "user_id", "ts", "view_ts", ["view_id"])
    return out.select("event_id", "ts", "user_id", "view_id", "view_ts")


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each customer's k largest orders by total price, ties to the smaller order key."""
    o = table(spark, data_dir, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    ranked = top_k(o, "o_custkey", "o_totalprice", "o_orderkey", k, rank_col="order_rank")
    return ranked.select("o_custkey", F.col("order_rank").cast("int"), "o_orderkey", "o_totalprice")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

AGG_GROUPED_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge, avg(l_quantity) AS avg_qty,
       avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc, count(*) AS count_order
FROM lineitem WHERE l_shipdate <= TIMESTAMP '1998-09-02' GROUP BY ALL
"""

JOIN_STAR_SQL = """
SELECT l_orderkey, l_linenumber, o_orderdate, c_name, n_name, r_name, p_name, p_brand, s_name, l_quantity,
       l_extendedprice * (1 - l_discount) AS revenue
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
JOIN part ON p_partkey = l_partkey JOIN supplier ON s_suppkey = l_suppkey
"""

JOIN_ASOF_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, event_id, ts, user_id FROM events WHERE event_type = 'purchase'),
v AS (SELECT user_id, ts AS view_ts, event_id AS view_id FROM events
      WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT p.rid, max({'t': v.view_ts, 'id': v.view_id}) AS best
      FROM p LEFT JOIN v ON p.user_id = v.user_id AND v.view_ts <= p.ts GROUP BY p.rid)
SELECT p.event_id, p.ts, p.user_id, m.best.id AS view_id, m.best.t AS view_ts FROM p JOIN m USING (rid)
"""

TOP_K_PER_GROUP_SQL = """
SELECT o_custkey, CAST(order_rank AS INTEGER) AS order_rank, o_orderkey, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY round(o_totalprice, 9) DESC, o_orderkey) AS order_rank
  FROM orders) WHERE order_rank <= 3
"""
