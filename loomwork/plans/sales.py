"""Sales reports over orders, customers, parts and order lines.

Rankings and page numbers come from ``dense_number``, which sorts over all tasks, so a
nation with most customers, or all orders together, never pass through one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.operators.features import encode_categories
from loomwork.operators.ordering import dense_number
from loomwork.operators.timeseries import usable
from loomwork.sources.tables import table


def customer_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each nation by revenue: rank with and without gaps, percent rank, quartile and share."""
    spent = table(spark, data_dir, "orders").where("o_totalprice IS NOT NULL").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.round(F.sum("o_totalprice"), 2).alias("revenue")
    )
    sold = table(spark, data_dir, "customer").select("c_custkey", "c_nationkey").join(spent, "c_custkey").withColumn("__less", -F.col("revenue"))
    placed = dense_number(sold, ["__less", "c_custkey"], "place", ["c_nationkey"]).checkpoint()
    amounts = placed.groupBy("c_nationkey", "__less").agg(F.min("place").alias("sales_rank"))
    amounts = dense_number(amounts, ["__less"], "dense_sales_rank", ["c_nationkey"])
    nations = placed.groupBy("c_nationkey").agg(F.count("*").alias("n"), F.sum("revenue").alias("total"), F.avg("revenue").alias("mean"))

    def joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        other = right.select(*(F.col(k).alias(f"__{k}") for k in keys), *(c for c in right.columns if c not in keys))
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        return left.join(other, same).drop(*(f"__{k}" for k in keys))

    ranked = joined(joined(placed, amounts, "c_nationkey", "__less"), nations, "c_nationkey")
    # The first n % 4 quartiles hold one customer more than the others.
    small, more = F.floor(F.col("n") / 4), F.col("n") % 4
    before = F.col("place") - 1
    quartile = F.when(before < more * (small + 1), before / (small + 1)).otherwise(more + (before - more * (small + 1)) / F.greatest(small, F.lit(1)))
    return ranked.select(
        "c_custkey", "c_nationkey", "revenue", F.col("sales_rank").cast("int"), F.col("dense_sales_rank").cast("int"),
        F.when(F.col("n") > 1, (F.col("sales_rank") - 1) / (F.col("n") - 1)).otherwise(0.0).alias("percent_rank"),
        (F.floor(quartile) + 1).cast("int").alias("quartile"),
        F.when(F.col("total") != 0, F.col("revenue") / F.col("total")).alias("share_of_nation"),
        (F.col("revenue") - F.col("mean")).alias("diff_from_mean"),
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of every calendar day, with the mean of seven days and the month so far.

    Orders are added up by day first; only one row for each day is put in order.
    """
    daily = table(spark, data_dir, "orders").where("o_orderdate IS NOT NULL").groupBy(F.to_date("o_orderdate").alias("day")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("o_totalprice"), F.lit(0.0)).alias("revenue")
    )
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    by_day, by_month = Window.orderBy("day"), Window.partitionBy(F.trunc("day", "month")).orderBy("day")
    return days.join(daily, "day", "left").fillna(0, ["orders", "revenue"]).select(
        "day", F.dayofweek("day").isin(1, 7).alias("is_weekend"), "orders", "revenue",
        F.avg("revenue").over(by_day.rowsBetween(-6, 0)).alias("revenue_7d"), F.sum("revenue").over(by_month).alias("revenue_mtd"),
    )


def brand_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's average price per ship date, its return on the day before, and moving figures."""
    sold = table(spark, data_dir, "lineitem").where("l_shipdate IS NOT NULL").where(usable("l_quantity") & usable("l_extendedprice")).where(
        "l_quantity > 0 AND l_extendedprice > 0"
    )
    parts = table(spark, data_dir, "part").where("p_brand IS NOT NULL").select("p_partkey", "p_brand")
    prices = sold.join(parts, F.col("l_partkey") == F.col("p_partkey")).groupBy("p_brand", F.to_date("l_shipdate").alias("day")).agg(
        (F.sum("l_extendedprice") / F.sum("l_quantity")).alias("price")
    )
    by_day = Window.partitionBy("p_brand").orderBy("day")
    returns = prices.withColumns({
        "daily_return": F.col("price") / F.lag("price").over(by_day) - 1, "first": F.first("price").over(by_day), "n": F.row_number().over(by_day),
    })
    return returns.select(
        "p_brand", "day", "price", "daily_return",
        F.when(F.col("n") >= 3, F.avg("price").over(by_day.rowsBetween(-2, 0))).alias("ma_3"), F.when(F.col("n") >= 5, F.avg("price").over(by_day.rowsBetween(-4, 0))).alias("ma_5"),
        F.when(F.col("n") >= 6, F.stddev_samp("daily_return").over(by_day.rowsBetween(-4, 0))).alias("volatility"),
        F.when(F.col("n") > 1, F.col("price") / F.col("first") - 1).alias("cumulative_return"),
    )


def orders_export_pages(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """All orders, newest first, in numbered pages of ``size``."""
    orders = table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    newest = -F.unix_micros(F.col("o_orderdate").cast("timestamp"))
    dated = orders.withColumns({"undated": F.col("o_orderdate").isNull(), "newest": newest})
    placed = dense_number(dated, ["undated", "newest", "o_orderkey"], "place", start=0)
    return placed.select(
        (F.floor(F.col("place") / size) + 1).alias("page"), (F.col("place") % size + 1).cast("int").alias("position"), *orders.columns
    )


def customer_segment_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's market segment as a number and as a row of zeros with one 1."""
    customers = table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    return encode_categories(customers, "c_mktsegment", "segment_index", "one_hot")


CUSTOMER_SALES_RANKING_SQL = """
WITH r AS (SELECT c_custkey, c_nationkey, round(sum(o_totalprice), 2) AS revenue
           FROM customer JOIN orders ON c_custkey = o_custkey WHERE o_totalprice IS NOT NULL GROUP BY ALL)
SELECT c_custkey, c_nationkey, revenue, CAST(rank() OVER w AS INTEGER) AS sales_rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_sales_rank,
       percent_rank() OVER w AS percent_rank,
       CAST(ntile(4) OVER (PARTITION BY c_nationkey ORDER BY revenue DESC, c_custkey) AS INTEGER) AS quartile,
       revenue / nullif(sum(revenue) OVER (PARTITION BY c_nationkey), 0) AS share_of_nation,
       revenue - avg(revenue) OVER (PARTITION BY c_nationkey) AS diff_from_mean
FROM r WINDOW w AS (PARTITION BY c_nationkey ORDER BY revenue DESC)
"""

SALES_CALENDAR_SQL = """
WITH o AS (SELECT CAST(o_orderdate AS DATE) AS day, count(*) AS orders, coalesce(sum(o_totalprice), 0) AS revenue
           FROM orders WHERE o_orderdate IS NOT NULL GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
c AS (SELECT day, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue FROM d LEFT JOIN o USING (day))
SELECT day, dayofweek(day) IN (0, 6) AS is_weekend, orders, revenue,
       avg(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS revenue_mtd
FROM c
"""

BRAND_PRICE_RETURNS_SQL = """
WITH p AS (SELECT p_brand, CAST(l_shipdate AS DATE) AS day, sum(l_extendedprice) / sum(l_quantity) AS price
           FROM lineitem JOIN part ON l_partkey = p_partkey
           WHERE l_shipdate IS NOT NULL AND p_brand IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0
             AND NOT isnan(l_quantity) AND NOT isnan(l_extendedprice) GROUP BY ALL),
r AS (SELECT *, price / lag(price) OVER w - 1 AS daily_return, row_number() OVER w AS n, first(price) OVER w AS first FROM p
      WINDOW w AS (PARTITION BY p_brand ORDER BY day))
SELECT p_brand, day, price, daily_return,
       CASE WHEN n >= 3 THEN avg(price) OVER (PARTITION BY p_brand ORDER BY day ROWS 2 PRECEDING) END AS ma_3,
       CASE WHEN n >= 5 THEN avg(price) OVER (PARTITION BY p_brand ORDER BY day ROWS 4 PRECEDING) END AS ma_5,
       CASE WHEN n >= 6 THEN stddev_samp(daily_return) OVER (PARTITION BY p_brand ORDER BY day ROWS 4 PRECEDING) END AS volatility,
       CASE WHEN n > 1 THEN price / first - 1 END AS cumulative_return
FROM r
"""

ORDERS_EXPORT_PAGES_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY o_orderdate DESC NULLS LAST, o_orderkey) - 1 AS place FROM orders)
SELECT place // 100 + 1 AS page, CAST(place % 100 + 1 AS INTEGER) AS position, o_orderkey, o_orderdate, o_totalprice FROM o
"""

CUSTOMER_SEGMENT_ENCODING_SQL = """
WITH s AS (SELECT c_mktsegment, row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) - 1 AS i FROM customer WHERE c_mktsegment IS NOT NULL GROUP BY 1)
SELECT c_custkey, c_mktsegment, CAST(i AS INTEGER) AS segment_index,
       list_transform(range((SELECT count(*) FROM s)), lambda k: CASE WHEN k = i THEN 1 ELSE 0 END) AS one_hot
FROM customer LEFT JOIN s USING (c_mktsegment)
"""
