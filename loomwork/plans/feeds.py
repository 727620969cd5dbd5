"""What the shop's feeds say about each other: orders against customers, and files sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.columns import epoch_seconds
from loomwork.operators.joins import join_checked
from loomwork.operators.timeseries import neighbors
from loomwork.plans.orders import _SILVER_CTES, silver_orders
from loomwork.sources.tables import table

RESENT = "-resent.json"
ATTRIBUTES = ["name", "email", "address", "city", "state", "zip_code"]


def customer_order_coverage(spark: SparkSession, data_dir: str, sides: Observation | None = None) -> DataFrame:
    """Customers with orders, customers without, and customers known from orders alone.

    ``sides``, if given, receives the number of rows of each side once the result is computed.
    """
    customers = table(spark, data_dir, "customer_cdc").where("customer_id IS NOT NULL").select("customer_id").distinct()
    orders = table(spark, data_dir, "raw_orders").where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    found = join_checked(customers, orders, "customer_id", unique="left").select(
        "customer_id", "side", F.coalesce("orders", F.lit(0)).alias("orders")
    )
    if sides is None:
        return found
    return found.observe(sides, *(F.count_if(F.col("side") == s).alias(s) for s in ("both", "left_only", "right_only")))


def resent_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order file sent again, and how many distinct rows it shares with the file it repeats."""
    orders = table(spark, data_dir, "raw_orders")
    original = F.when(F.endswith("source_file", F.lit(RESENT)), F.expr(f"left(source_file, length(source_file) - {len(RESENT)})"))
    original = F.concat(original, F.lit(".json"))
    resent = orders.select(original.alias("original_file")).where("original_file IS NOT NULL").distinct()
    # A row counts for its own file and, in a file sent again, for the original as well.
    roles = F.array(F.struct(F.col("source_file").alias("original_file"), F.lit(False).alias("again")), F.struct(original.alias("original_file"), F.lit(True).alias("again")))
    content = ["order_id", "order_timestamp", "customer_id", "notifications"]
    rows = orders.select(*content, F.inline(roles)).join(resent, "original_file", "left_semi").groupBy("original_file", *content).agg(
        F.bool_or("again").alias("in_resent"), F.bool_or(~F.col("again")).alias("in_original")
    )
    counts = rows.groupBy("original_file").agg(
        F.expr("count_if(in_resent AND in_original)").alias("in_both"), F.expr("count_if(NOT in_resent)").alias("only_original"),
        F.expr("count_if(NOT in_original)").alias("only_resent"),
    )
    name = F.expr("left(original_file, length(original_file) - 5)")
    return counts.select(
        F.concat(name, F.lit(RESENT)).alias("source_file"), "*", F.expr("only_original = 0 AND only_resent = 0").alias("same")
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name and address as they stood when it was placed.

    Orders and changes are reduced to one row for each customer and time, which are matched
    day by day, so a customer with very many orders is spread over many tasks.
    """
    orders = silver_orders(table(spark, data_dir, "raw_orders")).select("order_id", "order_timestamp", "customer_id").distinct()
    changes = table(spark, data_dir, "customer_cdc").where("operation IS NOT NULL AND timestamp IS NOT NULL").select(
        "customer_id", epoch_seconds("timestamp").alias("at"), F.struct(*ATTRIBUTES, "operation").alias("version")
    )
    placed = orders.select("customer_id", F.col("order_timestamp").alias("at"), F.lit(None).cast(changes.schema["version"].dataType).alias("version"))
    times = changes.unionByName(placed).where("customer_id IS NOT NULL").groupBy("customer_id", "at").agg(F.max("version").alias("version"))
    known = neighbors(times, "customer_id", "at", ["version"], cond=F.col("version").isNotNull(), include_current=True)
    known = known.select("customer_id", F.col("at").alias("order_timestamp"), F.col("__prev").alias("last")).where("last.version.operation <> 'DELETE'")
    return orders.join(known, ["customer_id", "order_timestamp"], "left").select(
        "order_id", "order_timestamp", "customer_id", F.col("last.t").alias("valid_from"), *(f"last.version.{c}" for c in ATTRIBUTES)
    )


CUSTOMER_ORDER_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customer_cdc WHERE customer_id IS NOT NULL),
o AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'left_only' WHEN c.customer_id IS NULL THEN 'right_only' ELSE 'both' END AS side,
       coalesce(orders, 0) AS orders
FROM c FULL JOIN o ON c.customer_id = o.customer_id
"""

RESENT_FILE_CHECK_SQL = """
WITH r AS (SELECT DISTINCT source_file, order_id, order_timestamp, customer_id, notifications FROM raw_orders),
f AS (SELECT DISTINCT source_file, regexp_replace(source_file, '-resent\\.json$', '.json') AS original_file
      FROM raw_orders WHERE ends_with(source_file, '-resent.json')),
b AS (SELECT f.source_file, count(*) AS n FROM f JOIN r x ON x.source_file = f.source_file JOIN r y ON y.source_file = f.original_file
        AND x.order_id IS NOT DISTINCT FROM y.order_id AND x.order_timestamp IS NOT DISTINCT FROM y.order_timestamp
        AND x.customer_id IS NOT DISTINCT FROM y.customer_id AND x.notifications IS NOT DISTINCT FROM y.notifications GROUP BY 1),
n AS (SELECT source_file, count(*) AS n FROM r GROUP BY 1)
SELECT f.source_file, f.original_file, coalesce(b.n, 0) AS in_both, coalesce(o.n, 0) - coalesce(b.n, 0) AS only_original,
       s.n - coalesce(b.n, 0) AS only_resent, coalesce(o.n, 0) = coalesce(b.n, 0) AND s.n = coalesce(b.n, 0) AS same
FROM f JOIN n s ON s.source_file = f.source_file LEFT JOIN n o ON o.source_file = f.original_file LEFT JOIN b ON b.source_file = f.source_file
"""

ORDERS_CUSTOMER_AS_OF_SQL = f"""
WITH {_SILVER_CTES},
o AS (SELECT DISTINCT order_id, order_timestamp, customer_id FROM silver_orders WHERE order_timestamp > TIMESTAMP '2021-12-25 00:00:00'),
t AS (SELECT DISTINCT customer_id, order_timestamp FROM o),
v AS (SELECT t.customer_id, t.order_timestamp, make_timestamp(c."timestamp" * 1000000) AS valid_from, name, email, address, city, state, zip_code, operation,
             row_number() OVER (PARTITION BY t.customer_id, t.order_timestamp ORDER BY c."timestamp" DESC, name DESC NULLS LAST, email DESC NULLS LAST,
               address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, operation DESC) AS n
      FROM t JOIN customer_cdc c ON c.customer_id = t.customer_id AND make_timestamp(c."timestamp" * 1000000) <= t.order_timestamp
      WHERE operation IS NOT NULL)
SELECT order_id, o.order_timestamp, o.customer_id, valid_from, name, email, address, city, state, zip_code
FROM o LEFT JOIN v ON v.customer_id = o.customer_id AND v.order_timestamp = o.order_timestamp AND n = 1 AND operation <> 'DELETE'
"""
