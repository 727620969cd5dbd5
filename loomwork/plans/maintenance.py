"""Jobs that keep stored tables up to date and in a good layout.

* ``sensor_daily_backfill``      late readings correct the days they fall in, and no others
* ``customers_scd2_snapshots``   history from full snapshots instead of a change feed
* ``employee_table_changes``     inserts, updates and deletes on a stored table
* ``customer_merge_evolve``      a merge that widens the stored table
* ``order_sales_bucketed``       two tables stored for joins that move no rows
* ``sales_line_layout``          files arranged by ship date and part together
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators import cdc
from loomwork.operators.ordering import dense_number
from loomwork.operators.stored import (
    StoredTable, overwrite_partitions, row_differences, with_columns_of, write_bucketed, write_clustered,
)
from loomwork.operators.timeseries import first_per_key_time, usable
from loomwork.session import work_dir
from loomwork.sources.tables import table


# --------------------------------------------------------------------------
# Late readings


def _daily_summary(readings: DataFrame) -> DataFrame:
    value = F.when(usable("value"), F.col("value"))
    return readings.groupBy("id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), F.avg(value).alias("avg_value"), F.min(value).alias("min_value"), F.max(value).alias("max_value")
    )


def sensor_daily_backfill(spark: SparkSession, data_dir: str, loaded_until: str = "2022-03-16", root: str | None = None) -> DataFrame:
    """Each sensor's readings per day, first as received before ``loaded_until`` and then corrected.

    The second load summarizes only the days that late readings fall in, and replaces only
    their partitions; ``replaced`` marks them.  Sent twice, a reading counts once.
    """
    path = os.path.join(root or work_dir(spark, "sensor_daily_backfill"), "daily")
    sent = table(spark, data_dir, "sensor_readings").where("timestamp IS NOT NULL").select("id", "timestamp", "value", "received_at")
    late = F.col("received_at") >= F.lit(loaded_until).cast("timestamp")
    first = _daily_summary(first_per_key_time(sent.where(~late), "id", "timestamp", "received_at"))
    overwrite_partitions(first.withColumn("replaced", F.lit(False)), path, "day")

    resent = sent.where(~late).select("id", "timestamp")
    new = sent.where(late).join(resent, ["id", "timestamp"], "left_anti")
    days = [r[0] for r in new.select(F.to_date("timestamp")).distinct().collect()]
    touched = first_per_key_time(sent.where(F.to_date("timestamp").isin(days)), "id", "timestamp", "received_at")
    overwrite_partitions(_daily_summary(touched).withColumn("replaced", F.lit(True)), path, "day")
    stored = spark.read.schema("id string, readings bigint, avg_value double, min_value double, max_value double, replaced boolean, day date")
    return stored.parquet(path).select("id", "day", "readings", "avg_value", "min_value", "max_value", "replaced")


# --------------------------------------------------------------------------
# History from snapshots


def customer_snapshot(changes: DataFrame, date: str) -> DataFrame:
    """Name and address of every customer as known at the start of ``date``, without deleted ones."""
    known = changes.where("customer_id IS NOT NULL AND operation IS NOT NULL").where(F.timestamp_seconds("timestamp") < F.lit(date).cast("timestamp"))
    last = known.groupBy("customer_id").agg(F.max(F.struct("timestamp", "name", "address", "operation")).alias("last"))
    return last.where("last.operation <> 'DELETE'").select("customer_id", "last.name", "last.address")


def customers_scd2_snapshots(spark: SparkSession, data_dir: str, dates: tuple[str, ...] = tuple(f"2022-{m:02}-01" for m in range(2, 8)),
                             root: str | None = None) -> DataFrame:
    """Customers' names and addresses over time, from one full snapshot a month.

    Every snapshot is compared with the open versions only; versions that ended are stored
    once and never read again.
    """
    root = root or work_dir(spark, "customers_scd2_snapshots")
    changes, is_open = table(spark, data_dir, "customer_cdc"), None
    schema = "customer_id bigint, name string, address string, effective_date date, end_date date, is_current boolean"
    for date in dates:
        before = spark.createDataFrame([], schema) if is_open is None else is_open
        path = f"{root}/history/snapshot={date}"
        cdc.scd2_from_snapshot(before, customer_snapshot(changes, date), date, ["customer_id"], ["name", "address"]).write.partitionBy("is_current").parquet(path)
        is_open = spark.read.schema(schema).parquet(path).where("is_current")
    stored = spark.read.schema(f"{schema}, snapshot date").parquet(f"{root}/history")
    return stored.where(~F.col("is_current") | (F.col("snapshot") == F.lit(dates[-1]).cast("date"))).drop("snapshot")


# --------------------------------------------------------------------------
# Row changes and wider tables


def employee_table_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """New employees, two pay rises and the removal of records from before 2010, on a stored table."""
    new = table(spark, data_dir, "employee_cdc").where("Operation = 'new'").select(
        "EmployeeID", "FirstName", "Department", F.col("Salary").cast("double").alias("Salary"), "HireDate", "source_file"
    )
    first_load = F.col("source_file").startswith("employees_1")
    employees = StoredTable(spark, root or work_dir(spark, "employee_table_changes"))
    employees.replace(new.where(first_load).drop("source_file"))
    employees.insert(new.where(~first_load))
    employees.update({"Salary": F.col("Salary") * 1.1}, F.col("Department") == "IT")
    employees.update({"Salary": F.col("Salary") * 1.15}, F.col("HireDate") < "2020-01-01")
    employees.delete(F.col("HireDate") < "2010-01-01")
    return employees.read()


def customer_merge_evolve(spark: SparkSession, data_dir: str, since: str = "2022-02-01", root: str | None = None) -> DataFrame:
    """Customer changes with city and state merged into a stored table that lacks both.

    Updates set the email only, deletes remove the customer, and unknown customers are
    inserted with all columns.  Stops if several changes meet one stored customer.
    """
    changes = table(spark, data_dir, "customer_cdc").where("customer_id IS NOT NULL AND operation IS NOT NULL")
    early = F.col("file_modified") < F.lit(since).cast("timestamp")

    def latest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("customer_id").agg(F.max(F.struct("timestamp", "operation", "name", "email", "city", "state")).alias("last"))
        return last.select("customer_id", "last.operation", "last.name", "last.email", "last.city", "last.state")

    customers = StoredTable(spark, root or work_dir(spark, "customer_merge_evolve"))
    customers.replace(latest(changes.where(early)).where("operation <> 'DELETE'").select("customer_id", "name", "email"))
    source = latest(changes.where(~early))
    target = with_columns_of(customers.read(), source.drop("operation"))
    customers.replace(cdc.merge(target, source, ["customer_id"], [
        cdc.Clause("update", F.col("s.operation") == "UPDATE", {"email": F.col("s.email")}),
        cdc.Clause("delete", F.col("s.operation") == "DELETE"),
        cdc.Clause("insert", F.col("s.operation") != "DELETE"),
    ]))
    return customers.read()


# --------------------------------------------------------------------------
# Layouts for joins and filters


def monthly_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, lines and revenue by priority and month of the order.

    Joins on the order key and adds up each order first, so tables stored in buckets of that
    key are joined and summed where they lie, and only the monthly sums move.
    """
    worth = F.when(usable("l_extendedprice") & usable("l_discount"), F.col("l_extendedprice") * (1 - F.col("l_discount"))).otherwise(0.0)
    joined = orders.hint("merge").join(lines, F.col("o_orderkey") == F.col("l_orderkey"))
    by_order = joined.groupBy("o_orderkey", "o_orderpriority", F.trunc("o_orderdate", "month").alias("order_month")).agg(
        F.count("*").alias("lines"), F.sum(worth).alias("revenue")
    )
    return by_order.groupBy("o_orderpriority", "order_month").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )


def order_sales_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None, root: str | None = None) -> DataFrame:
    """Monthly sales from orders and lines that are stored in matching buckets."""
    root, run = root or work_dir(spark, "order_sales_bucketed"), uuid.uuid4().hex[:12]
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = [
        write_bucketed(table(spark, data_dir, name), f"{name}_by_order_{run}", os.path.join(root, name), key, buckets)
        for name, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey"))
    ]
    return monthly_sales(*stored)


def share_of_files(stored: DataFrame, column: str, files: int) -> float:
    """Of all files, the share that a query for one value of ``column`` has to read, on average over the values."""
    values = dense_number(stored.where(F.col(column).isNotNull()).select(column).distinct(), [column], "place")
    ranges = stored.groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("least"), F.max(column).alias("most"))
    least, most = (values.select(F.col(column).alias(end), F.col("place").alias(f"{end}_place")) for end in ("least", "most"))
    met = ranges.join(least, "least").join(most, "most").agg(F.sum(F.col("most_place") - F.col("least_place") + 1)).first()[0]
    return (met or 0) / max(1, values.count() * files)


def sales_line_layout(spark: SparkSession, data_dir: str, files: int | None = None, rows_per_file: int = 2_000_000,
                      root: str | None = None) -> DataFrame:
    """Sales lines in files arranged by ship date and part, with what was checked about them.

    One row per column: rows read back, rows missing and extra, files, and the share of files
    that a query for one value of the column reads on average.
    """
    lines, columns = table(spark, data_dir, "lineitem"), ["l_shipdate", "l_partkey"]
    path = os.path.join(root or work_dir(spark, "sales_line_layout"), "lines")
    write_clustered(lines, path, columns, files or max(80, -(-lines.count() // rows_per_file)))
    stored = spark.read.schema(lines.schema).parquet(path)
    missing, extra = row_differences(lines, stored)
    rows, n_files = stored.agg(F.count("*"), F.count_distinct("_metadata.file_path")).first()
    return spark.createDataFrame(
        [(c, rows, missing, extra, n_files, share_of_files(stored, c, n_files)) for c in columns],
        "column_name string, rows_read bigint, missing bigint, extra bigint, files bigint, share_read double",
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, used by the tests.

SENSOR_DAILY_BACKFILL_SQL = """
WITH r AS (SELECT DISTINCT ON (id, timestamp) id, timestamp, received_at,
                  CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END AS v
           FROM sensor_readings WHERE timestamp IS NOT NULL ORDER BY id, timestamp, received_at),
d AS (SELECT DISTINCT CAST(timestamp AS DATE) AS day FROM r WHERE received_at >= TIMESTAMPTZ '2022-03-16 00:00:00+00')
SELECT id, CAST(timestamp AS DATE) AS day, count(*) AS readings, avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value,
       CAST(timestamp AS DATE) IN (SELECT day FROM d) AS replaced
FROM r GROUP BY ALL
"""

EMPLOYEE_TABLE_CHANGES_SQL = """
SELECT EmployeeID, FirstName, Department,
       Salary * CASE WHEN Department = 'IT' THEN 1.1 ELSE 1 END::DOUBLE * CASE WHEN HireDate < DATE '2020-01-01' THEN 1.15 ELSE 1 END::DOUBLE AS Salary,
       HireDate
FROM employee_cdc WHERE Operation = 'new' AND (HireDate IS NULL OR HireDate >= DATE '2010-01-01')
"""

CUSTOMER_MERGE_EVOLVE_SQL = """
WITH c AS (SELECT *, file_modified < TIMESTAMPTZ '2022-02-01 00:00:00+00' AS early FROM customer_cdc
           WHERE customer_id IS NOT NULL AND operation IS NOT NULL),
l AS (SELECT DISTINCT ON (early, customer_id) * FROM c
      ORDER BY early, customer_id, timestamp DESC NULLS LAST, operation DESC, name DESC NULLS LAST, email DESC NULLS LAST,
               city DESC NULLS LAST, state DESC NULLS LAST),
t AS (SELECT * FROM l WHERE early AND operation <> 'DELETE'), s AS (SELECT * FROM l WHERE NOT early)
SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN t.customer_id IS NULL OR s.operation = 'UPDATE' THEN s.email ELSE t.email END AS email,
       CASE WHEN t.customer_id IS NULL THEN s.city END AS city, CASE WHEN t.customer_id IS NULL THEN s.state END AS state
FROM t FULL JOIN s ON t.customer_id = s.customer_id WHERE coalesce(s.operation, '') <> 'DELETE'
"""

ORDER_SALES_SQL = """
SELECT o_orderpriority, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, count(DISTINCT o_orderkey) AS orders,
       count(*) AS lines,
       coalesce(sum(CASE WHEN NOT isnan(l_extendedprice) AND NOT isnan(l_discount) THEN l_extendedprice * (1 - l_discount) END), 0) AS revenue
FROM orders JOIN lineitem ON o_orderkey = l_orderkey GROUP BY ALL
"""
