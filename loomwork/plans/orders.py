"""Order jobs: raw order and status drops to validated orders and reports.

Raw orders arrive as JSON file drops (``raw_orders``: one row per record with
its file) and status events likewise (``raw_order_status``).  Timestamps come
as text; invalid text becomes NULL.  Validated ("silver") rows are those whose
timestamp is after 2021-12-25 00:00:00 UTC; older dates are bad data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.columns import parse_utc_timestamp, whole_days_between
from loomwork.operators import quality as Q
from loomwork.operators.stored import StoredTable
from loomwork.session import work_dir
from loomwork.sources.files import load_checked_files, load_new_files
from loomwork.sources.tables import table

# Oldest valid order or status time; anything at or before it is bad data.
VALID_AFTER = "2021-12-25 00:00:00"

# Status values the shop's order system sends.
KNOWN_STATUSES = [
    "on the way",
    "canceled",
    "return canceled",
    "delivered",
    "return processed",
    "placed",
    "preparing",
]

RAW_ORDER_SCHEMA = (
    "order_id bigint, order_timestamp string, customer_id bigint, notifications string, "
    "source_file string, file_modified timestamp"
)


def _after_valid(c) -> F.Column:
    return c > F.lit(VALID_AFTER).cast("timestamp")


def silver_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with a parsed UTC timestamp after the valid date; repeats kept."""
    return raw_orders.select(
        "order_id",
        parse_utc_timestamp("order_timestamp").alias("order_timestamp"),
        "customer_id",
        "notifications",
    ).filter(_after_valid(F.col("order_timestamp")))


def silver_status(raw_status: DataFrame) -> DataFrame:
    """Status events with a parsed UTC timestamp after the valid date; repeats kept."""
    return raw_status.select(
        "order_id",
        "order_status",
        parse_utc_timestamp("status_timestamp").alias("order_status_timestamp"),
    ).filter(_after_valid(F.col("order_status_timestamp")))


def order_status_pairs(raw_orders: DataFrame, raw_status: DataFrame) -> DataFrame:
    """Every silver order row paired with every silver status row of its order.

    Both sides shuffle on ``order_id`` (sort-merge join, or broadcast when AQE
    sees a small side); repeated rows multiply as in any inner join.
    """
    o = silver_orders(raw_orders).select("order_id", "order_timestamp")
    s = silver_status(raw_status)
    return o.join(s, "order_id").select("order_id", "order_timestamp", "order_status", "order_status_timestamp")


# --------------------------------------------------------------------------
# Pipeline: bronze, silver, gold


def _order_rules() -> list[Q.Rule]:
    return [
        Q.Rule("valid_notifications", F.col("notifications").isin("Y", "N"), Q.WARN),
        Q.Rule("valid_date", _after_valid(F.col("order_timestamp")), Q.DROP),
        Q.Rule("valid_customer", F.col("customer_id").isNotNull(), Q.FAIL),
    ]


def run_orders_medallion(spark: SparkSession, landing: str, root: str) -> dict:
    """Bronze, silver and gold for the order drops in ``landing``, in that order.

    * bronze: every raw record plus ``processing_time``; files loaded once.
    * silver: parsed timestamp; warn on notifications not exactly 'Y'/'N';
      drop rows not after the valid date; fail on a NULL customer_id.
    * gold: orders per UTC day of the silver timestamp.

    Only new rows are checked, and a broken fail rule leaves all three as they were.
    Returns paths and the rule counts of this run.
    """

    def clean(raw: DataFrame) -> DataFrame:
        return raw.select("order_id", parse_utc_timestamp("order_timestamp").alias("order_timestamp"), "customer_id", "notifications")

    counts = load_checked_files(spark, landing, "json", RAW_ORDER_SCHEMA, root, clean, _order_rules())
    gold_path, silver_path = os.path.join(root, "gold"), os.path.join(root, "silver")
    gold = (
        spark.read.parquet(silver_path)
        .groupBy(F.to_date("order_timestamp").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("total_daily_orders"))
    )
    gold.write.mode("overwrite").parquet(gold_path)
    return {
        "bronze": os.path.join(root, "bronze"),
        "silver": silver_path,
        "gold": gold_path,
        "rows_added": counts["__rows"],
        "warned_notifications": counts["valid_notifications"],
        "dropped_by_date": counts["valid_date"],
        "rows_checked": counts["__rows"],
    }


def orders_medallion(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Run the order pipeline over ``landing`` and return the gold table."""
    root = root or work_dir(spark, "orders_medallion")
    out = run_orders_medallion(spark, landing, root)
    return spark.read.parquet(out["gold"])


def orders_incremental_load(spark: SparkSession, landing: str, bronze: str, checkpoint: str) -> int:
    """One run of the exactly-once raw order load; returns the rows it appended.

    Raw columns are kept unchanged.  Run it as often as files arrive.
    """
    return load_new_files(spark, landing, "json", RAW_ORDER_SCHEMA, bronze, checkpoint)


# --------------------------------------------------------------------------
# Reports over the raw tables


def orders_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw order file with its modification time, rows, and rows with bad timestamps."""
    raw = table(spark, data_dir, "raw_orders")
    return raw.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(parse_utc_timestamp("order_timestamp").isNull()).alias("rows_with_bad_timestamp"),
    )


def order_full_info(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver orders joined to silver status events; writes the silver status table.

    Unknown statuses are counted (warn rule) but kept; status rows not after
    the valid date are dropped and counted.
    """
    root = root or work_dir(spark, "order_full_info")
    raw_status = table(spark, data_dir, "raw_order_status")
    parsed = raw_status.select(
        "order_id",
        "order_status",
        parse_utc_timestamp("status_timestamp").alias("order_status_timestamp"),
    )
    rules = [
        Q.Rule("valid_status", F.col("order_status").isin(*KNOWN_STATUSES), Q.WARN),
        Q.Rule("valid_date", _after_valid(F.col("order_status_timestamp")), Q.DROP),
    ]
    status, counts = Q.apply_expectations(parsed, rules)
    Q.write_rule_counts(spark, counts, os.path.join(root, "silver_status_rule_counts"))
    status_path = os.path.join(root, "silver_status")
    status.write.mode("overwrite").parquet(status_path)
    orders = silver_orders(table(spark, data_dir, "raw_orders")).select("order_id", "order_timestamp")
    joined = orders.join(spark.read.parquet(status_path), "order_id")
    return joined.select("order_id", "order_timestamp", "order_status", "order_status_timestamp")


def orders_canceled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canceled orders with whole days from order to cancellation."""
    pairs = order_status_pairs(table(spark, data_dir, "raw_orders"), table(spark, data_dir, "raw_order_status"))
    return pairs.filter(F.col("order_status") == "canceled").withColumn(
        "days_to_cancel", whole_days_between("order_timestamp", "order_status_timestamp")
    )


def orders_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with whole days from order to delivery."""
    pairs = order_status_pairs(table(spark, data_dir, "raw_orders"), table(spark, data_dir, "raw_order_status"))
    return pairs.filter(F.col("order_status") == "delivered").withColumn(
        "days_to_delivery", whole_days_between("order_timestamp", "order_status_timestamp")
    )


def weekdays_before(n) -> F.Column:
    """Weekdays among the first ``n`` days of a week sequence starting on Monday."""
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start_date, end_date) -> F.Column:
    """Monday-to-Friday dates d with start <= d < end; 0 when end <= start."""
    days = F.greatest(F.datediff(end_date, start_date), F.lit(0))
    monday_based = F.pmod(F.dayofweek(start_date) + 5, F.lit(7))
    return (weekdays_before(monday_based + days) - weekdays_before(monday_based)).cast("int")


def order_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days each delivered order took (no holidays)."""
    pairs = order_status_pairs(table(spark, data_dir, "raw_orders"), table(spark, data_dir, "raw_order_status"))
    delivered = pairs.filter(F.col("order_status") == "delivered")
    return delivered.select(
        "order_id",
        "order_timestamp",
        "order_status_timestamp",
        business_days(F.to_date("order_timestamp"), F.to_date("order_status_timestamp")).alias("business_days"),
    )


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's most recent status.

    Ties on time go to the latest file, then the greatest status text.  The
    winner is a ``max`` over a struct, so the aggregate combines map-side and
    a hot order never gathers its rows in one place.
    """
    raw = table(spark, data_dir, "raw_order_status").select(
        "order_id",
        "order_status",
        parse_utc_timestamp("status_timestamp").alias("ts"),
        "file_modified",
    )
    valid = raw.filter(F.col("order_id").isNotNull() & _after_valid(F.col("ts")))
    best = valid.groupBy("order_id").agg(
        F.max(F.struct("ts", "file_modified", "order_status")).alias("best"),
        F.count(F.lit(1)).alias("status_count"),
    )
    return best.select(
        "order_id",
        F.col("best.order_status").alias("order_status"),
        F.col("best.ts").alias("order_status_timestamp"),
        "status_count",
    )


def status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver status events counted by status and day with every subtotal (a cube).

    ``grouping_level`` is a bitmask: 1 when status is rolled up, 2 when day is.
    """
    s = silver_status(table(spark, data_dir, "raw_order_status")).select(
        "order_status", F.to_date("order_status_timestamp").alias("status_date")
    )
    c = s.cube("order_status", "status_date").agg(
        (F.grouping("order_status") + 2 * F.grouping("status_date")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("events"),
    )
    return c.select("order_status", "status_date", "grouping_level", "events")


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders per UTC date (dates without orders have no row)."""
    orders = silver_orders(table(spark, data_dir, "raw_orders"))
    return orders.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("daily_count")
    )


def order_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose order count strays over two deviations from its rolling 31-row mean.

    The window runs over the daily count table, one row per date, whose size
    is bounded by the calendar rather than by the data volume.
    """
    daily = daily_order_counts(spark, data_dir)
    w = Window.orderBy("order_date").rowsBetween(-30, 0)
    stats = daily.select(
        "order_date",
        "daily_count",
        F.avg("daily_count").over(w).alias("avg_30day"),
        F.stddev_samp("daily_count").over(w).alias("sd"),
    )
    return stats.select(
        "order_date",
        "daily_count",
        "avg_30day",
        F.round(100 * (F.col("daily_count") - F.col("avg_30day")) / F.col("avg_30day"), 2).alias("pct_change"),
        F.when(F.abs(F.col("daily_count") - F.col("avg_30day")) > 2 * F.col("sd"), "ALERT")
        .otherwise("NORMAL")
        .alias("alert_status"),
    )


def order_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated order ids of the raw feed, with file and version counts."""
    raw = table(spark, data_dir, "raw_orders")
    return Q.check_keys(raw, "order_id", ["order_timestamp", "customer_id", "notifications"], "source_file")


def status_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events whose order id never arrived in the order feed."""
    status = table(spark, data_dir, "raw_order_status")
    orders = table(spark, data_dir, "raw_orders")
    orphan_rows = Q.orphans(status.select("order_id", "source_file"), orders.select("order_id"), "order_id")
    return orphan_rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("status_rows"), F.min("source_file").alias("first_file")
    )


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders without those of customers with approved erasure requests.

    An approved request is any customer change with operation 'DELETE'.  An
    anti join (not ``NOT IN``) keeps rows whose customer_id is NULL, and a
    NULL request hides nothing.
    """
    requests = (
        table(spark, data_dir, "customer_cdc")
        .filter((F.col("operation") == "DELETE") & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )
    return table(spark, data_dir, "raw_orders").join(requests, "customer_id", "left_anti").select(
        "order_id", "order_timestamp", "customer_id", "notifications", "source_file", "file_modified"
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, used by the tests.

#: The UTC time that a text column holds, as ``parse_utc_timestamp`` reads it.
UTC_TIME_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    "(\\.[0-9]{{1,6}})?Z?$') THEN TRY_CAST(replace(replace({c}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
)

_SILVER_CTES = f"""
silver_orders AS (
  SELECT order_id, {UTC_TIME_SQL.format(c='order_timestamp')} AS order_timestamp, customer_id, notifications
  FROM raw_orders),
silver_status AS (
  SELECT order_id, order_status, {UTC_TIME_SQL.format(c='status_timestamp')} AS order_status_timestamp
  FROM raw_order_status),
pairs AS (
  SELECT o.order_id, o.order_timestamp, s.order_status, s.order_status_timestamp
  FROM silver_orders o JOIN silver_status s ON o.order_id = s.order_id
  WHERE o.order_timestamp > TIMESTAMP '2021-12-25 00:00:00'
    AND s.order_status_timestamp > TIMESTAMP '2021-12-25 00:00:00')
"""

ORDERS_FILE_METADATA_SQL = f"""
SELECT source_file, max(file_modified) AS file_modified, count(*) AS row_count,
       count(*) FILTER (WHERE ({UTC_TIME_SQL.format(c='order_timestamp')}) IS NULL) AS rows_with_bad_timestamp
FROM raw_orders GROUP BY source_file
"""

ORDER_FULL_INFO_SQL = f"""
WITH {_SILVER_CTES}
SELECT order_id, order_timestamp, order_status, order_status_timestamp FROM pairs
"""

ORDERS_CANCELED_SQL = f"""
WITH {_SILVER_CTES}
SELECT *, CAST(trunc(epoch_us(order_status_timestamp - order_timestamp) / 86400000000.0) AS BIGINT)
       AS days_to_cancel
FROM pairs WHERE order_status = 'canceled'
"""

ORDERS_DELIVERED_SQL = f"""
WITH {_SILVER_CTES}
SELECT *, CAST(trunc(epoch_us(order_status_timestamp - order_timestamp) / 86400000000.0) AS BIGINT)
       AS days_to_delivery
FROM pairs WHERE order_status = 'delivered'
"""

ORDER_BUSINESS_DAYS_SQL = f"""
WITH {_SILVER_CTES}
SELECT order_id, order_timestamp, order_status_timestamp,
  CAST((SELECT count(*) FROM range(CAST(order_timestamp AS DATE),
        CAST(order_status_timestamp AS DATE), INTERVAL 1 DAY) t(d)
        WHERE isodow(d) <= 5) AS INTEGER) AS business_days
FROM pairs WHERE order_status = 'delivered'
"""

LATEST_ORDER_STATUS_SQL = f"""
WITH s AS (
  SELECT order_id, order_status, {UTC_TIME_SQL.format(c='status_timestamp')} AS ts, file_modified
  FROM raw_order_status),
v AS (SELECT * FROM s WHERE order_id IS NOT NULL AND ts > TIMESTAMP '2021-12-25 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY ts DESC, file_modified DESC, order_status DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY order_id) AS status_count FROM v)
SELECT order_id, order_status, ts AS order_status_timestamp, status_count FROM r WHERE rn = 1
"""

ORDER_VOLUME_ALERTS_SQL = f"""
WITH {_SILVER_CTES},
d AS (SELECT CAST(order_timestamp AS DATE) AS order_date, count(*) AS daily_count
      FROM silver_orders WHERE order_timestamp > TIMESTAMP '2021-12-25 00:00:00' GROUP BY 1),
w AS (SELECT order_date, daily_count,
        avg(daily_count) OVER (ORDER BY order_date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS avg_30day,
        stddev_samp(daily_count) OVER (ORDER BY order_date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS sd
      FROM d)
SELECT order_date, daily_count, avg_30day,
       round(100 * (daily_count - avg_30day) / avg_30day, 2) AS pct_change,
       CASE WHEN abs(daily_count - avg_30day) > 2 * sd THEN 'ALERT' ELSE 'NORMAL' END AS alert_status
FROM w
"""

ORDER_KEY_CHECKS_SQL = """
WITH g AS (
  SELECT order_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
         count(DISTINCT (order_timestamp, customer_id, notifications)) AS dv
  FROM raw_orders GROUP BY order_id)
SELECT order_id, CASE WHEN order_id IS NULL THEN 'null' ELSE 'duplicate' END AS issue,
       row_count, file_count, dv AS distinct_versions
FROM g WHERE order_id IS NULL OR row_count > 1
"""

STATUS_ORPHANS_SQL = """
SELECT s.order_id, count(*) AS status_rows, min(s.source_file) AS first_file
FROM raw_order_status s
WHERE s.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = s.order_id)
GROUP BY s.order_id
"""

ERASE_SUBJECTS_SQL = """
SELECT * FROM raw_orders o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (
  SELECT customer_id FROM customer_cdc WHERE operation = 'DELETE' AND customer_id IS NOT NULL)
"""


# --------------------------------------------------------------------------
# Write-audit-publish and incremental totals


def orders_write_audit_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage every raw order file, audit it, and publish only the files that pass.

    A file (batch) passes when no row has a NULL order_id or customer_id and
    none of its order ids was published by an earlier passing file, in order
    of (file_modified, source_file).  Whether a file passes depends on the
    outcome of earlier files, so outcomes are settled in rounds over small
    per-order aggregates: a file is failed as soon as an earlier passing file
    shares an id, passed once no earlier undecided file shares one.  Each
    round settles at least the earliest undecided file; the staged rows of
    passing files are then appended to the published table in one write.
    """
    root = root or work_dir(spark, "orders_write_audit_publish")
    raw = table(spark, data_dir, "raw_orders")
    staging = os.path.join(root, "staging")
    raw.write.mode("overwrite").partitionBy("source_file").parquet(staging)
    files = raw.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("order_id").isNull() | F.col("customer_id").isNull()).alias("bad_rows"),
    )
    files = files.withColumn("seq", F.row_number().over(Window.orderBy("file_modified", "source_file")))
    files = files.checkpoint(eager=True)
    ids = raw.filter(F.col("order_id").isNotNull()).select("source_file", "order_id").distinct().join(
        files.select("source_file", "seq"), "source_file"
    ).select("order_id", "seq").checkpoint(eager=True)
    status = files.select("seq", F.when(F.col("bad_rows") > 0, "fail").otherwise("open").alias("status"))
    while True:
        status = status.checkpoint(eager=True)
        if status.filter(F.col("status") == "open").limit(1).count() == 0:
            break
        s = ids.join(status, "seq")
        per_id = s.groupBy("order_id").agg(
            F.min(F.when(F.col("status") == "pass", F.col("seq"))).alias("p"),
            F.min(F.when(F.col("status") == "open", F.col("seq"))).alias("u"),
        )
        verdict = s.filter(F.col("status") == "open").join(per_id, "order_id").groupBy("seq").agg(
            F.max(F.coalesce(F.col("p") < F.col("seq"), F.lit(False))).alias("blocked"),
            F.max(F.coalesce(F.col("u") < F.col("seq"), F.lit(False))).alias("waiting"),
        )
        status = status.join(verdict, "seq", "left").select(
            "seq",
            F.when(F.col("status") != "open", F.col("status"))
            .when(F.coalesce("blocked", F.lit(False)), "fail")
            .when(~F.coalesce("waiting", F.lit(False)), "pass")
            .otherwise("open").alias("status"),
        )
    audit = files.join(status, "seq").select("source_file", "file_modified", "row_count",
                                             (F.col("status") == "pass").alias("published"))
    audit = audit.checkpoint(eager=True)
    passing = audit.filter("published").select("source_file")
    staged = spark.read.parquet(staging)
    staged.join(passing, "source_file", "left_semi").write.mode("append").parquet(os.path.join(root, "published"))
    return audit


def fold_daily_orders(raw_orders: DataFrame, root: str) -> DataFrame:
    """Add the files that came since the last call to the daily totals stored under ``root``; returns all totals.

    The totals carry the modification time of the newest file in them, and the names of the
    files of that time, so the next run reads only what is newer.  Both are written together:
    a run that stops halfway leaves the last totals, and repeating it counts nothing twice.
    Files must arrive in the order of their modification times.
    """
    store = StoredTable(raw_orders.sparkSession, root)
    stored = store.read() if store.exists() else None
    mark = stored.select("high_water", "last_files").first() if stored is not None else None
    new, at = raw_orders, F.col("file_modified")
    if mark is not None:
        new = new.where((at > F.lit(mark[0])) | ((at == F.lit(mark[0])) & ~F.col("source_file").isin(mark[1])))
    newest = new.groupBy("file_modified").agg(F.collect_set("source_file").alias("files")).orderBy(F.desc("file_modified")).first()
    if newest is not None:
        files = newest["files"] + (mark[1] if mark is not None and mark[0] == newest[0] else [])
        totals = silver_orders(new).groupBy(F.to_date("order_timestamp").alias("order_date")).agg(F.count("*").alias("total_daily_orders"))
        if stored is not None:
            totals = totals.unionByName(stored.select(*totals.columns)).groupBy("order_date").agg(F.sum("total_daily_orders").alias("total_daily_orders"))
        store.replace(totals.withColumns({"high_water": F.lit(newest[0]), "last_files": F.array(*map(F.lit, files))}))
    return store.read().select("order_date", "total_daily_orders")


def orders_daily_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily order totals from the files before April 2022, with later files folded in month by month."""
    root = root or work_dir(spark, "orders_daily_incremental")
    raw = table(spark, data_dir, "raw_orders")
    for cut in ("2022-04-01", "2022-05-01", "2022-06-01"):
        fold_daily_orders(raw.where(F.col("file_modified") < F.lit(cut).cast("timestamp")), root)
    return fold_daily_orders(raw, root)


ORDERS_DAILY_INCREMENTAL_SQL = f"""
WITH {_SILVER_CTES}
SELECT CAST(order_timestamp AS DATE) AS order_date, count(*) AS total_daily_orders
FROM silver_orders WHERE order_timestamp > TIMESTAMP '2021-12-25 00:00:00' GROUP BY 1
"""

ORDERS_WRITE_AUDIT_PUBLISH_SQL = """
WITH RECURSIVE f AS (
  SELECT source_file, max(file_modified) AS file_modified, count(*) AS row_count,
         count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS bad,
         row_number() OVER (ORDER BY max(file_modified), source_file) AS seq
  FROM raw_orders GROUP BY source_file),
ids AS (SELECT DISTINCT r.order_id, f.seq FROM raw_orders r JOIN f USING (source_file) WHERE r.order_id IS NOT NULL),
walk(seq, published, seen) AS (
  SELECT 0::BIGINT, false, []::BIGINT[]
  UNION ALL
  SELECT f.seq,
         f.bad = 0 AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.seq = f.seq AND list_contains(w.seen, ids.order_id)),
         CASE WHEN f.bad = 0 AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.seq = f.seq
                                             AND list_contains(w.seen, ids.order_id))
              THEN list_concat(w.seen, (SELECT coalesce(list(order_id), []) FROM ids WHERE ids.seq = f.seq))
              ELSE w.seen END
  FROM walk w JOIN f ON f.seq = w.seq + 1)
SELECT f.source_file, f.file_modified, f.row_count, w.published FROM f JOIN walk w USING (seq)
"""

STATUS_CUBE_SQL = f"""
WITH {_SILVER_CTES}
SELECT order_status, CAST(order_status_timestamp AS DATE) AS status_date,
       CAST(grouping(order_status) + 2 * grouping(CAST(order_status_timestamp AS DATE)) AS INTEGER) AS grouping_level,
       count(*) AS events
FROM silver_status WHERE order_status_timestamp > TIMESTAMP '2021-12-25 00:00:00'
GROUP BY CUBE (order_status, CAST(order_status_timestamp AS DATE))
"""
