"""How customers behave over time: returning, moving towards a purchase, and what led to it.

A single user may send a large part of all events.  Events are therefore first reduced
within an hour or to distinct times, and only these summaries are put together per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.timeseries import neighbors
from loomwork.plans.clicks import _DECODED, _ITEM_ROWS, PURCHASE, clicks
from loomwork.plans.orders import _SILVER_CTES, silver_orders
from loomwork.sources.tables import table

FUNNEL = ["view", "add_item", "cart", "checkout", PURCHASE]


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers who first ordered in a month, the share that ordered in each month since."""
    orders = silver_orders(table(spark, data_dir, "raw_orders")).where("customer_id IS NOT NULL")
    months = orders.groupBy("customer_id").agg(F.collect_set(F.trunc("order_timestamp", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("n")
    ).checkpoint()
    cohorts = active.where("month = cohort_month").select(
        "cohort_month", F.col("n").alias("cohort_size"), F.lit(active.agg(F.max("month")).first()[0]).cast("date").alias("last")
    )
    every = cohorts.select("cohort_month", "cohort_size", F.explode(F.expr("sequence(cohort_month, last, INTERVAL 1 MONTH)")).alias("month"))
    count = F.coalesce("n", F.lit(0))
    return every.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        count.alias("active_customers"), (count / F.col("cohort_size")).alias("retention"),
    )


def funnel_depths(events: DataFrame, user: str, name: str, micros: str, steps: list[str]) -> DataFrame:
    """``user, reached``: how many of the ``steps`` each user took, every one strictly later than the one before.

    For each hour of a user it is worked out where the hour leads from every step the user may
    have been at before it; these answers are then followed hour by hour.  Users without any of
    the steps are left out, as are events without user or time.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col(name)).cast("int")
    hours = events.select(F.col(user).alias("user"), F.col(micros).alias("at"), step.alias("step")).where(
        "user IS NOT NULL AND at IS NOT NULL AND step > 0"
    ).groupBy("user", F.floor(F.col("at") / 3_600_000_000).alias("hour")).agg(F.array_sort(F.collect_set(F.struct("at", "step"))).alias("taken"))
    never = F.lit(None).cast("bigint")
    start = F.array(*(F.struct(F.lit(k).alias("step"), never.alias("at")) for k in range(len(steps) + 1)))

    def take(places, event):
        return F.transform(places, lambda p: F.when(
            (p["step"] + 1 == event["step"]) & (p["at"].isNull() | (event["at"] > p["at"])), F.struct(event["step"].alias("step"), event["at"].alias("at"))
        ).otherwise(p))

    leads = hours.select("user", "hour", F.aggregate("taken", start, take, lambda places: places["step"]).alias("to"))
    return leads.groupBy("user").agg(F.array_sort(F.collect_list(F.struct("hour", "to"))).alias("hours")).select(
        "user", F.aggregate("hours", F.lit(0), lambda reached, h: F.get(h["to"], reached)).alias("reached")
    )


def click_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who get from viewing an item to each further step before the purchase."""
    depths = funnel_depths(clicks(spark, data_dir), "user_id", "event_name", "event_timestamp", FUNNEL)
    users = F.array(*(F.count_if(F.col("reached") >= k) for k in range(1, len(FUNNEL) + 1)))
    counts = depths.agg(users.alias("users"))
    n, before = F.get("users", F.col("pos")), F.get("users", F.col("pos") - 1)
    return counts.select("users", F.posexplode(F.array(*map(F.lit, FUNNEL))).alias("pos", "event_name")).select(
        (F.col("pos") + 1).alias("step"), "event_name", n.alias("users"), F.try_divide(n, F.get("users", F.lit(0))).alias("share_of_first"),
        F.when(F.col("pos") == 0, 1.0).otherwise(F.try_divide(n, before)).alias("share_of_previous"),
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items bought in one purchase, with support, confidence both ways and lift.

    Equal baskets are counted first, so a popular combination is paired up only once.
    """
    items = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda i: i["item_id"]), lambda i: i.isNotNull())))
    baskets = clicks(spark, data_dir).where(F.col("event_name") == PURCHASE).select(items.alias("basket")).where(F.size("basket") > 0).groupBy(
        "basket"
    ).agg(F.count("*").alias("n")).checkpoint()
    total = baskets.agg(F.sum("n")).first()[0]
    single = baskets.select(F.explode("basket").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    first = baskets.select("n", "basket", F.posexplode("basket").alias("pos", "item_a"))
    pairs = first.select("n", "item_a", F.explode(F.slice("basket", F.col("pos") + 2, F.size("basket"))).alias("item_b")).groupBy(
        "item_a", "item_b"
    ).agg(F.sum("n").alias("baskets"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    return pairs.select(
        "item_a", "item_b", "baskets", (F.col("baskets") / F.lit(total)).alias("support"), (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"), (F.col("baskets") / F.col("n_a") / (F.col("n_b") / F.lit(total))).alias("lift"),
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue credited to traffic sources: to the first touch, to the last, and in equal shares.

    A purchase's touches are the user's events since the purchase before, itself included.
    """
    bought = F.col("event_name") == PURCHASE
    revenue = F.when(bought, F.coalesce("ecommerce.purchase_revenue_in_usd", F.lit(0.0)))
    # Filtered only once they are stored, as a condition on decoded fields would decode each message again.
    touches = clicks(spark, data_dir).groupBy("user_id", F.timestamp_micros("event_timestamp").alias("at"), "traffic_source").agg(
        F.count("*").alias("n"), F.sum(revenue).alias("revenue")
    ).checkpoint().where("user_id IS NOT NULL AND at IS NOT NULL")
    # A struct, because the least of plain values would skip NULL.
    times = touches.groupBy("user_id", "at").agg(
        F.sum("revenue").alias("revenue"), F.min(F.struct("traffic_source")).alias("source"),
        F.collect_list(F.struct("traffic_source", "n")).alias("sources"), F.sum("n").alias("n"),
    )
    sold = F.col("revenue").isNotNull()
    until = neighbors(times, "user_id", "at", [], cond=sold).withColumn("until", F.when(sold, F.col("at")).otherwise(F.col("__next.t"))).checkpoint()
    purchases = until.where("until IS NOT NULL").groupBy("user_id", "until").agg(
        F.sum("revenue").alias("revenue"), F.sum("n").alias("touches"), F.min_by("source", "at").alias("first"), F.max_by("source", "at").alias("last")
    )
    shares = until.select("user_id", "until", F.inline("sources")).groupBy("user_id", "until", "traffic_source").agg(F.sum("n").alias("n")).join(
        purchases.select("user_id", "until", "revenue", "touches"), ["user_id", "until"], "left"
    )
    none = F.lit(0.0)
    credits = shares.select(
        "traffic_source", none.alias("first_touch"), none.alias("last_touch"),
        F.coalesce(F.col("revenue") * F.col("n") / F.col("touches"), none).alias("linear"),
    )
    for end, given in (("first", ("revenue", none, none)), ("last", (none, "revenue", none))):
        columns = [F.col(c) if isinstance(c, str) else c for c in given]
        credits = credits.union(purchases.select(f"{end}.traffic_source", *columns))
    return credits.groupBy("traffic_source").agg(*(F.sum(c).alias(c) for c in ("first_touch", "last_touch", "linear")))


CUSTOMER_RETENTION_SQL = f"""
WITH {_SILVER_CTES},
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS m FROM silver_orders
      WHERE customer_id IS NOT NULL AND order_timestamp > TIMESTAMP '2021-12-25 00:00:00'),
f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
c AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT c.*, CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS DATE) AS m FROM c),
n AS (SELECT cohort_month, m, count(*) AS n FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN n USING (cohort_month, m)
"""

CLICK_FUNNEL_SQL = f"""
WITH {_DECODED},
v AS MATERIALIZED (SELECT user_id, event_name, event_timestamp AS t FROM e WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
s1 AS (SELECT user_id, min(t) AS reached FROM v WHERE event_name = 'view' GROUP BY 1),
s2 AS (SELECT user_id, min(t) AS reached FROM v JOIN s1 USING (user_id) WHERE event_name = 'add_item' AND t > reached GROUP BY 1),
s3 AS (SELECT user_id, min(t) AS reached FROM v JOIN s2 USING (user_id) WHERE event_name = 'cart' AND t > reached GROUP BY 1),
s4 AS (SELECT user_id, min(t) AS reached FROM v JOIN s3 USING (user_id) WHERE event_name = 'checkout' AND t > reached GROUP BY 1),
s5 AS (SELECT user_id, min(t) AS reached FROM v JOIN s4 USING (user_id) WHERE event_name = 'finalize' AND t > reached GROUP BY 1),
n AS (SELECT 1 AS step, 'view' AS event_name, count(*) AS users FROM s1 UNION ALL SELECT 2, 'add_item', count(*) FROM s2
      UNION ALL SELECT 3, 'cart', count(*) FROM s3 UNION ALL SELECT 4, 'checkout', count(*) FROM s4
      UNION ALL SELECT 5, 'finalize', count(*) FROM s5)
SELECT step, event_name, users, users / nullif(first(users) OVER w, 0) AS share_of_first,
       CASE WHEN step = 1 THEN 1 ELSE users / nullif(lag(users) OVER w, 0) END AS share_of_previous
FROM n WINDOW w AS (ORDER BY step)
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_DECODED}, {_ITEM_ROWS},
b AS MATERIALIZED (SELECT DISTINCT topic, partition, "offset", item_id FROM items WHERE event_name = 'finalize' AND item_id IS NOT NULL),
t AS (SELECT count(*) AS total FROM (SELECT DISTINCT topic, partition, "offset" FROM b)),
s AS (SELECT item_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets
      FROM b x JOIN b y USING (topic, partition, "offset") WHERE x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, baskets, baskets / total AS support, baskets / u.n AS confidence_ab, baskets / v.n AS confidence_ba,
       (baskets / u.n) / (v.n / total) AS lift
FROM p JOIN s u ON u.item_id = item_a JOIN s v ON v.item_id = item_b, t
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_DECODED},
v AS MATERIALIZED (SELECT user_id, event_name, event_timestamp AS t, CASE WHEN json_type(js, '$.traffic_source') = 'VARCHAR' THEN js->>'$.traffic_source' END AS src,
                          coalesce(revenue, 0) AS revenue, row_number() OVER () AS id
                   FROM e WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
times AS (SELECT DISTINCT user_id, t FROM v WHERE event_name = 'finalize'),
prior AS (SELECT user_id, t, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS after FROM times),
p AS (SELECT v.id, v.user_id, v.t, v.revenue, prior.after FROM v JOIN prior USING (user_id, t) WHERE event_name = 'finalize'),
x AS (SELECT p.id, p.revenue, v.src, count(*) OVER (PARTITION BY p.id) AS n,
             row_number() OVER (PARTITION BY p.id ORDER BY v.t, v.src NULLS FIRST) AS a,
             row_number() OVER (PARTITION BY p.id ORDER BY v.t DESC, v.src NULLS FIRST) AS z
      FROM p JOIN v ON v.user_id = p.user_id AND v.t <= p.t AND (p.after IS NULL OR v.t > p.after))
SELECT src AS traffic_source, sum(f) AS first_touch, sum(l) AS last_touch, sum(s) AS linear FROM (
  SELECT src, CASE WHEN a = 1 THEN revenue ELSE 0 END AS f, CASE WHEN z = 1 THEN revenue ELSE 0 END AS l, revenue / n AS s FROM x
  UNION ALL SELECT DISTINCT src, 0, 0, 0 FROM v)
GROUP BY src
"""
