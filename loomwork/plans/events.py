"""Jobs over the ``events`` table: alerts on errors, and errors around purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.alerts import register_throttled_alerts
from loomwork.functions.udfs import ship_package
from loomwork.operators.joins import join_tolerance
from loomwork.operators.timeseries import sessionize
from loomwork.sources.tables import table


def error_alerts_throttled(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Alerts on users' errors, at most one in ``hours`` for each user.

    An error after a longer silence always raises one, so a user's errors are first split at
    such silences; the parts of a busy user are then worked off by different tasks.
    """
    errors = table(spark, data_dir, "events").where("event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL")
    parts = sessionize(errors.select("event_id", "user_id", "ts").distinct(), "user_id", "ts", hours * 3600, out_col="part")
    ship_package(spark)
    register_throttled_alerts(spark)
    alerts = spark.sql("SELECT * FROM throttled_alerts(TABLE({errors}), 'user_id, part', 'ts', 'event_id', {hours})", errors=parts, hours=hours)
    return alerts.select("user_id", F.col("ts").alias("alert_time"), "event_id", "suppressed")


def errors_near_purchases(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Every purchase with each error of the same user at most ``seconds`` before or after it."""
    events = table(spark, data_dir, "events").where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()

    def side(kind: str) -> DataFrame:
        return events.where(F.col("event_type") == kind).select("user_id", F.col("event_id").alias(f"{kind}_id"), F.col("ts").alias(f"{kind}_time"))

    pairs = join_tolerance(side("purchase"), side("error"), "user_id", "purchase_time", "error_time", seconds)
    after = (F.unix_micros(F.col("error_time").cast("timestamp")) - F.unix_micros(F.col("purchase_time").cast("timestamp"))) / 1e6
    return pairs.select("purchase_id", "error_id", "user_id", "purchase_time", "error_time", after.alias("seconds_after"))


ERRORS_NEAR_PURCHASES_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT p.event_id AS purchase_id, e.event_id AS error_id, p.user_id, p.ts AS purchase_time, e.ts AS error_time,
       (epoch_us(e.ts) - epoch_us(p.ts)) / 1e6 AS seconds_after
FROM e p JOIN e ON p.user_id = e.user_id AND p.event_type = 'purchase' AND e.event_type = 'error'
              AND abs(epoch_us(e.ts) - epoch_us(p.ts)) <= 300000000
"""
