"""Streaming jobs over the sensor feed, replayed in arrival (received_at) order.

Watermark rule, applied per row: a row's watermark is the greatest event
time among rows received strictly earlier, minus the delay; rows whose time
is before their watermark are late.  Each micro-batch leaves the greatest
event time so far, the last arrival time, and the greatest event time before
that as state, as rows of the next batch may share the last arrival time.
Within a batch, a running maximum over the minutes of arrival, one small row
each, comes before a maximum within each minute, so no task sorts the batch.

Window aggregates keep only the windows still open as state.  A window is
emitted once, when the batch-end watermark passes its end; late rows go to
a side table instead of being lost.  When the input is exhausted the open
windows are flushed, so the final output covers every window.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from loomwork.functions.udfs import ship_package
from loomwork.operators.timeseries import usable
from loomwork.streaming.runner import file_stream, read_batches, run_available, write_batch

READING_SCHEMA = (
    "id string, timestamp timestamp, value double, properties map<string,string>, received_at timestamp"
)

OPEN_SCHEMA = (
    "id string, window_start timestamp, window_end timestamp, readings bigint, v_sum double, v_n bigint, "
    "v_min double, v_max double"
)
LATE_SCHEMA = (
    "id string, timestamp timestamp, received_at timestamp, value double, max_seen timestamp, "
    "lateness_seconds double"
)
COMMIT_SCHEMA = "max_seen timestamp, last_received timestamp, seen_before timestamp"


def _window_starts(length_min: int, slide_min: int):
    """Epoch-aligned starts of the windows holding a row's timestamp."""
    t = F.unix_micros("timestamp")
    slide, length = slide_min * 60_000_000, length_min * 60_000_000
    last = F.floor(t / slide) * slide
    steps = length // slide
    return F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda k: F.timestamp_micros(last - k * slide))


def _with_max_seen(rows: DataFrame, state: Row | None) -> DataFrame:
    """Add ``max_seen``: the greatest event time among all rows received strictly earlier."""
    minute = F.date_trunc("minute", "received_at")
    minutes = rows.groupBy(minute.alias("__minute")).agg(F.max("timestamp").alias("__most"))
    before = Window.orderBy("__minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("__minute", F.max("__most").over(before).alias("__before"))
    within = Window.partitionBy("__minute").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = [F.col("__before"), F.max("timestamp").over(within)]
    if state is not None:
        last, most, earlier = (F.lit(state[c]).cast("timestamp") for c in ("last_received", "max_seen", "seen_before"))
        seen.append(F.when(F.col("received_at") > last, most).otherwise(earlier))
    return rows.withColumn("__minute", minute).join(minutes, "__minute").withColumn("max_seen", F.greatest(*seen)).drop("__minute")


def run_sensor_windows(spark: SparkSession, landing: str, root: str, length_min: int = 10, slide_min: int = 10,
                       delay_min: int = 10, files_per_batch: int | None = 1) -> dict:
    """Watermarked window aggregation with a late-row side table."""
    paths = {n: os.path.join(root, n) for n in ("windows", "late", "open", "commits")}
    delay = F.expr(f"INTERVAL {delay_min} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        commits = read_batches(spark, paths["commits"], COMMIT_SCHEMA, upto=batch_id)
        last = commits.agg(F.max("batch_id")).first()[0]
        state = None if last is None else commits.filter(F.col("batch_id") == last).first()
        rows = batch.filter(F.col("timestamp").isNotNull())
        marked = _with_max_seen(rows, state).withColumn(
            "late", F.coalesce(F.col("timestamp") < F.col("max_seen") - delay, F.lit(False))
        ).persist()
        late = marked.filter("late").select(
            "id", "timestamp", "received_at", "value", "max_seen",
            ((F.unix_micros("max_seen") - F.unix_micros("timestamp")) / 1e6).alias("lateness_seconds"),
        )
        write_batch(late, paths["late"], batch_id)
        kept = marked.filter(~F.col("late"))
        v = F.when(usable("value"), F.col("value"))
        fresh = kept.select("id", F.explode(_window_starts(length_min, slide_min)).alias("window_start"), v.alias("v"))
        fresh = fresh.groupBy("id", "window_start").agg(
            F.count(F.lit(1)).alias("readings"), F.sum("v").alias("v_sum"), F.count("v").alias("v_n"),
            F.min("v").alias("v_min"), F.max("v").alias("v_max"),
        ).withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(length_min)))
        if last is not None:
            opened = read_batches(spark, paths["open"], OPEN_SCHEMA).filter(F.col("batch_id") == last).drop("batch_id")
        else:
            opened = spark.createDataFrame([], OPEN_SCHEMA)
        merged = opened.unionByName(fresh.select(*opened.columns)).groupBy("id", "window_start", "window_end").agg(
            F.sum("readings").alias("readings"), F.sum("v_sum").alias("v_sum"), F.sum("v_n").alias("v_n"),
            F.min("v_min").alias("v_min"), F.max("v_max").alias("v_max"),
        ).persist()
        new = marked.agg(
            F.max("timestamp").alias("max_seen"), F.max("received_at").alias("last_received"), F.max_by("max_seen", "received_at").alias("seen_before")
        ).first()
        if new["last_received"] is None and state is not None:
            new = state
        elif state is not None:
            new = (max(new["max_seen"], state["max_seen"]), new["last_received"], new["seen_before"])
        # Rows still to come were received after or with the last ones, so they are no later than this.
        closed_cond = F.coalesce(F.col("window_end") <= F.lit(new[2]).cast("timestamp") - delay, F.lit(False))
        write_batch(merged.filter(closed_cond), paths["windows"], batch_id)
        write_batch(merged.filter(~closed_cond).select(*[F.col(c) for c in OPEN_COLUMNS]), paths["open"], batch_id)
        write_batch(spark.createDataFrame([tuple(new)[:3]], COMMIT_SCHEMA), paths["commits"], batch_id)
        merged.unpersist()
        marked.unpersist()

    stream = file_stream(spark, landing, READING_SCHEMA, files_per_batch=files_per_batch)
    run_available(stream, handle, os.path.join(root, "_checkpoints", "windows"))
    return paths


OPEN_COLUMNS = ["id", "window_start", "window_end", "readings", "v_sum", "v_n", "v_min", "v_max"]


def final_windows(spark: SparkSession, paths: dict) -> DataFrame:
    """Every emitted window, plus the windows still open when the input ended."""
    emitted = read_batches(spark, paths["windows"], OPEN_SCHEMA).drop("batch_id")
    commits = read_batches(spark, paths["commits"], COMMIT_SCHEMA)
    last = commits.agg(F.max("batch_id")).first()[0]
    if last is None:
        still_open = spark.createDataFrame([], OPEN_SCHEMA)
    else:
        still_open = read_batches(spark, paths["open"], OPEN_SCHEMA).filter(F.col("batch_id") == last).drop("batch_id")
    allw = emitted.unionByName(still_open)
    return allw.select(
        "id", "window_start", "window_end", "readings",
        F.when(F.col("v_n") > 0, F.col("v_sum") / F.col("v_n")).alias("avg_value"),
        F.col("v_min").alias("min_value"), F.col("v_max").alias("max_value"),
    )


def late_rows(spark: SparkSession, paths: dict) -> DataFrame:
    return read_batches(spark, paths["late"], LATE_SCHEMA).drop("batch_id")


# --------------------------------------------------------------------------
# Re-sent readings


def run_sensor_dedup(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = 1) -> str:
    """Keep the first delivery of each (id, timestamp) across micro-batches.

    Within a batch the earliest-received delivery wins.  Readings that earlier
    batches have written for the same event dates are then left out, however
    long ago they were received.
    """
    out = os.path.join(root, "readings")
    day = F.unix_date(F.to_date("timestamp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("timestamp").isNotNull())
        cols = [c for c in rows.columns if c not in ("id", "timestamp")]
        first = rows.groupBy("id", "timestamp").agg(F.min_by(F.struct(*cols), "received_at").alias("r")).select(
            "id", "timestamp", *[F.col(f"r.{c}").alias(c) for c in cols]
        ).persist()
        t = F.unix_micros("timestamp")
        low, high, days = first.agg(F.min(t), F.max(t), F.collect_set(day)).first()
        new = first
        if days:
            # The time range lets the reader skip files; the dates narrow what is joined.
            written = read_batches(spark, out, READING_SCHEMA, upto=batch_id).filter(
                F.col("timestamp").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))) & day.isin(days)
            ).select(F.col("id").alias("old_id"), F.col("timestamp").alias("old_timestamp"))
            same = F.col("id").eqNullSafe(F.col("old_id")) & (F.col("timestamp") == F.col("old_timestamp"))
            new = first.join(written, same, "left_anti")
        write_batch(new.select("id", "timestamp", "value", "properties", "received_at"), out, batch_id)
        first.unpersist()

    run_available(file_stream(spark, landing, READING_SCHEMA, files_per_batch=files_per_batch), handle, os.path.join(root, "_checkpoints", "dedup"))
    return out


def read_deduped(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, READING_SCHEMA).drop("batch_id")


# --------------------------------------------------------------------------
# Rate alerts with per-sensor state

ALERT_SCHEMA = (
    "id string, timestamp timestamp, previous_timestamp timestamp, value double, previous_value double, "
    "rate double, severity string"
)
LAST_READING_SCHEMA = "t long, v double"


def _rate_alert_state(stuck: float, spike: float):
    def run(key, batches, state):
        parts = [b for b in batches]
        pdf = pd.concat(parts) if parts else pd.DataFrame(columns=["id", "timestamp", "value", "received_at"])
        pdf = pdf[pdf["value"].notna() & ~np.isnan(pdf["value"].astype(float))]
        pdf = pdf.sort_values(["timestamp", "received_at"]).drop_duplicates("timestamp", keep="first")
        last_t, last_v = state.get if state.exists else (None, None)
        rows = []
        for t, v in zip(pdf["timestamp"], pdf["value"]):
            t_us = int(pd.Timestamp(t).value // 1000)
            if last_t is not None and t_us <= last_t:
                continue
            if last_t is not None:
                rate = abs(v - last_v) / ((t_us - last_t) / 1e6)
                sev = "error" if rate < stuck else ("critical" if rate > spike else None)
                if sev:
                    rows.append((key[0], pd.Timestamp(t), pd.Timestamp(last_t * 1000), v, last_v, rate, sev))
            last_t, last_v = t_us, float(v)
        if last_t is not None:
            state.update((last_t, last_v))
        yield pd.DataFrame(rows, columns=["id", "timestamp", "previous_timestamp", "value", "previous_value",
                                          "rate", "severity"])

    return run


def run_sensor_rate_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           stuck: float = 0.00001, spike: float = 0.05) -> None:
    """Append rate-of-change alerts as readings stream in, keeping each sensor's
    last reading as state between micro-batches.

    Readings are taken in time order within a batch and against the stored
    reading; a reading older than a sensor's stored one arrives too late to
    change alerts already written and raises none (the whole-feed job
    ``plans.sensors.sensor_rate_alerts`` gives the exact answer for any
    arrival order).
    """
    ship_package(spark)
    stream = file_stream(spark, landing, READING_SCHEMA).filter(F.col("timestamp").isNotNull()).select(
        "id", "timestamp", "value", "received_at"
    )
    alerts = stream.groupBy("id").applyInPandasWithState(
        _rate_alert_state(stuck, spike), ALERT_SCHEMA, LAST_READING_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    q = (alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
