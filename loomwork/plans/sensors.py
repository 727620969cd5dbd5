"""Sensor feed jobs: irregular series with outages, re-sends, late rows and spikes.

``sensor_readings`` has one row per delivery: a reading (id, timestamp) can
arrive more than once, up to minutes later.  A series keeps the earliest
delivery of each reading; values that are NULL or NaN are not usable.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.udfs import ship_package
from loomwork.operators.ordering import dense_number
from loomwork.operators.timeseries import first_per_key_time, neighbors, row_chunks, usable
from loomwork.session import work_dir
from loomwork.sources.tables import table

NOW = "2022-04-01 00:00:00"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_readings")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (id, timestamp) with a timestamp, the earliest delivery of each."""
    r = readings(spark, data_dir).filter(F.col("timestamp").isNotNull())
    return first_per_key_time(r, "id", "timestamp", "received_at")


def usable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series(spark, data_dir).filter(usable("value"))


def _value_if_usable() -> Column:
    return F.when(usable("value"), F.col("value"))


def _by_sensor() -> Window:
    return Window.partitionBy("id").orderBy("timestamp")


def _seconds_between(a, b) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / 1e6


# --------------------------------------------------------------------------
# Resampling and calendar views


def sensor_resample(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Readings per sensor in fixed epoch-aligned buckets, with value statistics."""
    s = series(spark, data_dir)
    v = _value_if_usable()
    out = s.groupBy("id", F.window("timestamp", f"{minutes} minutes").start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(v).alias("avg_value"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    return out


def sensor_upsample(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Every epoch-aligned bucket from each sensor's first to last reading, empty ones included.

    The grid comes from one small row per sensor (first and last bucket);
    buckets without readings have 0 readings and NULL statistics.
    """
    res = sensor_resample(spark, data_dir, minutes)
    span = res.groupBy("id").agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    grid = span.select("id", F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {minutes} MINUTES"))).alias("bucket_start"))
    j = grid.join(res, ["id", "bucket_start"], "left")
    return j.select("id", "bucket_start", F.coalesce("readings", F.lit(0)).alias("readings"),
                    "avg_value", "min_value", "max_value")


def sensor_missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between a sensor's first and last reading in which it sent nothing.

    The expected hours are generated from each sensor's first and last hour
    (one small row per sensor), then readings' hours are removed by an anti
    join; no reading-level window is needed.
    """
    r = readings(spark, data_dir).filter(F.col("timestamp").isNotNull()).select(
        "id", F.date_trunc("hour", "timestamp").alias("hour")
    )
    seen = r.distinct()
    span = seen.groupBy("id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select("id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(seen, ["id", "hour"], "left_anti").select("id", F.col("hour").alias("missing_hour"))


def sensor_gaps(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Silences longer than ``minutes`` between consecutive readings of a sensor."""
    s = readings(spark, data_dir).filter(F.col("timestamp").isNotNull()).select("id", "timestamp").distinct()
    nxt = neighbors(s, "id", "timestamp", []).withColumn("gap_end", F.col("__next.t"))
    mins = _seconds_between(F.col("timestamp"), F.col("gap_end")) / 60.0
    return nxt.filter(mins > minutes).select(
        "id", F.col("timestamp").alias("gap_start"), "gap_end", mins.alias("gap_minutes")
    )


def sensor_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last usable value carried forward over missing readings."""
    s = neighbors(series(spark, data_dir), "id", "timestamp", ["value"], usable("value"), include_current=True)
    out = s.select("id", "timestamp", "value", F.col("__prev.value").alias("value_filled"))
    return out.withColumn("filled", ~usable("value") & F.col("value_filled").isNotNull())


def sensor_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values filled linearly in time between the nearest usable readings."""
    s = neighbors(series(spark, data_dir), "id", "timestamp", ["value"], usable("value"))
    x = s.select("id", "timestamp", "value",
                 F.struct(F.col("__prev.t").alias("t"), F.col("__prev.value").alias("v")).alias("p"),
                 F.struct(F.col("__next.t").alias("t"), F.col("__next.value").alias("v")).alias("n"))
    x = x.withColumn("p", F.when(F.col("p.t").isNotNull(), F.col("p"))).withColumn(
        "n", F.when(F.col("n.t").isNotNull(), F.col("n")))
    frac = _seconds_between(F.col("p.t"), F.col("timestamp")) / _seconds_between(F.col("p.t"), F.col("n.t"))
    interp = F.col("p.v") + (F.col("n.v") - F.col("p.v")) * frac
    return x.select(
        "id", "timestamp", "value",
        F.when(usable("value"), F.col("value"))
        .when(F.col("p").isNotNull() & F.col("n").isNotNull(), interp)
        .alias("value_interpolated"),
    )


def sensor_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's daily mean against its previous reported day.

    The window runs over the daily means (one row per sensor and day).
    """
    daily = usable_series(spark, data_dir).groupBy("id", F.to_date("timestamp").alias("day")).agg(
        F.avg("value").alias("daily_mean")
    )
    prev = F.lag("daily_mean").over(Window.partitionBy("id").orderBy("day"))
    x = daily.withColumn("prev_mean", prev).withColumn("change", F.col("daily_mean") - F.col("prev_mean"))
    return x.withColumn("pct_change", F.when(F.col("prev_mean") != 0, 100 * F.col("change") / F.col("prev_mean")))


def sensor_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close per sensor hour, with the range as a share of the open."""
    s = usable_series(spark, data_dir)
    out = s.groupBy("id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.min_by("value", "timestamp").alias("open"), F.max("value").alias("high"), F.min("value").alias("low"),
        F.max_by("value", "timestamp").alias("close"), F.count(F.lit(1)).alias("readings"),
    )
    return out.withColumn(
        "range_pct", F.when(F.col("open") != 0, 100 * (F.col("high") - F.col("low")) / F.col("open"))
    ).select("id", "hour_start", "open", "high", "low", "close", "readings", "range_pct")


def sensor_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor by hour of day: count, mean, median and 90th percentile."""
    s = usable_series(spark, data_dir)
    return s.groupBy("id", F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"),
        F.percentile("value", 0.5).alias("p50"), F.percentile("value", 0.9).alias("p90"),
    )


def sensor_profile_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, nulls, NaNs, sensors and value range of the feed for every hour."""
    r = readings(spark, data_dir).filter(F.col("timestamp").isNotNull())
    v = _value_if_usable()
    out = r.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.isnan("value")).alias("nan_values"),
        F.count_distinct("id").alias("sensors"),
        F.avg(v).alias("mean_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value"),
    )
    return out.withColumn("null_share", (F.col("null_values") + F.col("nan_values")) / F.col("readings"))


# --------------------------------------------------------------------------
# Rolling statistics and detectors


def sensor_rolling_median(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Median, 90th percentile and range of each reading's trailing ``n`` readings.

    Windows run per (sensor, chunk of readings) with the preceding readings
    copied in as context, so one busy sensor spreads over many tasks.
    """
    s = row_chunks(usable_series(spark, data_dir), "id", "timestamp", before=n - 1)
    w = Window.partitionBy("id", "__chunk").orderBy("timestamp").rowsBetween(-(n - 1), 0)
    return s.select(
        "__ctx", "id", "timestamp", "value",
        F.percentile("value", 0.5).over(w).alias("rolling_median"),
        F.percentile("value", 0.9).over(w).alias("rolling_p90"),
        (F.max("value").over(w) - F.min("value").over(w)).alias("rolling_range"),
    ).filter(~F.col("__ctx")).drop("__ctx")


def sensor_rolling_zscore(spark: SparkSession, data_dir: str, n: int = 24, k: float = 3.0) -> DataFrame:
    """Score against the trailing ``n`` readings (population deviation); 0 for a
    short or constant window; flag beyond ``k``."""
    s = row_chunks(usable_series(spark, data_dir), "id", "timestamp", before=n - 1)
    w = Window.partitionBy("id", "__chunk").orderBy("timestamp").rowsBetween(-(n - 1), 0)
    x = s.select("id", "timestamp", "value", "__ctx", F.avg("value").over(w).alias("m"),
                 F.stddev_pop("value").over(w).alias("sd"), F.count(F.lit(1)).over(w).alias("c"))
    x = x.filter(~F.col("__ctx"))
    z = F.when((F.col("c") == n) & (F.col("sd") > 0), (F.col("value") - F.col("m")) / F.col("sd")).otherwise(0.0)
    return x.select("id", "timestamp", "value", z.alias("zscore")).withColumn("outlier", F.abs("zscore") > k)


def sensor_outliers_zscore(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """Readings more than ``k`` sample deviations from their sensor's mean."""
    r = readings(spark, data_dir).filter(usable("value"))
    st = r.groupBy("id").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    j = r.join(st, "id").filter((F.col("sd") > 0) & (F.abs(F.col("value") - F.col("mean")) > k * F.col("sd")))
    return j.select("id", "timestamp", "received_at", "value", "mean", "sd",
                    ((F.col("value") - F.col("mean")) / F.col("sd")).alias("zscore"))


def sensor_robust_stats(spark: SparkSession, data_dir: str, trim: float = 0.1) -> DataFrame:
    """Trimmed mean, range, interquartile range and mean-to-median skew per sensor."""
    r = readings(spark, data_dir).filter(usable("value")).select("id", "value")
    stats = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("lo"),
        F.max("value").alias("hi"), F.percentile("value", 0.25).alias("p25"),
        F.percentile("value", 0.5).alias("median"), F.percentile("value", 0.75).alias("p75"),
    )
    # Positions in value order come from distributed numbering, so a sensor with
    # a large share of the readings is not sorted in one task.
    ranked = dense_number(r, ["value"], "__r", group_cols=["id"]).join(stats.select("id", "n"), "id")
    cut = F.floor(F.col("n") * trim)
    trimmed = ranked.filter((F.col("__r") > cut) & (F.col("__r") <= F.col("n") - cut)).groupBy("id").agg(
        F.avg("value").alias("trimmed_mean")
    )
    j = stats.join(trimmed, "id", "left")
    return j.select(
        "id", "n", "trimmed_mean", (F.col("hi") - F.col("lo")).alias("value_range"),
        (F.col("p75") - F.col("p25")).alias("iqr"),
        F.when(F.col("median") != 0, (F.col("mean") - F.col("median")) / F.col("median")).alias("skew_ratio"),
    )


def sensor_threshold_anomalies(spark: SparkSession, data_dir: str, low: float = -20.0, high: float = 80.0,
                               max_rate: float = 0.05) -> DataFrame:
    """Missing-value, absolute-range and change-rate detectors, one row per firing."""
    s = neighbors(series(spark, data_dir), "id", "timestamp", ["value"], usable("value"))
    x = s.select("id", "timestamp", "value",
                 F.when(F.col("__prev").isNotNull(),
                        F.struct(F.col("__prev.t").alias("t"), F.col("__prev.value").alias("v"))).alias("p"))
    rate = F.abs(F.col("value") - F.col("p.v")) / _seconds_between(F.col("p.t"), F.col("timestamp"))
    def fired_as(name: str, severity: str, measure: Column) -> Column:
        return F.struct(F.lit(name).alias("detector"), F.lit(severity).alias("severity"),
                        measure.cast("double").alias("measure"))

    detectors = F.array(
        F.when(~usable("value"), fired_as("missing", "error", F.lit(None))),
        F.when(usable("value") & ((F.col("value") < low) | (F.col("value") > high)),
               fired_as("range", "critical", F.col("value"))),
        F.when(usable("value") & F.col("p").isNotNull() & (rate > max_rate), fired_as("rate", "critical", rate)),
    )
    fired = x.select("id", "timestamp", "value", F.explode(F.filter(detectors, lambda d: d.isNotNull())).alias("d"))
    return fired.select("id", "timestamp", "value", "d.detector", "d.severity", "d.measure")


def rate_alerts(s: DataFrame, stuck: float = 0.00001, spike: float = 0.05) -> DataFrame:
    """Readings whose change rate from the previous reading is below ``stuck`` ('error')
    or above ``spike`` ('critical'); a rate exactly at a threshold is normal."""
    x = neighbors(s, "id", "timestamp", ["value"]).select(
        "id", "timestamp", "value",
        F.when(F.col("__prev").isNotNull(),
               F.struct(F.col("__prev.t").alias("timestamp"), F.col("__prev.value").alias("value"))).alias("p"),
    )
    rate = F.abs(F.col("value") - F.col("p.value")) / _seconds_between(F.col("p.timestamp"), F.col("timestamp"))
    sev = F.when(rate < stuck, "error").when(rate > spike, "critical")
    out = x.filter(F.col("p").isNotNull()).select(
        "id", "timestamp", F.col("p.timestamp").alias("previous_timestamp"), "value",
        F.col("p.value").alias("previous_value"), rate.alias("rate"), sev.alias("severity"),
    )
    return out.filter(F.col("severity").isNotNull())


def sensor_rate_alerts(spark: SparkSession, data_dir: str, stuck: float = 0.00001, spike: float = 0.05) -> DataFrame:
    """Readings whose rate of change from the previous reading (in time order,
    whatever the arrival order) is implausibly low ('error') or high ('critical')."""
    return rate_alerts(usable_series(spark, data_dir), stuck, spike)


def sensor_freshness(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """FRESH, AGING or STALE per sensor by whole hours since its last delivery."""
    r = readings(spark, data_dir)
    last = r.groupBy("id").agg(F.max("received_at").alias("last_received"), F.count(F.lit(1)).alias("record_count"))
    hours = ((F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("last_received")) / 3_600_000_000).cast(
        "bigint"
    )
    x = last.withColumn("hours_since", hours)
    status = F.when(F.col("hours_since") > 24, "STALE").when(F.col("hours_since") > 12, "AGING").otherwise("FRESH")
    return x.withColumn("status", status)


def sensor_retention(spark: SparkSession, data_dir: str, today: str = "2022-04-01", days: int = 21,
                     root: str | None = None) -> DataFrame:
    """Readings within the retention period, written as the new table; expired rows counted."""
    root = root or work_dir(spark, "sensor_retention")
    r = readings(spark, data_dir)
    cutoff = F.date_sub(F.lit(today).cast("date"), days).cast("timestamp")
    keep = F.col("timestamp").isNull() | (F.col("timestamp") >= cutoff)
    expired = r.filter(~keep).count()
    path = os.path.join(root, "retained")
    r.filter(keep).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(expired,)], "expired_rows bigint").write.mode("overwrite").parquet(
        os.path.join(root, "expired_count")
    )
    return spark.read.parquet(path)


def sensor_partitioned_write(spark: SparkSession, data_dir: str, max_rows: int = 1_000_000,
                             root: str | None = None) -> DataFrame:
    """The feed rewritten as reading_date folders of compacted files, rows unchanged.

    ``rebalance`` lets adaptive execution size the write tasks and split a
    heavy date across several files; ``maxRecordsPerFile`` caps each file.
    """
    root = root or work_dir(spark, "sensor_partitioned_write")
    path = os.path.join(root, "sensor_readings")
    r = readings(spark, data_dir).withColumn("reading_date", F.to_date("timestamp"))
    (r.hint("rebalance", "reading_date").write.mode("overwrite")
     .option("maxRecordsPerFile", max_rows).partitionBy("reading_date").parquet(path))
    return spark.read.parquet(path).select("id", "timestamp", "value", "properties", "received_at", "reading_date")


# --------------------------------------------------------------------------
# Series models


def sensor_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 24) -> DataFrame:
    """Autocorrelation of each sensor's series at lags 1..max_lag readings.

    Positions come from distributed dense numbering; each reading is paired
    with the one ``lag`` positions later by an equi-join on (id, position).
    """
    s = usable_series(spark, data_dir).select("id", "timestamp", "value")
    num = dense_number(s, ["timestamp"], "i", group_cols=["id"])
    st = num.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"))
    c = num.join(st, "id").withColumn("d", F.col("value") - F.col("m"))
    var = c.groupBy("id").agg((F.sum(F.col("d") * F.col("d")) / F.first("n")).alias("var"))
    lagged = c.select("id", "i", "d", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"))
    later = c.select("id", F.col("i").alias("j"), F.col("d").alias("d2"))
    pairs = lagged.join(later, (lagged["id"] == later["id"]) & (later["j"] == lagged["i"] + lagged["lag"]))
    sums = pairs.groupBy(lagged["id"].alias("id"), "lag").agg(F.sum(F.col("d") * F.col("d2")).alias("s"))
    j = sums.join(st, "id").join(var, "id").filter((F.col("lag") < F.col("n")) & (F.col("var") > 0))
    return j.select("id", F.col("lag").cast("int"), (F.col("s") / ((F.col("n") - F.col("lag")) * F.col("var"))).alias("acf"))


def sensor_forecast_linear(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Each sensor's least-squares trend over reading positions, extended ``horizon`` steps."""
    s = usable_series(spark, data_dir).select("id", "timestamp", "value")
    num = dense_number(s, ["timestamp"], "i", group_cols=["id"], start=0)
    fit = num.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("value", "i").alias("slope"),
        F.regr_intercept("value", "i").alias("intercept"),
    ).filter(F.col("n") >= 2)
    steps = fit.select("id", "n", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    pos = F.col("n") - 1 + F.col("step")
    return steps.select("id", F.col("step").cast("int"), pos.cast("bigint").alias("position"),
                        (F.col("slope") * pos + F.col("intercept")).alias("forecast"), "slope", "intercept")


def sensor_decompose(spark: SparkSession, data_dir: str, half_window: int = 12) -> DataFrame:
    """Moving-average trend, first-harmonic daily season and residual per sensor.

    Trend: centred mean of up to 2 * half_window + 1 readings present (no
    zero padding at the ends).  Season: least-squares fit of the detrended
    values on cos and sin of the time of day, solved per sensor from
    aggregated sums (a 2 x 2 system in closed form).
    """
    s = usable_series(spark, data_dir).select("id", "timestamp", "value")
    s = row_chunks(s, "id", "timestamp", before=half_window, after=half_window)
    w = Window.partitionBy("id", "__chunk").orderBy("timestamp").rowsBetween(-half_window, half_window)
    t = s.withColumn("trend", F.avg("value").over(w)).filter(~F.col("__ctx")).drop("__ctx", "__chunk")
    t = t.withColumn("r", F.col("value") - F.col("trend"))
    ang = 2 * np.pi * (F.unix_seconds("timestamp") % 86400) / 86400.0
    t = t.withColumn("c", F.cos(ang)).withColumn("sn", F.sin(ang))
    sums = t.groupBy("id").agg(
        F.sum(F.col("c") * F.col("c")).alias("cc"), F.sum(F.col("sn") * F.col("sn")).alias("ss"),
        F.sum(F.col("c") * F.col("sn")).alias("cs"), F.sum(F.col("r") * F.col("c")).alias("rc"),
        F.sum(F.col("r") * F.col("sn")).alias("rs"),
    )
    det = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    coef = sums.select(
        "id",
        F.when(det != 0, (F.col("rc") * F.col("ss") - F.col("rs") * F.col("cs")) / det).otherwise(0.0).alias("a"),
        F.when(det != 0, (F.col("rs") * F.col("cc") - F.col("rc") * F.col("cs")) / det).otherwise(0.0).alias("b"),
    )
    j = t.join(coef, "id")
    season = F.col("a") * F.col("c") + F.col("b") * F.col("sn")
    return j.select("id", "timestamp", "value", "trend", season.alias("season"),
                    (F.col("value") - F.col("trend") - season).alias("residual"))


EWMA_SCHEMA = "id string, timestamp timestamp, value double, ewma double"


def _ewma_group(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp")
        out = pdf["value"].ewm(alpha=alpha, adjust=False).mean()
        return pdf.assign(ewma=out.to_numpy())[["id", "timestamp", "value", "ewma"]]

    return run


def sensor_ewma(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted mean of each series (s_1 = x_1); the last value is the
    flat forecast.  A sequential recurrence, run per sensor with pandas."""
    ship_package(spark)
    s = usable_series(spark, data_dir).select("id", "timestamp", "value")
    return s.groupBy("id").applyInPandas(_ewma_group(alpha), EWMA_SCHEMA)


HW_SCHEMA = "id string, step int, forecast double, level double, trend double"


def _holt_winters_group(season: int, horizon: int, alpha: float, beta: float, gamma: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("timestamp")["value"].to_numpy(dtype=float)
        sid = pdf["id"].iloc[0]
        if len(x) < 2 * season:
            return pd.DataFrame(columns=["id", "step", "forecast", "level", "trend"])
        level = x[:season].mean()
        trend = (x[season:2 * season].mean() - x[:season].mean()) / season
        seas = list(x[:season] - level)
        for i in range(season, len(x)):
            prev_level = level
            level = alpha * (x[i] - seas[i - season]) + (1 - alpha) * (level + trend)
            trend = beta * (level - prev_level) + (1 - beta) * trend
            seas.append(gamma * (x[i] - level) + (1 - gamma) * seas[i - season])
        n = len(x)
        rows = [(sid, h, level + h * trend + seas[n - season + (h - 1) % season], level, trend)
                for h in range(1, horizon + 1)]
        return pd.DataFrame(rows, columns=["id", "step", "forecast", "level", "trend"])

    return run


def sensor_holt_winters(spark: SparkSession, data_dir: str, season: int = 24, horizon: int = 24,
                        alpha: float = 0.2, beta: float = 0.1, gamma: float = 0.1) -> DataFrame:
    """Additive Holt-Winters forecast per sensor (season in readings).

    Seasonal index for step h reads slot n - L + ((h - 1) mod L).
    """
    ship_package(spark)
    s = usable_series(spark, data_dir).select("id", "timestamp", "value")
    return s.groupBy("id").applyInPandas(_holt_winters_group(season, horizon, alpha, beta, gamma), HW_SCHEMA)


def sensor_rolling_covariance(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """How the means of two paired sensors vary together over the last ``periods`` quarters of an hour that both have."""
    means = usable_series(spark, data_dir).groupBy("id", F.window("timestamp", "15 minutes").start.alias("period_start")).agg(F.avg("value").alias("mean"))
    shared = table(spark, data_dir, "sensor_pairs")
    for side, on in (("x", ["sensor_x"]), ("y", ["sensor_y", "period_start"])):
        shared = shared.join(means.select(F.col("id").alias(f"sensor_{side}"), "period_start", F.col("mean").alias(f"mean_{side}")), on)
    by_time = Window.partitionBy("pair_id").orderBy("period_start")
    covariance = F.covar_pop("mean_x", "mean_y").over(by_time.rowsBetween(1 - periods, 0))
    return shared.select(
        "pair_id", "period_start", "mean_x", "mean_y", F.when(F.row_number().over(by_time) >= periods, covariance).alias("covariance")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_SERIES = """
s AS (SELECT DISTINCT ON (id, "timestamp") * FROM sensor_readings WHERE "timestamp" IS NOT NULL
      ORDER BY id, "timestamp", received_at),
u AS (SELECT * FROM s WHERE value IS NOT NULL AND NOT isnan(value))"""

_V = "CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END"

SENSOR_RESAMPLE_SQL = f"""
WITH {_SERIES}
SELECT id, time_bucket(INTERVAL 15 MINUTES, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       count(*) AS readings, avg({_V}) AS avg_value, min({_V}) AS min_value, max({_V}) AS max_value
FROM s GROUP BY ALL
"""

SENSOR_MISSING_PERIODS_SQL = """
WITH h AS (SELECT DISTINCT id, date_trunc('hour', "timestamp") AS hour FROM sensor_readings WHERE "timestamp" IS NOT NULL),
g AS (SELECT id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY id)
SELECT id, hour AS missing_hour FROM g ANTI JOIN h USING (id, hour)
"""

SENSOR_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, "timestamp" FROM sensor_readings WHERE "timestamp" IS NOT NULL),
n AS (SELECT id, "timestamp" AS gap_start, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS gap_end FROM d)
SELECT id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 60e6 AS gap_minutes FROM n
WHERE epoch_us(gap_end - gap_start) > 3600000000
"""

SENSOR_FILL_FORWARD_SQL = f"""
WITH {_SERIES},
f AS (SELECT id, "timestamp", value,
        last_value({_V} IGNORE NULLS) OVER (PARTITION BY id ORDER BY "timestamp"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_filled FROM s)
SELECT *, ({_V}) IS NULL AND value_filled IS NOT NULL AS filled FROM f
"""

SENSOR_PERIOD_CHANGE_SQL = f"""
WITH {_SERIES},
d AS (SELECT id, CAST("timestamp" AS DATE) AS day, avg(value) AS daily_mean FROM u GROUP BY ALL),
l AS (SELECT *, lag(daily_mean) OVER (PARTITION BY id ORDER BY day) AS prev_mean FROM d)
SELECT id, day, daily_mean, prev_mean, daily_mean - prev_mean AS change,
       CASE WHEN prev_mean <> 0 THEN 100 * (daily_mean - prev_mean) / prev_mean END AS pct_change FROM l
"""

SENSOR_OHLC_SQL = f"""
WITH {_SERIES}
SELECT id, date_trunc('hour', "timestamp") AS hour_start, arg_min(value, "timestamp") AS open, max(value) AS high,
       min(value) AS low, arg_max(value, "timestamp") AS close, count(*) AS readings,
       CASE WHEN arg_min(value, "timestamp") <> 0
            THEN 100 * (max(value) - min(value)) / arg_min(value, "timestamp") END AS range_pct
FROM u GROUP BY ALL
"""

SENSOR_SEASONAL_PROFILE_SQL = f"""
WITH {_SERIES}
SELECT id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*) AS readings, avg(value) AS mean_value,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90
FROM u GROUP BY ALL
"""

SENSOR_PROFILE_HOURLY_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(DISTINCT id) AS sensors, avg({_V}) AS mean_value, min({_V}) AS min_value, max({_V}) AS max_value,
       (count(*) FILTER (WHERE value IS NULL) + count(*) FILTER (WHERE isnan(value))) / count(*) AS null_share
FROM sensor_readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

SENSOR_ROLLING_ZSCORE_SQL = f"""
WITH {_SERIES},
w AS (SELECT id, "timestamp", value, avg(value) OVER r AS m, stddev_pop(value) OVER r AS sd, count(*) OVER r AS c
      FROM u WINDOW r AS (PARTITION BY id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)),
z AS (SELECT id, "timestamp", value, CASE WHEN c = 24 AND sd > 0 THEN (value - m) / sd ELSE 0.0 END AS zscore FROM w)
SELECT *, abs(zscore) > 3 AS outlier FROM z
"""

SENSOR_ROLLING_MEDIAN_SQL = f"""
WITH {_SERIES}
SELECT id, "timestamp", value, quantile_cont(value, 0.5) OVER r AS rolling_median,
       quantile_cont(value, 0.9) OVER r AS rolling_p90, max(value) OVER r - min(value) OVER r AS rolling_range
FROM u WINDOW r AS (PARTITION BY id ORDER BY "timestamp" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

SENSOR_OUTLIERS_ZSCORE_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE value IS NOT NULL AND NOT isnan(value)),
st AS (SELECT id, avg(value) AS mean, stddev_samp(value) AS sd FROM r GROUP BY id)
SELECT r.id, r."timestamp", r.received_at, r.value, st.mean, st.sd, (r.value - st.mean) / st.sd AS zscore
FROM r JOIN st USING (id) WHERE st.sd > 0 AND abs(r.value - st.mean) > 2 * st.sd
"""

SENSOR_ROBUST_STATS_SQL = """
WITH r AS (SELECT id, value FROM sensor_readings WHERE value IS NOT NULL AND NOT isnan(value)),
k AS (SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY value) AS rn, count(*) OVER (PARTITION BY id) AS n FROM r),
t AS (SELECT id, avg(value) AS trimmed_mean FROM k WHERE rn > floor(0.1 * n) AND rn <= n - floor(0.1 * n) GROUP BY id),
st AS (SELECT id, count(*) AS n, avg(value) AS mean, max(value) - min(value) AS value_range,
              quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, quantile_cont(value, 0.5) AS med
       FROM r GROUP BY id)
SELECT id, n, trimmed_mean, value_range, iqr, CASE WHEN med <> 0 THEN (mean - med) / med END AS skew_ratio
FROM st LEFT JOIN t USING (id)
"""

SENSOR_FRESHNESS_SQL = """
WITH l AS (SELECT id, max(received_at) AS last_received, count(*) AS record_count FROM sensor_readings GROUP BY id),
h AS (SELECT *, CAST(trunc(epoch_us(TIMESTAMPTZ '2022-04-01 00:00:00+00' - last_received) / 3600e6) AS BIGINT)
        AS hours_since FROM l)
SELECT *, CASE WHEN hours_since > 24 THEN 'STALE' WHEN hours_since > 12 THEN 'AGING' ELSE 'FRESH' END AS status FROM h
"""

SENSOR_RETENTION_SQL = """
SELECT * FROM sensor_readings WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2022-03-11 00:00:00+00'
"""

SENSOR_AUTOCORRELATION_SQL = f"""
WITH {_SERIES},
x AS (SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY "timestamp") AS i,
             count(*) OVER (PARTITION BY id) AS n, avg(value) OVER (PARTITION BY id) AS m FROM u),
v AS (SELECT id, sum((value - m) * (value - m)) / any_value(n) AS var, any_value(n) AS n FROM x GROUP BY id),
p AS (SELECT a.id, k.lag, sum((a.value - a.m) * (b.value - b.m)) AS s
      FROM x a, range(1, 25) k(lag), x b WHERE b.id = a.id AND b.i = a.i + k.lag GROUP BY a.id, k.lag)
SELECT p.id, CAST(p.lag AS INTEGER) AS lag, p.s / ((v.n - p.lag) * v.var) AS acf
FROM p JOIN v USING (id) WHERE p.lag < v.n AND v.var > 0
"""

SENSOR_FORECAST_LINEAR_SQL = f"""
WITH {_SERIES},
x AS (SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY "timestamp") - 1 AS i FROM u),
f AS (SELECT id, count(*) AS n, regr_slope(value, i) AS slope, regr_intercept(value, i) AS intercept
      FROM x GROUP BY id HAVING count(*) >= 2)
SELECT id, CAST(h.step AS INTEGER) AS step, n - 1 + h.step AS position, slope * (n - 1 + h.step) + intercept AS forecast,
       slope, intercept
FROM f, range(1, 25) h(step)
"""

SENSOR_THRESHOLD_ANOMALIES_SQL = f"""
WITH {_SERIES},
p AS (SELECT id, "timestamp", value, ({_V}) AS uv,
        last_value(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN {{'t': "timestamp", 'v': value}} END IGNORE NULLS)
          OVER (PARTITION BY id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pr
      FROM s),
r AS (SELECT *, abs(uv - pr.v) / (epoch_us("timestamp" - pr.t) / 1e6) AS rate FROM p)
SELECT id, "timestamp", value, 'missing' AS detector, 'error' AS severity, CAST(NULL AS DOUBLE) AS measure
FROM r WHERE uv IS NULL
UNION ALL
SELECT id, "timestamp", value, 'range', 'critical', value FROM r WHERE uv < -20 OR uv > 80
UNION ALL
SELECT id, "timestamp", value, 'rate', 'critical', rate FROM r WHERE uv IS NOT NULL AND pr IS NOT NULL AND rate > 0.05
"""

SENSOR_RATE_ALERTS_SQL = f"""
WITH {_SERIES},
p AS (SELECT id, "timestamp", value, lag("timestamp") OVER w AS previous_timestamp, lag(value) OVER w AS previous_value
      FROM u WINDOW w AS (PARTITION BY id ORDER BY "timestamp")),
r AS (SELECT *, abs(value - previous_value) / (epoch_us("timestamp" - previous_timestamp) / 1e6) AS rate
      FROM p WHERE previous_timestamp IS NOT NULL)
SELECT id, "timestamp", previous_timestamp, value, previous_value, rate,
       CASE WHEN rate < 0.00001 THEN 'error' ELSE 'critical' END AS severity FROM r
WHERE rate < 0.00001 OR rate > 0.05
"""

SENSOR_INTERPOLATE_SQL = f"""
WITH {_SERIES},
k AS (SELECT id, "timestamp", value,
        CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN {{'t': "timestamp", 'v': value}} END AS known FROM s),
n AS (SELECT *, last_value(known IGNORE NULLS) OVER (PARTITION BY id ORDER BY "timestamp"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
               first_value(known IGNORE NULLS) OVER (PARTITION BY id ORDER BY "timestamp"
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nx FROM k)
SELECT id, "timestamp", value,
  CASE WHEN known IS NOT NULL THEN value
       WHEN p IS NOT NULL AND nx IS NOT NULL
       THEN p.v + (nx.v - p.v) * (epoch_us("timestamp" - p.t) / epoch_us(nx.t - p.t)) END AS value_interpolated
FROM n
"""

SENSOR_EWMA_SQL = f"""
WITH RECURSIVE {_SERIES},
x AS (SELECT id, "timestamp", value, row_number() OVER (PARTITION BY id ORDER BY "timestamp") AS i FROM u),
r(id, i, "timestamp", value, ewma) AS (
  SELECT id, i, "timestamp", value, value FROM x WHERE i = 1
  UNION ALL
  SELECT x.id, x.i, x."timestamp", x.value, 0.2 * x.value + 0.8 * r.ewma FROM r JOIN x ON x.id = r.id AND x.i = r.i + 1)
SELECT id, "timestamp", value, ewma FROM r
"""

SENSOR_UPSAMPLE_SQL = f"""
WITH {_SERIES},
r AS (SELECT id, time_bucket(INTERVAL 15 MINUTES, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
             count(*) AS readings, avg({_V}) AS avg_value, min({_V}) AS min_value, max({_V}) AS max_value
      FROM s GROUP BY ALL),
g AS (SELECT id, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 15 MINUTES)) AS bucket_start
      FROM r GROUP BY id)
SELECT g.id, g.bucket_start, coalesce(r.readings, 0) AS readings, r.avg_value, r.min_value, r.max_value
FROM g LEFT JOIN r USING (id, bucket_start)
"""

SENSOR_ROLLING_COVARIANCE_SQL = f"""
WITH {_SERIES},
m AS (SELECT id, time_bucket(INTERVAL 15 MINUTES, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS period_start, avg(value) AS mean FROM u GROUP BY ALL)
SELECT pair_id, x.period_start, x.mean AS mean_x, y.mean AS mean_y,
       CASE WHEN row_number() OVER w >= 30 THEN covar_pop(x.mean, y.mean) OVER (w ROWS 29 PRECEDING) END AS covariance
FROM sensor_pairs JOIN m x ON x.id = sensor_x JOIN m y ON y.id = sensor_y AND y.period_start = x.period_start
WINDOW w AS (PARTITION BY pair_id ORDER BY x.period_start)
"""
