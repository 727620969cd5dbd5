"""A model of high blood pressure, and how well it predicts the records that came after it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.risk import fit_logistic, probability, ranking_quality
from loomwork.session import work_dir
from loomwork.sources.tables import table

FEATURES = ["BMI", "Age", "Education", "income"]


def health_risk_monitor(spark: SparkSession, data_dir: str, since: str = "2022-05-01", root: str | None = None) -> DataFrame:
    """Weekly records from ``since`` on: the actual and predicted share of high blood pressure, and the ranking's quality.

    Records before ``since`` train the model.  Every prediction is stored under ``root`` with the
    version of its model, the date and what proved true, and the report is made from these rows.
    """
    finite = " AND ".join(f"abs(CAST({c} AS DOUBLE)) < double('Infinity')" for c in FEATURES)
    records = table(spark, data_dir, "health_records").where(f"date IS NOT NULL AND HighBP IN (0, 1) AND {finite}").select("date", "HighBP", *FEATURES)
    model = fit_logistic(records.where(F.col("date") < F.lit(since).cast("date")), FEATURES, "HighBP")
    version = uuid.uuid4().hex
    path = f"{root or work_dir(spark, 'health_risk_monitor')}/predictions"
    records.where(F.col("date") >= F.lit(since).cast("date")).select(
        F.lit(version).alias("model_version"), "date", probability(model, FEATURES).alias("predicted"), F.col("HighBP").alias("actual")
    ).write.mode("append").parquet(path)
    stored = spark.read.parquet(path).where(F.col("model_version") == version).withColumn("week_start", F.to_date(F.date_trunc("week", "date")))
    weeks = stored.groupBy("week_start").agg(F.count("*").alias("records"), F.avg("actual").alias("actual_rate"), F.avg("predicted").alias("predicted_rate"))
    return weeks.join(ranking_quality(stored, "week_start", "predicted", "actual"), "week_start")
