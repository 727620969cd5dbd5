"""Health record jobs: weekly CSV drops to labelled cohorts and feature tables.

Measures: HighCholest (codes 0-2), HighBP (0/1), BMI, Age, Education and
income.  Every measure can be NULL; codes and values can be out of range.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from loomwork.functions.columns import age_group, cholesterol_group
from loomwork.operators import features as FT
from loomwork.operators import quality as Q
from loomwork.sources.files import load_checked_files
from loomwork.session import work_dir
from loomwork.sources.tables import table

MEASURES = ["HighCholest", "HighBP", "BMI", "Age", "Education", "income"]
RECORD_COLUMNS = ["ID", "PII", "date", *MEASURES]
FILE_COLUMNS = ["file_name", "file_modification_time"]

HEALTH_SCHEMA = (
    "ID bigint, PII string, date date, HighCholest int, HighBP double, BMI double, Age double, "
    "Education double, income int, file_name string, file_modification_time timestamp"
)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "health_records")


def silver(bronze: DataFrame) -> DataFrame:
    """Bronze rows without file columns, with the cholesterol and age labels."""
    keep = [c for c in bronze.columns if c not in (*FILE_COLUMNS, "processing_time")]
    return bronze.select(
        *keep,
        cholesterol_group("HighCholest").alias("HighCholest_Group"),
        age_group("Age").alias("Age_Group"),
    )


def cohort_counts(silver_df: DataFrame) -> DataFrame:
    return silver_df.groupBy("HighCholest_Group", "Age_Group").agg(F.count(F.lit(1)).alias("Total"))


def run_health_pipeline(spark: SparkSession, landing: str, root: str) -> dict:
    """CSV drops to bronze, labelled silver, and cohort counts.

    A NULL PII or date among new rows leaves all tables as they were.  Silver must keep every
    bronze row.
    """
    rules = [
        Q.Rule("valid_pii", F.col("PII").isNotNull(), Q.FAIL),
        Q.Rule("valid_date", F.col("date").isNotNull(), Q.FAIL),
    ]
    load_checked_files(spark, landing, "csv", HEALTH_SCHEMA, root, silver, rules, header=True)
    bronze_path, silver_path, gold_path = (os.path.join(root, layer) for layer in ("bronze", "silver", "gold"))
    rows, silver_rows = (spark.read.parquet(path).count() for path in (bronze_path, silver_path))
    if silver_rows != rows:
        raise Q.ExpectationFailed(f"silver has {silver_rows} rows, bronze {rows}")
    cohort_counts(spark.read.parquet(silver_path)).write.mode("overwrite").parquet(gold_path)
    return {"bronze": bronze_path, "silver": silver_path, "gold": gold_path, "rows": rows}


def health_layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records against the labelled silver layer as written, by counts and multiset differences."""
    raw = records(spark, data_dir)
    path = f"{work_dir(spark, 'health_layer_reconcile')}/silver"
    silver(raw).write.parquet(path)
    return Q.reconcile(raw, spark.read.parquet(path), RECORD_COLUMNS)


def health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, completeness, range, mean and deviation per measure."""
    return Q.profile(records(spark, data_dir), MEASURES)


def table_expectations(spark: SparkSession, data_dir: str, max_missing: float = 0.05) -> DataFrame:
    """Share of missing values per column against a table-level limit."""
    return Q.missing_shares(records(spark, data_dir), RECORD_COLUMNS, max_missing)


def health_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI and Age scaled by min-max, population z-score and robust scaling."""
    df = records(spark, data_dir)
    bmi = FT.scale_expressions("BMI", FT.column_stats(df, "BMI"))
    age = FT.scale_expressions("Age", FT.column_stats(df, "Age"))
    return df.select(
        "ID", bmi["minmax"].alias("bmi_minmax"), bmi["z"].alias("bmi_z"), bmi["robust"].alias("bmi_robust"),
        age["minmax"].alias("age_minmax"), age["z"].alias("age_z"), age["robust"].alias("age_robust"),
    )


def bmi_category(c: str = "BMI"):
    x = F.col(c)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(x < 18.5, "underweight")
        .when(x < 25, "normal")
        .when(x < 30, "overweight")
        .otherwise("obese")
    )


def health_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI binned by clinical edges, ten equal widths and quartiles."""
    df = records(spark, data_dir)
    s = FT.column_stats(df, "BMI")
    quartiles = [s["p25"], s["median"], s["p75"]]
    q = FT.edge_bin("BMI", quartiles) if s["p25"] is not None else F.lit(None).cast("int")
    return df.select(
        "ID", "BMI", bmi_category().alias("bmi_category"),
        FT.width_bin("BMI", s["min"], s["max"], 10).alias("bmi_width_bin"), q.alias("bmi_quartile"),
    )


def health_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI from its cholesterol group's median, income from the mode, Age from the mean."""
    df = records(spark, data_dir)
    s = FT.stats_row(df, {"bmi_median": F.percentile("BMI", 0.5), "age_mean": F.avg("Age")})
    income_mode = FT.mode_of(df, "income")
    group_median = df.filter(F.col("HighCholest").isNotNull()).groupBy("HighCholest").agg(
        F.percentile("BMI", 0.5).alias("__gm")
    )
    j = df.join(group_median, "HighCholest", "left")
    return j.select(
        "ID", "HighCholest",
        F.coalesce("BMI", "__gm", FT.lit_or_null(s["bmi_median"])).alias("BMI"),
        F.coalesce(F.col("income"), F.lit(income_mode).cast("int")).alias("income"),
        F.coalesce("Age", FT.lit_or_null(s["age_mean"])).alias("Age"),
    )


def health_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI clipped to its 5th and 95th percentiles."""
    df = records(spark, data_dir)
    s = FT.stats_row(df, {"p5": F.percentile("BMI", 0.05), "p95": F.percentile("BMI", 0.95)})
    clipped = F.least(F.greatest(F.col("BMI"), FT.lit_or_null(s["p5"])), FT.lit_or_null(s["p95"]))
    return df.select("ID", "BMI", F.when(F.col("BMI").isNotNull(), clipped).alias("bmi_winsorized"))


def health_bmi_outliers_iqr(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Records whose BMI lies strictly outside the interquartile-range fences."""
    df = records(spark, data_dir)
    s = FT.stats_row(df, {"q1": F.percentile("BMI", 0.25), "q3": F.percentile("BMI", 0.75)})
    if s["q1"] is None:
        return df.limit(0).select("ID", "BMI", F.lit(None).cast("double").alias("lower_fence"),
                                  F.lit(None).cast("double").alias("upper_fence"))
    iqr = s["q3"] - s["q1"]
    lo, hi = s["q1"] - k * iqr, s["q3"] + k * iqr
    return df.filter((F.col("BMI") < lo) | (F.col("BMI") > hi)).select(
        "ID", "BMI", F.lit(float(lo)).alias("lower_fence"), F.lit(float(hi)).alias("upper_fence")
    )


def health_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlations of every pair of measures."""
    return FT.pairwise_correlations(records(spark, data_dir), MEASURES)


def health_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance-scaled distance of each complete record from the mean of BMI, Age, income."""
    return FT.mahalanobis(records(spark, data_dir), ["BMI", "Age", "income"]).select("ID", "distance")


# Box-Cox exponents tried: -2.0 to 2.0 in steps of 0.1.
BOXCOX_GRID = [round(-2.0 + 0.1 * i, 1) for i in range(41)]


def health_power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI Box-Cox transformed with the most likely exponent on the grid."""
    df = records(spark, data_dir)
    lam = FT.boxcox_lambda(df, "BMI", BOXCOX_GRID)
    return df.select("ID", "BMI", FT.lit_or_null(lam).alias("lambda"), FT.boxcox("BMI", lam).alias("bmi_boxcox"))


def _age_group_known(c: str = "Age"):
    """Age bands for chi-square: NULL ages have no band; negative ages are 'Unknown'."""
    return F.when(F.col(c).isNotNull(), age_group(c))


def health_chi_square(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    """Categorical features ranked by chi-square against high blood pressure."""
    df = records(spark, data_dir)
    feats = {
        "HighCholest": F.col("HighCholest"),
        "Education": F.col("Education"),
        "income": F.col("income"),
        "Age_Group": _age_group_known(),
    }
    scores = FT.chi_square_scores(df, "HighBP", feats)
    w = Window.orderBy(F.col("chi2").desc(), F.col("feature"))
    ranked = scores.withColumn("feature_rank", F.row_number().over(w))
    return ranked.select("feature", "chi2", "dof", "feature_rank", (F.col("feature_rank") <= top).alias("selected"))


def health_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's BMI against its (record year, age band) cohort mean."""
    df = records(spark, data_dir).select(
        "ID", "BMI", F.year("date").alias("cohort_year"), age_group("Age").alias("Age_Group")
    )
    cohorts = df.groupBy("cohort_year", "Age_Group").agg(
        F.avg("BMI").alias("cohort_mean"), F.count(F.lit(1)).alias("cohort_size")
    ).withColumnRenamed("cohort_year", "__y").withColumnRenamed("Age_Group", "__g")
    j = df.join(cohorts, df["cohort_year"].eqNullSafe(F.col("__y")) & (df["Age_Group"] == F.col("__g")))
    return j.select(
        "ID", "cohort_year", "Age_Group", "BMI", "cohort_mean", "cohort_size",
        (F.col("BMI") - F.col("cohort_mean")).alias("bmi_vs_cohort"),
    )


def health_drift(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Population stability index of June against January for four measures."""
    df = records(spark, data_dir)
    base = df.filter((F.col("date") >= "2022-01-01") & (F.col("date") < "2022-02-01"))
    cur = df.filter((F.col("date") >= "2022-06-01") & (F.col("date") < "2022-07-01"))
    psi = FT.psi_by_column(base, cur, ["BMI", "Age", "HighCholest", "income"])
    return psi.select("column_name", "psi", (F.col("psi") > threshold).alias("drifted"))


def health_knn_impute(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Missing BMI filled with the mean BMI of the k nearest complete records on
    (Age, Education, income), ties at the k-th distance included."""
    cols = ["Age", "Education", "income"]
    df = records(spark, data_dir)
    known = F.col("Age").isNotNull() & F.col("Education").isNotNull() & F.col("income").isNotNull()
    donors = df.filter(known & F.col("BMI").isNotNull())
    targets = df.filter(known & F.col("BMI").isNull()).withColumn("__tid", F.monotonically_increasing_id())
    targets = targets.checkpoint(eager=True)
    filled = FT.knn_impute_mean(targets, donors, cols, "BMI", k)
    return targets.join(filled, "__tid").select(
        "ID", "Age", "Education", "income", F.col("imputed").alias("bmi_imputed"), "donors"
    )


def health_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the centred measures BMI, Age, Education, income."""
    comps = FT.principal_components(records(spark, data_dir), ["BMI", "Age", "Education", "income"])
    return spark.createDataFrame(
        comps, "component int, explained_variance double, explained_ratio double, loadings array<double>"
    )


def health_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Complete records grouped into k clusters of BMI, Age and income (k-means)."""
    cols = ["BMI", "Age", "income"]
    df = records(spark, data_dir).filter(F.col("BMI").isNotNull() & F.col("Age").isNotNull()
                                        & F.col("income").isNotNull())
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("ID", *cols, F.col("cluster").cast("int"))


def health_impute_regression(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Missing BMI, Age and income imputed by repeated regression on the other two.

    Start from the column means; each round refits each column on the
    others (least squares without intercept, from one aggregation of the
    cross products) over the rows where it was observed and replaces the values
    that were missing.
    Each round is checkpointed to keep the plan short.
    """
    cols = ["BMI", "Age", "income"]
    df = records(spark, data_dir).select("ID", *[F.col(c).cast("double").alias(c) for c in cols])
    means = FT.stats_row(df, {c: F.avg(c) for c in cols})
    work = df.select(
        "ID", *[F.col(c).isNull().alias(f"__miss_{c}") for c in cols],
        *[F.coalesce(F.col(c), FT.lit_or_null(means[c])).alias(c) for c in cols],
    )
    for _ in range(rounds):
        for target in cols:
            others = [c for c in cols if c != target]
            observed = ~F.col(f"__miss_{target}")
            aggs = {f"xx{i}{j}": F.sum(F.when(observed, F.col(a) * F.col(b))) for i, a in enumerate(others)
                    for j, b in enumerate(others)}
            aggs.update({f"xy{i}": F.sum(F.when(observed, F.col(a) * F.col(target))) for i, a in enumerate(others)})
            s = FT.stats_row(work, aggs)
            xtx = [[s[f"xx{i}{j}"] or 0.0 for j in range(2)] for i in range(2)]
            xty = [s[f"xy{i}"] or 0.0 for i in range(2)]
            try:
                beta = np.linalg.solve(np.array(xtx), np.array(xty))
            except np.linalg.LinAlgError:
                continue
            pred = F.lit(float(beta[0])) * F.col(others[0]) + F.lit(float(beta[1])) * F.col(others[1])
            work = work.withColumn(target, F.when(F.col(f"__miss_{target}"), pred).otherwise(F.col(target)))
        work = work.checkpoint(eager=True)
    return work.select("ID", *cols, *[F.col(f"__miss_{c}").alias(f"{c.lower()}_imputed") for c in cols])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_AGE_GROUP = """CASE WHEN Age IS NULL OR Age < 0 THEN 'Unknown' WHEN Age < 10 THEN '0-9' WHEN Age < 20 THEN '10-19'
  WHEN Age < 30 THEN '20-29' WHEN Age < 40 THEN '30-39' WHEN Age < 50 THEN '40-49' ELSE '50+' END"""

HEALTH_LAYER_RECONCILE_SQL = """
SELECT count(*) AS source_rows, count(*) AS target_rows, CAST(0 AS BIGINT) AS missing_in_target,
       CAST(0 AS BIGINT) AS extra_in_target, true AS matched FROM health_records
"""

HEALTH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(DISTINCT {c}) AS distinct_count, 1 - (count(*) - count({c})) / count(*) AS completeness,
       CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value,
       avg({c}) AS mean_value, stddev_samp({c}) AS stddev_value FROM health_records"""
    for c in MEASURES
)

TABLE_EXPECTATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (count(*) - count({c})) / count(*) AS missing_share,
       (count(*) - count({c})) / count(*) <= 0.05 AS passed FROM health_records"""
    for c in RECORD_COLUMNS
)

HEALTH_SCALING_SQL = """
WITH s AS (SELECT min(BMI) bmin, max(BMI) bmax, avg(BMI) bmean, stddev_pop(BMI) bsd, quantile_cont(BMI, 0.5) bmed,
                  quantile_cont(BMI, 0.75) - quantile_cont(BMI, 0.25) biqr,
                  min(Age) amin, max(Age) amax, avg(Age) amean, stddev_pop(Age) asd, quantile_cont(Age, 0.5) amed,
                  quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25) aiqr FROM health_records)
SELECT ID, (BMI - bmin) / nullif(bmax - bmin, 0) AS bmi_minmax, (BMI - bmean) / nullif(bsd, 0) AS bmi_z,
       (BMI - bmed) / nullif(biqr, 0) AS bmi_robust, (Age - amin) / nullif(amax - amin, 0) AS age_minmax,
       (Age - amean) / nullif(asd, 0) AS age_z, (Age - amed) / nullif(aiqr, 0) AS age_robust
FROM health_records, s
"""

HEALTH_BINNING_SQL = """
WITH s AS (SELECT min(BMI) lo, max(BMI) hi, quantile_cont(BMI, 0.25) q1, quantile_cont(BMI, 0.5) q2,
                  quantile_cont(BMI, 0.75) q3 FROM health_records)
SELECT ID, BMI,
  CASE WHEN BMI IS NULL THEN NULL WHEN BMI < 18.5 THEN 'underweight' WHEN BMI < 25 THEN 'normal'
       WHEN BMI < 30 THEN 'overweight' ELSE 'obese' END AS bmi_category,
  CASE WHEN BMI IS NULL THEN NULL WHEN hi = lo THEN 0
       ELSE CAST(least(greatest(floor(10 * (BMI - lo) / (hi - lo)), 0), 9) AS INTEGER) END AS bmi_width_bin,
  CASE WHEN BMI IS NULL THEN NULL WHEN BMI <= q1 THEN 1 WHEN BMI <= q2 THEN 2 WHEN BMI <= q3 THEN 3 ELSE 4 END
    AS bmi_quartile
FROM health_records, s
"""

HEALTH_IMPUTE_SQL = """
WITH g AS (SELECT HighCholest, quantile_cont(BMI, 0.5) gm FROM health_records WHERE HighCholest IS NOT NULL GROUP BY 1),
o AS (SELECT quantile_cont(BMI, 0.5) om, avg(Age) am FROM health_records),
m AS (SELECT income AS mi FROM health_records WHERE income IS NOT NULL GROUP BY income
      ORDER BY count(*) DESC, income LIMIT 1)
SELECT r.ID, r.HighCholest, coalesce(r.BMI, g.gm, o.om) AS BMI, CAST(coalesce(r.income, m.mi) AS INTEGER) AS income,
       coalesce(r.Age, o.am) AS Age
FROM health_records r LEFT JOIN g ON r.HighCholest = g.HighCholest, o, m
"""

HEALTH_WINSORIZE_SQL = """
WITH s AS (SELECT quantile_cont(BMI, 0.05) p5, quantile_cont(BMI, 0.95) p95 FROM health_records)
SELECT ID, BMI, CASE WHEN BMI IS NOT NULL THEN least(greatest(BMI, p5), p95) END AS bmi_winsorized
FROM health_records, s
"""

HEALTH_BMI_OUTLIERS_IQR_SQL = """
WITH s AS (SELECT quantile_cont(BMI, 0.25) q1, quantile_cont(BMI, 0.75) q3 FROM health_records),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM s)
SELECT ID, BMI, lower_fence, upper_fence FROM health_records, f WHERE BMI < lower_fence OR BMI > upper_fence
"""

HEALTH_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
         CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(rx, ry) END AS spearman
       FROM (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
             FROM (SELECT CAST({a} AS DOUBLE) x, CAST({b} AS DOUBLE) y FROM health_records
                   WHERE {a} IS NOT NULL AND {b} IS NOT NULL))"""
    for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]
)

HEALTH_COHORT_COMPARISON_SQL = f"""
WITH r AS (SELECT ID, BMI, CAST(year(date) AS INTEGER) AS cohort_year, {_AGE_GROUP} AS Age_Group FROM health_records),
c AS (SELECT cohort_year, Age_Group, avg(BMI) AS cohort_mean, count(*) AS cohort_size FROM r GROUP BY ALL)
SELECT r.ID, r.cohort_year, r.Age_Group, r.BMI, c.cohort_mean, c.cohort_size, r.BMI - c.cohort_mean AS bmi_vs_cohort
FROM r JOIN c ON r.cohort_year IS NOT DISTINCT FROM c.cohort_year AND r.Age_Group = c.Age_Group
"""

HEALTH_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, psi, psi > 0.2 AS drifted FROM (
      WITH s AS (SELECT min({c}) lo, max({c}) hi FROM health_records WHERE date >= DATE '2022-01-01' AND date < DATE '2022-02-01'),
      v AS (SELECT CASE WHEN date < DATE '2022-02-01' THEN 'b' ELSE 'c' END AS side,
                   CASE WHEN hi = lo THEN 0 ELSE CAST(least(greatest(floor(10 * ({c} - lo) / (hi - lo)), 0), 9) AS INTEGER) END AS bin
            FROM health_records, s WHERE {c} IS NOT NULL AND ((date >= DATE '2022-01-01' AND date < DATE '2022-02-01')
                                                            OR (date >= DATE '2022-06-01' AND date < DATE '2022-07-01'))),
      sh AS (SELECT bin, count(*) FILTER (WHERE side = 'b') / (SELECT count(*) FROM v WHERE side = 'b') AS pb,
                         count(*) FILTER (WHERE side = 'c') / (SELECT count(*) FROM v WHERE side = 'c') AS pc
             FROM range(10) t(bin) LEFT JOIN v USING (bin) GROUP BY bin),
      f AS (SELECT CASE WHEN coalesce(pb, 0) = 0 THEN 0.0001 ELSE pb END AS pb,
                   CASE WHEN coalesce(pc, 0) = 0 THEN 0.0001 ELSE pc END AS pc FROM sh)
      SELECT sum((pc - pb) * ln(pc / pb)) AS psi FROM f)"""
    for c in ["BMI", "Age", "HighCholest", "income"]
)

HEALTH_KNN_IMPUTE_SQL = """
WITH d AS (SELECT Age, Education, income, BMI FROM health_records
           WHERE BMI IS NOT NULL AND Age IS NOT NULL AND Education IS NOT NULL AND income IS NOT NULL),
t AS (SELECT row_number() OVER () AS tid, ID, Age, Education, income FROM health_records
      WHERE BMI IS NULL AND Age IS NOT NULL AND Education IS NOT NULL AND income IS NOT NULL),
p AS (SELECT t.tid, d.BMI, sqrt((t.Age - d.Age) ** 2 + (t.Education - d.Education) ** 2
                               + (CAST(t.income AS DOUBLE) - d.income) ** 2) AS dist FROM t, d),
r AS (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY dist) AS rn, count(*) OVER (PARTITION BY tid) AS n FROM p),
k AS (SELECT tid, dist AS kd FROM r WHERE rn = least(5, n))
SELECT t.ID, t.Age, t.Education, t.income, avg(p.BMI) AS bmi_imputed, count(*) AS donors
FROM t JOIN k USING (tid) JOIN p ON p.tid = t.tid AND p.dist <= k.kd
GROUP BY t.tid, t.ID, t.Age, t.Education, t.income
"""

HEALTH_CHI_SQUARE_SQL = f"""
WITH f AS (
  SELECT 'HighCholest' AS feature, CAST(HighCholest AS VARCHAR) AS value, HighBP AS label FROM health_records
  UNION ALL SELECT 'Education', CAST(Education AS VARCHAR), HighBP FROM health_records
  UNION ALL SELECT 'income', CAST(income AS VARCHAR), HighBP FROM health_records
  UNION ALL SELECT 'Age_Group', CASE WHEN Age IS NOT NULL THEN {_AGE_GROUP} END, HighBP FROM health_records),
c AS (SELECT feature, value, label, count(*) AS o FROM f WHERE value IS NOT NULL AND label IS NOT NULL GROUP BY ALL),
rt AS (SELECT feature, value, sum(o) AS rt FROM c GROUP BY ALL),
ct AS (SELECT feature, label, sum(o) AS ct FROM c GROUP BY ALL),
n AS (SELECT feature, sum(o) AS n FROM c GROUP BY ALL),
g AS (SELECT rt.feature, rt.value, ct.label, rt.rt, ct.ct, n.n FROM rt JOIN ct USING (feature) JOIN n USING (feature)),
x AS (SELECT g.feature, sum(power(coalesce(c.o, 0) - g.rt * g.ct / g.n, 2) / (g.rt * g.ct / g.n)) AS chi2,
             (count(DISTINCT g.value) - 1) * (count(DISTINCT g.label) - 1) AS dof
      FROM g LEFT JOIN c USING (feature, value, label) GROUP BY g.feature)
SELECT feature, chi2, CAST(dof AS BIGINT) AS dof,
       CAST(row_number() OVER (ORDER BY chi2 DESC, feature) AS INTEGER) AS feature_rank,
       row_number() OVER (ORDER BY chi2 DESC, feature) <= 2 AS selected
FROM x
"""

HEALTH_POWER_TRANSFORM_SQL = """
WITH x AS (SELECT BMI AS x FROM health_records WHERE BMI > 0),
g AS (SELECT round(-2.0 + 0.1 * i, 1) AS lam FROM range(41) t(i)),
l AS (SELECT lam, (lam - 1) * sum(ln(x)) - count(*) / 2.0 * ln(var_pop(CASE WHEN lam = 0 THEN ln(x)
                 ELSE (power(x, lam) - 1) / lam END)) AS llf FROM g, x GROUP BY lam),
b AS (SELECT lam FROM l ORDER BY llf DESC, lam LIMIT 1)
SELECT ID, BMI, b.lam AS lambda,
       CASE WHEN BMI > 0 THEN CASE WHEN b.lam = 0 THEN ln(BMI) ELSE (power(BMI, b.lam) - 1) / b.lam END END AS bmi_boxcox
FROM health_records, b
"""
