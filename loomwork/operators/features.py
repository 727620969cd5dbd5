"""Feature preparation and numeric analysis on the cluster.

Statistics are computed in one distributed aggregation whose single result
row (a handful of numbers) is read on the driver and applied back as
literals, so applying them is a narrow, codegen-friendly projection with no
join.  Small matrices (covariances of a few columns) are solved on the
driver with NumPy; nothing row-sized leaves the executors.

Percentiles are exact: Spark's ``percentile`` interpolates linearly at
position q * (n - 1) of the sorted values.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.udfs import vectorized
from loomwork.operators.ordering import dense_number


def stats_row(df: DataFrame, aggs: dict[str, Column]) -> dict:
    """Evaluate named aggregates in one pass and return them as a dict."""
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).first()
    return row.asDict() if row else {k: None for k in aggs}


def lit_or_null(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the divisor is 0 or NULL."""
    return F.when(den != 0, num / den)


def column_stats(df: DataFrame, col: str) -> dict:
    """min, max, mean, population sd, median, p25, p75 of the non-NULL values."""
    c = F.col(col)
    return stats_row(df, {
        "min": F.min(c), "max": F.max(c), "mean": F.avg(c), "sd": F.stddev_pop(c),
        "median": F.percentile(c, 0.5), "p25": F.percentile(c, 0.25), "p75": F.percentile(c, 0.75),
    })


def scale_expressions(col: str, s: dict) -> dict[str, Column]:
    """Min-max, population z-score and robust scaling of a column."""
    x = F.col(col)
    rng = None if s["max"] is None else s["max"] - s["min"]
    iqr = None if s["p75"] is None else s["p75"] - s["p25"]
    return {
        "minmax": safe_ratio(x - lit_or_null(s["min"]), lit_or_null(rng)),
        "z": safe_ratio(x - lit_or_null(s["mean"]), lit_or_null(s["sd"])),
        "robust": safe_ratio(x - lit_or_null(s["median"]), lit_or_null(iqr)),
    }


def width_bin(col: str, lo, hi, bins: int) -> Column:
    """floor(bins * (x - lo) / (hi - lo)) clipped to 0..bins-1; 0 when hi = lo."""
    x = F.col(col)
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    raw = F.floor(F.lit(float(bins)) * (x - F.lit(float(lo))) / F.lit(float(hi - lo)))
    # least/greatest skip NULLs, so keep NULL inputs NULL explicitly.
    return F.when(x.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")


def edge_bin(col: str, edges: list[float]) -> Column:
    """1-based bin by ascending edges; a value equal to an edge goes to the lower bin."""
    x = F.col(col)
    expr = F.when(x.isNull(), F.lit(None))
    for i, e in enumerate(edges):
        expr = expr.when(x <= F.lit(float(e)), F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def mode_of(df: DataFrame, col: str):
    """Most frequent non-NULL value, ties to the least value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    row = counts.agg(F.min_by(col, F.struct(-F.col("__n"), F.col(col))).alias("m")).first()
    return row["m"] if row else None


def average_ranks(df: DataFrame, part: str, value: str, out: str) -> DataFrame:
    """Rank of each distinct value within ``part``, ties sharing their average rank.

    Works on the distinct (part, value) counts, so the ordered window spans
    distinct values, not rows.
    """
    counts = df.groupBy(part, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(part).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("__c").over(w), F.lit(0))
    return counts.select(part, value, (below + (F.col("__c") + 1) / 2.0).alias(out))


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of every column pair, over rows where
    both values are present; NULL for fewer than two rows or a constant side.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    stacked = ", ".join(
        f"'{a}', '{b}', CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE)" for a, b in pairs
    )
    long = df.selectExpr(f"stack({len(pairs)}, {stacked}) AS (col_a, col_b, x, y)").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    ).withColumn("pair", F.concat_ws("|", "col_a", "col_b"))
    rx = average_ranks(long, "pair", "x", "rx")
    ry = average_ranks(long, "pair", "y", "ry")
    ranked = long.join(rx, ["pair", "x"]).join(ry, ["pair", "y"])
    out = ranked.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("pearson"), F.corr("rx", "ry").alias("spearman"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    result = out.select(
        "col_a", "col_b", "n",
        F.when(ok, F.col("pearson")).alias("pearson"), F.when(ok, F.col("spearman")).alias("spearman"),
    )
    # Every pair appears, even with no complete rows.
    all_pairs = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return all_pairs.join(result, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "pearson", "spearman"
    )


def covariance_matrix(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean vector, sample covariance matrix and row count of complete rows."""
    complete = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    aggs = {"n": F.count(F.lit(1))}
    for i, a in enumerate(cols):
        aggs[f"m{i}"] = F.avg(F.col(a).cast("double"))
        for j in range(i, len(cols)):
            aggs[f"c{i}_{j}"] = F.covar_samp(F.col(a).cast("double"), F.col(cols[j]).cast("double"))
    s = stats_row(complete, aggs)
    k = len(cols)
    mu = np.array([s[f"m{i}"] if s[f"m{i}"] is not None else np.nan for i in range(k)], dtype=float)
    cov = np.full((k, k), np.nan)
    for i in range(k):
        for j in range(i, k):
            v = s[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return mu, cov, int(s["n"] or 0)


def mahalanobis(df: DataFrame, cols: list[str], out: str = "distance") -> DataFrame:
    """Covariance-scaled distance of each complete row from the mean.

    The inverse covariance (k x k) enters the projection as literals.  A
    singular covariance gives no rows.
    """
    mu, cov, n = covariance_matrix(df, cols)
    complete = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    if n < 2 or np.isnan(cov).any() or abs(np.linalg.det(cov)) < 1e-12 * max(1.0, np.abs(cov).max() ** len(cols)):
        return complete.limit(0).withColumn(out, F.lit(None).cast("double"))
    inv = np.linalg.inv(cov)
    d = [F.col(c).cast("double") - F.lit(float(mu[i])) for i, c in enumerate(cols)]
    quad = reduce(
        lambda a, b: a + b,
        [d[i] * d[j] * F.lit(float(inv[i, j])) for i in range(len(cols)) for j in range(len(cols))],
    )
    return complete.withColumn(out, F.sqrt(F.greatest(quad, F.lit(0.0))))


def principal_components(df: DataFrame, cols: list[str]) -> list[tuple[int, float, float, list[float]]]:
    """Eigen-decomposition of the sample covariance of complete rows.

    Returns (component, eigenvalue, share of the total, unit loadings signed
    so their largest-magnitude entry is positive), eigenvalues descending.
    """
    _, cov, n = covariance_matrix(df, cols)
    if n < 2 or np.isnan(cov).any():
        return []
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals)
    total = float(vals.sum())
    out = []
    for rank, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((rank, float(vals[idx]), float(vals[idx] / total) if total else None, [float(x) for x in v]))
    return out


def boxcox_lambda(df: DataFrame, col: str, grid: list[float]) -> float | None:
    """Box-Cox exponent with the greatest log-likelihood over ``grid`` (ties to the smaller).

    One aggregation computes sum(ln x), n and the population variance of
    the transformed values for every exponent at once.
    """
    x = F.col(col).cast("double")
    pos = df.filter(x > 0)
    aggs = {"n": F.count(F.lit(1)), "slog": F.sum(F.ln(x))}
    for i, lam in enumerate(grid):
        y = F.ln(x) if lam == 0 else (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)
        aggs[f"v{i}"] = F.var_pop(y)
    s = stats_row(pos, aggs)
    n = s["n"] or 0
    if n == 0:
        return None
    best, best_llf = None, None
    for i, lam in enumerate(grid):
        var = s[f"v{i}"]
        if var is None or var <= 0:
            continue
        llf = (lam - 1) * s["slog"] - n / 2.0 * float(np.log(var))
        if best_llf is None or llf > best_llf:
            best, best_llf = lam, llf
    return best


def boxcox(col: str, lam: float | None) -> Column:
    x = F.col(col).cast("double")
    if lam is None:
        return F.lit(None).cast("double")
    y = F.ln(x) if lam == 0 else (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)
    return F.when(x > 0, y)


def psi_by_column(baseline: DataFrame, current: DataFrame, cols: list[str], bins: int = 10,
                  floor_share: float = 0.0001) -> DataFrame:
    """Population stability index per column over equal-width baseline bins.

    Bins span the baseline minimum to maximum; current values outside fall
    in an end bin.  Empty bins use ``floor_share`` on either side.
    """
    rng = stats_row(baseline, {**{f"lo_{c}": F.min(c) for c in cols}, **{f"hi_{c}": F.max(c) for c in cols}})
    def long(df: DataFrame, side: str) -> DataFrame:
        parts = [
            df.select(F.lit(c).alias("column_name"), width_bin(c, rng[f"lo_{c}"], rng[f"hi_{c}"], bins).alias("bin"))
            .filter(F.col(c).isNotNull())
            for c in cols
        ]
        u = reduce(lambda a, b: a.unionAll(b), parts)
        counts = u.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
        totals = u.groupBy("column_name").agg(F.count(F.lit(1)).alias("t"))
        return counts.join(totals, "column_name").select(
            "column_name", "bin", (F.col("n") / F.col("t")).alias(side)
        )

    spark = baseline.sparkSession
    spine = spark.createDataFrame([(c,) for c in cols], "column_name string").select(
        "column_name", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    j = spine.join(long(baseline, "pb"), ["column_name", "bin"], "left").join(
        long(current, "pc"), ["column_name", "bin"], "left"
    )
    pb = F.when(F.coalesce("pb", F.lit(0.0)) == 0, F.lit(floor_share)).otherwise(F.col("pb"))
    pc = F.when(F.coalesce("pc", F.lit(0.0)) == 0, F.lit(floor_share)).otherwise(F.col("pc"))
    return j.groupBy("column_name").agg(F.sum((pc - pb) * F.ln(pc / pb)).alias("psi"))


def chi_square_scores(df: DataFrame, label: str, features: dict[str, Column]) -> DataFrame:
    """Chi-square statistic and degrees of freedom of each feature against the label."""
    parts = [
        df.select(F.lit(name).alias("feature"), expr.cast("string").alias("value"), F.col(label).alias("label"))
        for name, expr in features.items()
    ]
    u = reduce(lambda a, b: a.unionAll(b), parts).filter(F.col("value").isNotNull() & F.col("label").isNotNull())
    cells = u.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("o"))
    by_f = Window.partitionBy("feature")
    rows = cells.withColumn("rt", F.sum("o").over(Window.partitionBy("feature", "value")))
    rows = rows.withColumn("ct", F.sum("o").over(Window.partitionBy("feature", "label")))
    rows = rows.withColumn("n", F.sum("o").over(by_f))
    # Cells with zero observations contribute expected - 0 terms; add them through the totals.
    values = rows.groupBy("feature", "value").agg(F.first("rt").alias("rt"))
    labels = rows.groupBy("feature", "label").agg(F.first("ct").alias("ct"))
    n = rows.groupBy("feature").agg(F.first("n").alias("n"))
    grid = values.join(labels, "feature").join(n, "feature")
    full = grid.join(cells, ["feature", "value", "label"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    e = F.col("rt") * F.col("ct") / F.col("n")
    return full.groupBy("feature").agg(
        F.sum(F.pow(F.col("o") - e, 2) / e).alias("chi2"),
        ((F.count_distinct("value") - 1) * (F.count_distinct("label") - 1)).cast("bigint").alias("dof"),
    )


def _near_boxes(boxes: list, k: int):
    """The numbers of the boxes that can hold one of the k donors nearest to a point."""
    number, size = (np.array([box[c] for box in boxes]) for c in ("__box", "size"))
    low, high = (np.array([box[c] for box in boxes], dtype=float) for c in ("low", "high"))

    def near(point) -> np.ndarray:
        least = np.sqrt((np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1))
        most = np.sqrt((np.maximum(abs(low - point), abs(high - point)) ** 2).sum(axis=1))
        return number[least <= most[size >= k].min(initial=np.inf) * (1 + 1e-9)]

    return vectorized(lambda points: points.map(near), "array<long>")


def _nearest_in_box(cols: list[str], k: int):
    """Donors of a box by distance from each point, as far as its k-th nearest there."""

    def run(asked: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        x, found = donors[cols].to_numpy(), []
        step = max(1, 2_000_000 // max(1, len(x)))
        for start in range(0, len(asked) if len(x) else 0, step):
            some = asked[cols].iloc[start : start + step]
            d = np.sqrt(((some.to_numpy()[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
            take = min(k, len(x)) - 1
            row, donor = np.nonzero(d <= np.partition(d, take, axis=1)[:, take, None])
            near = some.iloc[row].reset_index(drop=True).assign(__d=d[row, donor])
            near["__n"], near["__y"] = donors["__n"].to_numpy()[donor], donors["__y"].to_numpy()[donor]
            found.append(near.groupby([*cols, "__d"], as_index=False).sum())
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in [*cols, "__d", "__n", "__y"]})

    return run


def knn_impute_mean(targets: DataFrame, donors: DataFrame, cols: list[str], value: str, k: int = 5,
                    box_size: int = 1024) -> DataFrame:
    """For each target row, the mean ``value`` of all donors within its k-th smallest
    Euclidean distance on ``cols`` (ties at the k-th distance included), and their count.

    Exact, without comparing all pairs: donors are sorted into boxes of about ``box_size``
    points, and a target is compared only with boxes that can hold one of its k nearest.
    ``targets`` needs a unique ``__tid``.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in cols]
    known = ~reduce(or_, (F.isnan(c) for c in cols))
    points = donors.select(*numbers, F.col(value).cast("double").alias("__y")).where(known).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__y").alias("__y")
    ).checkpoint()
    parts = max(1, round((points.count() / box_size) ** (1 / len(cols))))
    cuts = points.approxQuantile(cols, [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else [[]] * len(cols)
    box = F.lit(0).cast("long")
    for c, at in zip(cols, cuts):
        box = box * parts + sum(((F.col(c) >= cut).cast("long") for cut in at), F.lit(0))
    points = points.withColumn("__box", box)
    boxes = points.groupBy("__box").agg(
        F.sum("__n").alias("size"), F.array(*(F.min(c) for c in cols)).alias("low"), F.array(*(F.max(c) for c in cols)).alias("high")
    ).collect()
    rows = targets.select("__tid", *numbers)
    asked = rows.select(*cols).where(known).distinct()
    if not boxes:
        return rows.where("false").select("__tid", F.lit(0.0).alias("imputed"), F.lit(0).cast("long").alias("donors"))
    asked = asked.withColumn("__box", F.explode(_near_boxes(boxes, k)(F.array(*cols))))
    found = asked.groupBy("__box").cogroup(points.groupBy("__box")).applyInPandas(
        _nearest_in_box(cols, k), ", ".join(f"`{c}` double" for c in cols) + ", __d double, __n long, __y double"
    ).groupBy(*cols, "__d").agg(F.sum("__n").alias("__n"), F.sum("__y").alias("__y"))
    nearer = F.sum("__n").over(Window.partitionBy(*cols).orderBy("__d").rowsBetween(Window.unboundedPreceding, -1))
    within = found.withColumn("__nearer", F.coalesce(nearer, F.lit(0))).where(F.col("__nearer") < k)
    filled = within.groupBy(*cols).agg((F.sum("__y") / F.sum("__n")).alias("imputed"), F.sum("__n").alias("donors"))
    return rows.join(filled, cols).select("__tid", "imputed", "donors")


def encode_categories(df: DataFrame, column: str, index: str, one_hot: str) -> DataFrame:
    """Add the number of each row's category, and an array with a 1 in that place and 0 elsewhere.

    Categories are numbered from 0 by falling number of rows, ties in binary text order.  NULL is
    no category: its number is NULL and its array all zeros.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg((-F.count("*")).alias("__less"))
    numbered = dense_number(counts, ["__less", column], index, start=0).select(column, F.col(index).cast("int")).checkpoint()
    places = F.array_repeat(F.lit(0), numbered.count())
    coded = F.transform(places, lambda _, place: F.coalesce((place == F.col(index)).cast("int"), F.lit(0)))
    return df.join(numbered, column, "left").select(*df.columns, index, coded.alias(one_hot))
