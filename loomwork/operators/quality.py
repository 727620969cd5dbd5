"""Row expectations, quarantine, key and reference checks, profiling.

Rules are named boolean Columns.  A rule holds only when it evaluates to
true: NULL counts as broken.  All rule counts of a table come from one
aggregation pass, whose single result row is the only thing brought to the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.columns import rule_holds

WARN, DROP, FAIL = "warn", "drop", "fail"


class ExpectationFailed(RuntimeError):
    """A fail rule was broken; nothing downstream may be written."""


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Column
    action: str = WARN


def rule_counts(df: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """Number of rows breaking each rule, plus the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~rule_holds(r.condition)).alias(r.name) for r in rules]
    row = df.agg(*aggs).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def apply_expectations(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, dict[str, int]]:
    """Check warn, drop and fail rules; return the kept rows and the counts.

    Raises ``ExpectationFailed`` before anything is written when a fail rule
    is broken.  Warn rules keep their rows; drop rules remove them.
    """
    counts = rule_counts(df, rules)
    broken = [r.name for r in rules if r.action == FAIL and counts[r.name] > 0]
    if broken:
        raise ExpectationFailed(f"rules broken: {', '.join(broken)} ({counts})")
    return expect_drop(df, [r for r in rules if r.action == DROP]), counts


def expect_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Remove rows that break any of the rules."""
    if not rules:
        return df
    keep = reduce(lambda a, b: a & b, [rule_holds(r.condition) for r in rules])
    return df.filter(keep)


def expect_fail(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Raise if any row breaks a rule; otherwise return the input unchanged."""
    counts = rule_counts(df, rules)
    broken = [r.name for r in rules if counts[r.name] > 0]
    if broken:
        raise ExpectationFailed(f"rules broken: {', '.join(broken)} ({counts})")
    return df


def with_failed_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rules`` (names of broken rules, in rule order) and ``is_valid``."""
    failed = F.filter(
        F.array(*[F.when(~rule_holds(r.condition), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("failed_rules", failed).withColumn("is_valid", F.size("failed_rules") == 0)


def quarantine(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); quarantined rows carry their reasons."""
    tagged = with_failed_rules(df, rules)
    return tagged.filter("is_valid"), tagged.filter("NOT is_valid")


def check_keys(df: DataFrame, key: str, attrs: list[str], file_col: str | None = None) -> DataFrame:
    """Key values that are NULL or repeated, with row, file and version counts.

    One pre-aggregated row per key value; keys seen once are absent.
    ``distinct_versions`` counts distinct attribute tuples (NULL equals NULL),
    so 1 means the repeats are pure copies.
    """
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct(F.col(file_col)) if file_col else F.lit(None)).alias("file_count"),
        F.count_distinct(F.to_json(F.struct(*[F.col(a) for a in attrs]))).alias("distinct_versions"),
    ]
    grouped = df.groupBy(key).agg(*aggs)
    return grouped.filter(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        key,
        F.when(F.col(key).isNull(), "null").otherwise("duplicate").alias("issue"),
        "row_count",
        "file_count",
        "distinct_versions",
    )


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (anti join)."""
    parent_keys = parent.select(key).filter(F.col(key).isNotNull()).distinct()
    return child.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def reconcile(source: DataFrame, target: DataFrame, cols: list[str]) -> DataFrame:
    """Compare two layers as multisets of ``cols`` (NULL equal to NULL).

    Rows are counted per distinct tuple on each side, then the two count
    tables are full-outer joined null-safely; no row-level pairing is needed.
    """
    s = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("__s"))
    t = target.groupBy(*cols).agg(F.count(F.lit(1)).alias("__t"))
    cond = reduce(lambda a, b: a & b, [s[c].eqNullSafe(t[c]) for c in cols])
    j = s.join(t, cond, "full")
    s_n = F.coalesce(F.col("__s"), F.lit(0))
    t_n = F.coalesce(F.col("__t"), F.lit(0))
    out = j.agg(
        F.sum(s_n).cast("bigint").alias("source_rows"),
        F.sum(t_n).cast("bigint").alias("target_rows"),
        F.sum(F.greatest(s_n - t_n, F.lit(0))).cast("bigint").alias("missing_in_target"),
        F.sum(F.greatest(t_n - s_n, F.lit(0))).cast("bigint").alias("extra_in_target"),
    )
    out = out.select(
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("missing_in_target", F.lit(0)).alias("missing_in_target"),
        F.coalesce("extra_in_target", F.lit(0)).alias("extra_in_target"),
    )
    return out.withColumn(
        "matched",
        (F.col("missing_in_target") == 0)
        & (F.col("extra_in_target") == 0)
        & (F.col("source_rows") == F.col("target_rows")),
    )


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per-column nulls, distinct values, completeness, range, mean and deviation.

    One aggregation computes every statistic of every column; ``stack`` then
    turns the single wide row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_distinct(F.col(c)).alias(f"{c}__distinct"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__distinct`, `{c}__min`, `{c}__max`, `{c}__mean`, `{c}__sd`"
        for c in cols
    )
    long = wide.selectExpr(
        "__rows",
        f"stack({len(cols)}, {parts}) AS (column_name, null_count, distinct_count, "
        "min_value, max_value, mean_value, stddev_value)",
    )
    return long.select(
        "column_name",
        F.col("__rows").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        (1 - F.col("null_count") / F.col("__rows")).alias("completeness"),
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
    )


def missing_shares(df: DataFrame, cols: list[str], max_share: float) -> DataFrame:
    """Table-level rule: share of NULLs per column, passing at most ``max_share``."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    parts = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.selectExpr("__rows", f"stack({len(cols)}, {parts}) AS (column_name, nulls)")
    share = F.col("nulls") / F.col("__rows")
    return long.select(
        "column_name",
        share.alias("missing_share"),
        (F.coalesce(share, F.lit(0.0)) <= max_share).alias("passed"),
    )


def pattern_matches(df: DataFrame, table_name: str, patterns: dict[str, str]) -> DataFrame:
    """For every string column, count whole values matching each named pattern.

    One aggregation of ``count_if(rlike)`` per (column, pattern), unpivoted,
    keeping pairs with at least one match.
    """
    str_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not str_cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, pii_type string, matches bigint"
        )
    aggs, entries = [], []
    for i, c in enumerate(str_cols):
        for j, (kind, pattern) in enumerate(patterns.items()):
            alias = f"m_{i}_{j}"
            aggs.append(F.count_if(F.col(c).rlike(pattern)).alias(alias))
            entries.append(f"'{c}', '{kind}', `{alias}`")
    wide = df.agg(*aggs)
    long = wide.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, pii_type, matches)")
    return long.filter("matches > 0").select(
        F.lit(table_name).alias("table_name"), "column_name", "pii_type", F.col("matches").cast("bigint")
    )


def write_rule_counts(spark, counts: dict[str, int], path: str) -> None:
    """Keep a run's rule counts (rows checked and rows breaking each rule) as a table."""
    rows = [(name, int(value)) for name, value in counts.items()]
    spark.createDataFrame(rows, "rule string, rows bigint").write.mode("overwrite").parquet(path)
