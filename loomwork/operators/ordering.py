"""Global ordering without a single task: dense row numbers and top-k.

``dense_number`` gives each row its 1-based position in a total order,
optionally restarting per group, without funnelling rows through one task
(a window without ``partitionBy`` would).  Rows are range-partitioned on
(group, order), sorted within each range, and numbered locally with
``monotonically_increasing_id`` (partition id in the upper bits, position
below).  Per (partition, group) counts, one small row each, become offsets
that are broadcast back.  The ranged data is checkpointed first, so the
sampled range bounds cannot change between counting and numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_number(df: DataFrame, order_cols: list[str], out_col: str, group_cols: list[str] | None = None,
                 partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``out_col``: position in (group, order) order, counting from ``start``.

    The order should be total (end it in a unique column) for a repeatable
    numbering.
    """
    groups = group_cols or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = ranged.groupBy("__pid", *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"__o{i}" for i, k in enumerate(["__pid", *groups])}
    offsets = counts.select(
        *[F.col(k).alias(v) for k, v in renamed.items()], "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
    )
    cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = ranged.join(F.broadcast(offsets), cond)
    position = F.col("__off") + (F.col("__mid") - F.col("__first")) + F.lit(start)
    return joined.select(*df.columns, position.cast("bigint").alias(out_col))
