"""Joins Spark has no single operator for: as-of, tolerance (range) and checked joins.

The first two avoid the nested-loop plan a bare inequality join gets:

* ``join_asof`` unions both sides into one time-ordered stream per key and
  carries the latest right row forward with ``last(..., ignorenulls)``, so
  every left row finds its match without pairing rows at all.
* ``join_tolerance`` adds an equi-join key (the time bucket of width equal
  to the tolerance, and its neighbour) and filters the exact bound, so only
  rows in adjacent buckets are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.quality import ExpectationFailed


def join_asof(left: DataFrame, right: DataFrame, by: str, left_ts: str, right_ts: str,
              right_cols: list[str]) -> DataFrame:
    """Each left row with the latest right row of the same key at or before its time.

    Unmatched left rows are kept with NULL right columns.  A right row at the
    same time as a left row counts as "at or before"; among right rows at the
    same time the greatest (by ``right_cols``) wins.  Right rows with a NULL
    key or time can match nothing and are left out.
    """
    right = right.filter(F.col(by).isNotNull() & F.col(right_ts).isNotNull())
    payload = F.struct(*[F.col(c).alias(c) for c in [right_ts, *right_cols]])
    lcols = left.columns
    l = left.select(*lcols, F.col(left_ts).alias("__t"), F.lit(1).alias("__side"), F.lit(None).alias("__r"))
    r = right.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c != by],
                     F.col(by), F.col(right_ts).alias("__t"), F.lit(0).alias("__side"), payload.alias("__r"))
    r = r.select(*l.columns)
    l = l.withColumn("__r", F.lit(None).cast(r.schema["__r"].dataType))
    both = l.unionByName(r)
    w = Window.partitionBy(by).orderBy("__t", "__side", "__r").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("__m", F.last("__r", ignorenulls=True).over(w)).filter(F.col("__side") == 1)
    return carried.select(*lcols, *[F.col(f"__m.{c}").alias(c if c not in lcols else f"right_{c}")
                                    for c in [right_ts, *right_cols]])


def join_tolerance(left: DataFrame, right: DataFrame, by: str, left_ts: str, right_ts: str,
                   seconds: int) -> DataFrame:
    """All pairs of the same key whose times are within ``seconds`` of each other (inclusive)."""
    width = seconds * 1_000_000
    left_us, right_us = (F.unix_micros(F.col(ts).cast("timestamp")) for ts in (left_ts, right_ts))
    lb = left.withColumn("__b", F.floor(left_us / width))
    rb = right.withColumn("__rb", F.floor(right_us / width)).select(
        "*", F.explode(F.array(F.col("__rb") - 1, F.col("__rb"), F.col("__rb") + 1)).alias("__b")
    ).drop("__rb")
    j = lb.join(rb, [by, "__b"])
    return j.filter(F.abs(left_us - right_us) <= width).drop("__b")


def join_checked(left: DataFrame, right: DataFrame, on: str, unique: str = "both") -> DataFrame:
    """All rows of both sides, joined on a key that must not repeat, with ``side`` telling where each was found.

    ``side`` is 'both', 'left_only' or 'right_only'.  ``unique`` names the side whose keys are
    checked before anything is joined: 'left', 'right' or 'both'.  Rows with a NULL key match
    nothing and are kept.
    """
    for name, df in (("left", left), ("right", right)):
        if unique in (name, "both"):
            twice = df.where(F.col(on).isNotNull()).groupBy(on).count().where("count > 1").select(on).head()
            if twice is not None:
                raise ExpectationFailed(f"the {name} side holds {on} = {twice[0]} more than once")
    marked = left.withColumn("__left", F.lit(True)).join(right.withColumn("__right", F.lit(True)), on, "full")
    side = F.when(F.col("__right").isNull(), "left_only").when(F.col("__left").isNull(), "right_only").otherwise("both")
    return marked.withColumn("side", side).drop("__left", "__right")
