"""Time-series and event operators.

Series are long tables (entity, time, value).  Per-series windows partition
by the entity; where a single entity can hold a large share of the rows
(``sessionize``), the work is split into time buckets and stitched back
together through a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
               out_col: str = "session_index") -> DataFrame:
    """Number each key's sessions from 0; a gap over ``gap_seconds`` starts a new one.

    Exactly ``gap_seconds`` stays in the session.  Sessions are first found
    inside (key, time bucket) groups, so a key with very many events is
    spread over many tasks; a per-bucket summary (first and last time,
    local session count, one row per key and bucket) then decides which
    bucket boundaries continue a session and gives each bucket its offset.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(F.col(ts).cast("timestamp"))
    ev = df.withColumn("__us", us).withColumn("__b", F.floor(F.col("__us") / (bucket_seconds * 1_000_000)))
    w = Window.partitionBy(key, "__b").orderBy("__us")
    prev = F.lag("__us").over(w)
    ev = ev.withColumn("__new", F.when(prev.isNull() | (F.col("__us") - prev > gap), 1).otherwise(0))
    ev = ev.withColumn("__local", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = ev.groupBy(key, "__b").agg(
        F.min("__us").alias("__first"), F.max("__us").alias("__last"), F.max("__local").alias("__n")
    )
    bw = Window.partitionBy(key).orderBy("__b")
    prev_last = F.lag("__last").over(bw)
    buckets = buckets.withColumn(
        "__cont", F.when(prev_last.isNotNull() & (F.col("__first") - prev_last <= gap), 1).otherwise(0)
    )
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn(
        "__done", F.coalesce(F.sum(F.col("__n") - F.col("__cont")).over(before), F.lit(0))
    ).select(key, "__b", "__done", "__cont")
    out = ev.join(buckets, [key, "__b"])
    index = F.col("__done") + F.col("__local") - 1 - F.col("__cont")
    return out.withColumn(out_col, index.cast("int")).drop("__us", "__b", "__new", "__local", "__done", "__cont")


def minute_window_counts(df: DataFrame, key: str, ts: str, length_minutes: int) -> DataFrame:
    """Event counts of sliding windows ``length_minutes`` long starting on every minute.

    Events are counted per (key, minute) first; each minute count then adds
    to the windows that hold it.  Only windows holding events appear.
    """
    minutes = df.groupBy(key, F.date_trunc("minute", F.col(ts)).alias("__m")).agg(F.count(F.lit(1)).alias("__c"))
    spread = minutes.select(
        key, "__c",
        F.explode(F.sequence(F.lit(0), F.lit(length_minutes - 1))).alias("__k"), "__m",
    ).select(key, "__c", (F.col("__m") - F.make_dt_interval(mins=F.col("__k"))).alias("window_start"))
    return spread.groupBy(key, "window_start").agg(F.sum("__c").alias("events"))


def first_per_key_time(df: DataFrame, key: str, ts: str, arrival: str) -> DataFrame:
    """One row per (key, time): the earliest-arriving delivery of each reading."""
    cols = [c for c in df.columns if c not in (key, ts)]
    best = df.groupBy(key, ts).agg(F.min_by(F.struct(*cols), F.col(arrival)).alias("__r"))
    return best.select(key, ts, *[F.col(f"__r.{c}").alias(c) for c in cols])


def usable(c: str) -> Column:
    """A measurement that is neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def neighbors(df: DataFrame, key: str | list[str], ts: str, payload: list[str], cond: Column | None = None,
              include_current: bool = False, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``__prev`` and ``__next``: the nearest earlier and later rows of the same key
    (by ``ts``) that satisfy ``cond``, as structs of ``ts`` and ``payload``.

    With ``include_current`` the current row counts as its own ``__prev`` when
    it satisfies ``cond``.  Rows are first matched inside (key, time bucket)
    groups, and the last and first qualifying rows of every bucket (one small
    row per key and bucket) carry across buckets, so a key holding a large
    share of the rows is spread over many tasks instead of one window.
    Times must be unique within a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ok = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
    item = F.when(ok, F.struct(F.col(ts).alias("t"), *[F.col(c).alias(c) for c in payload]))
    x = df.withColumn("__item", item).withColumn(
        "__b", F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (bucket_seconds * 1_000_000))
    )
    w = Window.partitionBy(*keys, "__b")
    before = w.orderBy(ts).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    # Backwards in time, because a window up to the last row is read anew for every row.
    after = w.orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("__pl", F.last("__item", ignorenulls=True).over(before)).withColumn(
        "__nl", F.last("__item", ignorenulls=True).over(after)
    )
    buckets = x.groupBy(*keys, "__b").agg(F.max("__item").alias("__last"), F.min("__item").alias("__first"))
    bw = Window.partitionBy(*keys)
    earlier = bw.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    later = bw.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys, "__b",
        F.last("__last", ignorenulls=True).over(earlier).alias("__pc"),
        F.last("__first", ignorenulls=True).over(later).alias("__nc"),
    )
    out = x.join(buckets, [*keys, "__b"])
    return out.withColumn("__prev", F.coalesce("__pl", "__pc")).withColumn(
        "__next", F.coalesce("__nl", "__nc")
    ).drop("__item", "__b", "__pl", "__nl", "__pc", "__nc")


def row_chunks(df: DataFrame, key: str, ts: str, before: int, after: int = 0, chunk: int = 50_000) -> DataFrame:
    """Prepare rows for row-count windows that a hot key must not serialize.

    Each key's rows are numbered in ``ts`` order with distributed numbering,
    cut into chunks of ``chunk`` rows, and the ``before`` rows preceding and
    ``after`` rows following every chunk are copied into it as context
    (``__ctx`` true).  A window partitioned by (key, ``__chunk``), ordered by
    ``ts`` and spanning at most ``before`` preceding and ``after`` following
    rows then sees exactly the rows it would see over the whole key; keep
    the rows with ``__ctx`` false.
    """
    from loomwork.operators.ordering import dense_number

    if before >= chunk or after >= chunk:
        raise ValueError("the chunk must be longer than the window")
    numbered = dense_number(df, [ts], "__i", group_cols=[key], start=0)
    c = F.floor(F.col("__i") / chunk)
    pos = F.col("__i") - c * chunk
    home = F.struct(c.alias("c"), F.lit(False).alias("ctx"))
    nxt = F.when(pos >= chunk - before, F.struct((c + 1).alias("c"), F.lit(True).alias("ctx")))
    prv = F.when(pos < after, F.struct((c - 1).alias("c"), F.lit(True).alias("ctx")))
    placed = numbered.withColumn("__p", F.explode(F.filter(F.array(home, nxt, prv), lambda x: x.isNotNull())))
    return placed.withColumn("__chunk", F.col("__p.c")).withColumn("__ctx", F.col("__p.ctx")).drop("__p", "__i")
