"""Changing and arranging tables stored as Parquet.

* ``StoredTable``           inserts, updates and deletes, each a new complete state of the table.
* ``overwrite_partitions``  replaces only the partitions that the new rows fall in.
* ``with_columns_of``       widens a table by the columns that another one has beyond it.
* ``write_bucketed``        stores rows by the hash of a key, so that joins on it move no rows.
* ``write_clustered``       arranges rows by several columns at once, so that a filter on any of
                            them skips most files.
* ``row_differences``       counts rows that only one of two tables has, repeats included.
"""

from __future__ import annotations

import math
import os
import re

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredTable:
    """A table that changes row by row, in folder ``root``.

    Updates and deletes write the next version beside the current one and leave that as it
    is, so a reader is never disturbed and a job that stops halfway changes nothing: only
    versions that were written to their end count.  Inserts add files to the current version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _versions(self) -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/version-*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(re.search(r"version-(\d+)/_SUCCESS$", str(f.getPath()))[1]) for f in found)

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it is, or as an earlier version was."""
        return self.spark.read.parquet(f"{self.root}/version-{self._versions()[-1] if version is None else version}")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table; their columns may differ from the old ones."""
        last = (self._versions() or [-1])[-1]
        rows.write.mode("overwrite").parquet(f"{self.root}/version-{last + 1}")

    def insert(self, rows: DataFrame) -> None:
        """Add rows; columns go by name."""
        columns = self.read().columns
        rows.select(*columns).write.mode("append").parquet(f"{self.root}/version-{self._versions()[-1]}")

    def update(self, values: dict[str, Column], where: Column) -> None:
        """Set columns in the rows for which ``where`` is true; NULL is not."""
        table = self.read()
        self.replace(table.withColumns({
            name: F.when(where, value).otherwise(F.col(name)).cast(table.schema[name].dataType) for name, value in values.items()
        }))

    def delete(self, where: Column) -> None:
        """Remove the rows for which ``where`` is true; NULL is not."""
        self.replace(self.read().where(~F.coalesce(where, F.lit(False))))


def overwrite_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Write ``rows`` in partitions of column ``by``, replacing whole partitions that have new rows and no others."""
    rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def with_columns_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` with the columns that only ``other`` has, NULL in every row."""
    new = [f for f in other.schema.fields if f.name not in df.columns]
    return df.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in new))


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as table ``name`` in one file for each bucket of ``key``; returns the stored table.

    Tables with equally many buckets can be joined on their keys bucket by bucket.
    """
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_clustered(df: DataFrame, path: str, columns: list[str], files: int) -> None:
    """Write ``df`` to about ``files`` files along a curve that keeps rows close in all ``columns``.

    Every column is cut at its quantiles into parts of about equal size, and the bits of the
    part numbers take turns in the row's place on the curve.  NULL and NaN have a part of their own.
    """
    bits = math.ceil(math.log2(max(files, 2)) / len(columns)) + 2
    numbers = [F.col(c).cast("double") if dict(df.dtypes)[c] not in ("date", "timestamp", "timestamp_ntz") else F.unix_micros(F.col(c).cast("timestamp")).cast("double") for c in columns]
    numbered = df.withColumns({f"__n{k}": n for k, n in enumerate(numbers)})
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = numbered.agg(*(F.percentile_approx(F.when(~F.isnan(f"__n{k}"), F.col(f"__n{k}")), shares, 20 * 2**bits) for k in range(len(columns)))).first()
    place = F.lit(0).cast("long")
    for k, found in enumerate(cuts):
        splits = [-math.inf, *sorted(set(found or [0.0])), math.inf]
        numbered = Bucketizer(splits=splits, inputCol=f"__n{k}", outputCol=f"__p{k}", handleInvalid="keep").transform(numbered)
        part = F.col(f"__p{k}").cast("long")
        for bit in range(bits + 1):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(columns) + k)
    numbered.withColumn("__place", place).repartitionByRange(files, "__place").select(*df.columns).write.mode("overwrite").parquet(path)


def row_differences(a: DataFrame, b: DataFrame) -> tuple[int, int]:
    """How many rows only ``a`` and only ``b`` has; repeats count, and NULL equals NULL."""
    both = a.withColumn("__n", F.lit(1)).unionByName(b.withColumn("__n", F.lit(-1)))
    left = both.groupBy(*a.columns).agg(F.sum("__n").alias("n"))
    found = left.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    return found[0] or 0, found[1] or 0
