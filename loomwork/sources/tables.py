"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loomwork.session import configure


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: later column pruning and filters reach
    the reader as ``ReadSchema`` and ``PushedFilters``.  Every job reads its inputs
    here, so here the session gets the settings that all jobs rely on.
    """
    configure(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of table ``name`` as a stream, so that files added later are read too.

    The path is a pattern because a table of one file can only be streamed through one.
    """
    reader = spark.readStream.schema(table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet*"))
