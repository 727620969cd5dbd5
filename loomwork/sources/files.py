"""File drops: read with a declared schema, load each file exactly once.

``load_new_files`` is the incremental load: a Structured Streaming file
source run with ``availableNow``.  Its checkpoint remembers which files were
consumed, so a rerun reads only files that arrived since, a restart after a
stop neither loses nor repeats a file, and a rerun without new files adds
zero rows.  The parquet sink commits each micro-batch atomically through its
``_spark_metadata`` log, so readers never see half-written batches.

``load_checked_files`` also checks and cleans the new rows before anything is written.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomwork.operators import quality as Q
from loomwork.session import configure
from loomwork.streaming.runner import file_stream, run_available, write_batch


def read_files(spark: SparkSession, path: str, fmt: str, schema: StructType | str, **options) -> DataFrame:
    """Batch read of a folder of files with a declared schema (no inference)."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the path and modification time of each row's file, and the load time."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("ingest_file_path"),
        F.col("_metadata.file_modification_time").alias("ingest_file_modified"),
        F.current_timestamp().alias("processing_time"),
    )


def load_new_files(
    spark: SparkSession,
    landing: str,
    fmt: str,
    schema: StructType | str,
    target: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> int:
    """Append the files of ``landing`` not yet loaded into the parquet table ``target``.

    Returns the number of rows this run appended.
    """
    configure(spark)
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing)
    if transform is not None:
        stream = transform(stream)
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return int(sum(p.get("numInputRows", 0) for p in query.recentProgress))


def load_checked_files(
    spark: SparkSession, landing: str, fmt: str, schema: StructType | str, root: str,
    clean: Callable[[DataFrame], DataFrame], rules: list[Q.Rule], **options,
) -> Counter:
    """Load the new files of ``landing``: raw rows to ``root``/bronze, cleaned ones to ``root``/silver.

    ``rules`` are checked on the rows that ``clean`` makes of the new ones.  If a fail rule is
    broken, ``ExpectationFailed`` is raised and no table changes; the next run takes the same
    files again, as corrected or without those that are gone.  Rows already loaded are neither
    read nor written.  Returns the rows checked (``__rows``) and the rows that broke each rule,
    which are also kept for every load in ``root``/rule_counts.
    """
    configure(spark)
    counts, broken = Counter(), []

    def load(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("processing_time", F.current_timestamp()).persist()
        try:
            kept, found = Q.apply_expectations(clean(raw), rules)
            write_batch(raw, os.path.join(root, "bronze"), batch_id)
            write_batch(kept, os.path.join(root, "silver"), batch_id)
            Q.write_rule_counts(batch.sparkSession, found, os.path.join(root, "rule_counts", f"batch_id={batch_id}"))
            counts.update(found)
        except Q.ExpectationFailed as failure:
            broken.append(failure)
            raise
        finally:
            raw.unpersist()

    new = file_stream(spark, landing, schema, fmt, files_per_batch=None, ignoreMissingFiles=True, **options)
    try:
        run_available(new, load, os.path.join(root, "_checkpoints", "bronze"))
    except StreamingQueryException as failure:
        raise (broken or [failure])[0]
    return counts
