"""Running micro-batch jobs over a landing folder, exactly once per batch.

Every job reads a folder of files as a stream and handles each micro-batch
in ``foreachBatch``.  Writes go to ``<table>/batch_id=<n>`` with overwrite,
so a batch that is retried after a failure replaces its own output instead
of adding to it; together with the checkpoint (which records the files and
batch ids already committed) a rerun or restart neither loses nor repeats
rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomwork.session import configure


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_together(streams: dict[str, tuple[DataFrame, Callable[[DataFrame, int], None]]], checkpoint: str) -> None:
    """Process everything available now in several streams at once, each at its own pace.

    Every stream has its own checkpoint under ``checkpoint``.  If one fails, the others still
    finish, and the first failure is raised at the end.
    """
    running = [
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(checkpoint, name))
        .trigger(availableNow=True).start()
        for name, (stream, handler) in streams.items()
    ]
    failures = []
    for query in running:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]


def file_stream(spark: SparkSession, landing: str, schema: StructType | str, fmt: str = "parquet",
                files_per_batch: int | None = 1, **options) -> DataFrame:
    """A stream of the files in ``landing``, oldest first."""
    configure(spark)
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows as the table's partition for that batch (idempotent)."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: StructType | str, upto: int | None = None) -> DataFrame:
    """All committed batch partitions of a table (optionally those below ``upto``)."""
    if not _exists(spark, table):
        return spark.createDataFrame([], _with_batch(schema))
    df = spark.read.schema(_with_batch(schema)).parquet(table)
    if upto is not None:
        df = df.filter(F.col("batch_id") < upto)
    return df


def ensure_table(spark: SparkSession, table: str, schema: StructType | str) -> None:
    """Create the table with its declared schema (as an empty partition) if absent."""
    if not _exists(spark, table):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(table, "batch_id=-1"))


def _with_batch(schema: StructType | str) -> StructType | str:
    if isinstance(schema, str):
        return schema + ", batch_id bigint"
    return StructType(list(schema.fields)).add("batch_id", "bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
