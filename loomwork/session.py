"""Session settings and the shared work folder.

Jobs that write intermediate layers (bronze, silver, staging, checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``.  Each run
takes a fresh sub-folder, so a job never overwrites a path that is being read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and AQE."""
    for key, value in _UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a path that Spark can read.

    On a cluster it must be configured (``spark.checkpoint.dir``).  A local
    session without one gets a fresh folder, registered once as its checkpoint
    folder; a folder that is already registered is never changed.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            root = tempfile.mkdtemp(prefix="loomwork-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/jobs/{job}-{uuid.uuid4().hex[:12]}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path
