"""Python functions for the few steps built-in expressions cannot express.

Executors run them in Python workers, which must be able to import this
package: ``ship_package`` adds a zip of it to the session once.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``loomwork`` importable in the session's Python workers."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    key = id(spark.sparkContext._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tempfile.mkdtemp(prefix="loomwork-pkg-")
    archive = shutil.make_archive(os.path.join(out, "loomwork"), "zip", os.path.dirname(pkg_dir), "loomwork")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def vectorized(fn, return_type: str):
    """An Arrow-batched pandas UDF of ``fn``, with the package shipped to the workers."""
    ship_package()
    return F.pandas_udf(fn, return_type)
