"""loomwork: Spark-native data jobs for an online shop's raw feeds.

The library turns raw file drops, message logs, change feeds, sensor streams,
documents and small property graphs into validated, analysis-ready tables.
Every job is a plain function that builds a Spark plan from DataFrames and
returns it unevaluated (or, for pipeline jobs with write steps, writes its
layers and returns the final table read back).

Subpackages:

* ``sources``   - readers for the raw inputs (tables, JSON/CSV drops, message log)
* ``functions`` - reusable column expressions (timestamp parsing, masks, bands)
* ``operators`` - generic DataFrame -> DataFrame operators (CDC, quality,
  time series, features, text, vectors, graph)
* ``plans``     - the shop's jobs, binding operators to its tables
* ``streaming`` - Structured Streaming forms of the incremental jobs
"""

from loomwork.session import configure, work_dir

__all__ = ["configure", "work_dir"]
