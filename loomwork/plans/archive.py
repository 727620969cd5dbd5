"""Orders archived in other formats, with proof that each archive holds the same rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.session import work_dir
from loomwork.sources.archives import read_fixed_width, read_xml, write_fixed_width, write_xml
from loomwork.sources.tables import table

#: Columns of the fixed-width archive and their widths.
WIDTHS = {"o_orderkey": 20, "o_custkey": 20, "o_orderdate": 32, "o_totalprice": 26}


def compare_rows(original: DataFrame, copy: DataFrame) -> DataFrame:
    """``rows_written, rows_read, missing, extra``: how two tables with the same columns differ, repeats counted."""
    both = original.withColumns({"__a": F.lit(1), "__b": F.lit(0)}).unionByName(copy.withColumns({"__a": F.lit(0), "__b": F.lit(1)}))
    counts = both.groupBy(*original.columns).agg(F.sum("__a").alias("a"), F.sum("__b").alias("b"))
    return counts.agg(*(F.coalesce(F.sum(F.expr(e)), F.lit(0)).alias(n) for n, e in {
        "rows_written": "a", "rows_read": "b", "missing": "greatest(a - b, 0)", "extra": "greatest(b - a, 0)",
    }.items()))


def order_archive_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders written as ORC, XML and fixed-width text and read back, with the rows that each format lost or added."""
    root = root or work_dir(spark, "order_archive_check")
    orders = table(spark, data_dir, "orders").select(*WIDTHS)
    orders.write.orc(f"{root}/orc")
    write_xml(orders, f"{root}/xml", "order")
    write_fixed_width(orders, f"{root}/fixed_width", WIDTHS)
    copies = {
        "orc": spark.read.schema(orders.schema).orc(f"{root}/orc"),
        "xml": read_xml(spark, f"{root}/xml", "order", orders.schema),
        "fixed_width": read_fixed_width(spark, f"{root}/fixed_width", WIDTHS, orders.schema),
    }
    checks = [compare_rows(orders, copy).select(F.lit(name).alias("format"), "*") for name, copy in copies.items()]
    return reduce(DataFrame.unionByName, checks)


ORDER_ARCHIVE_CHECK_SQL = """
SELECT unnest(['orc', 'xml', 'fixed_width']) AS format, count(*) AS rows_written, count(*) AS rows_read, 0 AS missing, 0 AS extra FROM orders
"""
