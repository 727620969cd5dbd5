"""Tables as XML and as fixed-width text, for systems that take neither Parquet nor ORC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_xml(df: DataFrame, path: str, element: str) -> None:
    """One ``element`` for each row; NULL columns are left out."""
    df.write.format("xml").options(rowTag=element, rootTag=f"{element}s", timestampFormat=MICROSECONDS, timestampNTZFormat=MICROSECONDS).save(path)


def read_xml(spark: SparkSession, path: str, element: str, schema: StructType | str) -> DataFrame:
    """The rows of ``write_xml``; an element that does not fit ``schema`` stops the read."""
    options = dict(rowTag=element, timestampFormat=MICROSECONDS, timestampNTZFormat=MICROSECONDS, mode="FAILFAST")
    return spark.read.format("xml").schema(schema).options(**options).load(path)


def write_fixed_width(df: DataFrame, path: str, widths: dict[str, int]) -> None:
    """One line for each row, every column padded with blanks to its width; NULL is all blanks.

    A value that is too long for its column, or that blanks or line breaks would change, stops
    the write.
    """

    def field(name: str, width: int) -> Column:
        text = F.col(name).cast("string")
        fits = (F.length(text) <= width) & (F.trim(text) == text) & (text != "") & ~text.rlike("[\\r\\n]")
        wrong = F.raise_error(F.concat(F.lit(f"{name} does not fit {width} characters: "), text))
        return F.when(text.isNull(), " " * width).when(fits, F.rpad(text, width, " ")).otherwise(wrong)

    df.select(F.concat(*(field(name, width) for name, width in widths.items())).alias("value")).write.text(path)


def read_fixed_width(spark: SparkSession, path: str, widths: dict[str, int], schema: StructType) -> DataFrame:
    """The rows of ``write_fixed_width`` with the types of ``schema``; text of another type stops the read."""
    columns, start = [], 1
    for name, width in widths.items():
        text = F.trim(F.substring("value", start, width))
        columns.append(F.when(text != "", text).cast(schema[name].dataType).alias(name))
        start += width
    return spark.read.text(path).select(*columns)
