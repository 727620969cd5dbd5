"""Raw price-list CSV lines: declared-schema parsing, rescued fields, repairs.

``price_list_lines`` holds (source_file, line_number, line) with header
``item_id,name,price`` on line 1.  Lines are split as CSV (comma separator,
double quotes enclose fields, a doubled quote is a quote); a small per-line
splitter runs in Arrow batches and returns each field with whether it was
quoted.  Everything after the split is Spark expressions.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators import quality as Q
from loomwork.functions.udfs import vectorized
from loomwork.sources.tables import table

# A price is valid when its whole text matches this pattern.
PRICE = r"^-?[0-9]+(\.[0-9]+)?\z"

# An amount that lost its quoting: optional '$', thousands groups, optional decimals.
AMOUNT = re.compile(r"\$?[0-9]{1,3}(,[0-9]{3})*(\.[0-9]+)?|\$?[0-9]+(\.[0-9]+)?")

FIELDS_SCHEMA = "array<struct<text:string,quoted:boolean>>"


def split_csv_line(line: str | None) -> list[dict]:
    """Fields of one CSV line with their quoting."""
    if line is None:
        return []
    fields, buf, quoted, in_q, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_q = False
            else:
                buf.append(ch)
        elif ch == '"' and not buf:
            in_q, quoted = True, True
        elif ch == ",":
            fields.append({"text": "".join(buf), "quoted": quoted})
            buf, quoted = [], False
        else:
            buf.append(ch)
        i += 1
    fields.append({"text": "".join(buf), "quoted": quoted})
    return fields


def _split_series(s: pd.Series) -> pd.Series:
    return s.map(split_csv_line)


def csv_fields(c):
    """CSV fields of a line column, as an array of (text, quoted)."""
    return vectorized(_split_series, FIELDS_SCHEMA)(c)


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header, non-empty lines, one per (file, line number), with their fields."""
    lines = table(spark, data_dir, "price_list_lines").dropDuplicates(["source_file", "line_number"])
    lines = lines.filter((F.col("line_number") > 1) & (F.col("line") != ""))
    return lines.withColumn("f", csv_fields(F.col("line")))


def _field(i: int):
    """Text of field i (0-based); NULL when missing or empty."""
    t = F.element_at(F.col("f"), i + 1)["text"]
    return F.when((F.size("f") > i) & (t != ""), t)


def _price_text():
    return F.when(F.size("f") > 2, F.element_at(F.col("f"), 3)["text"])


def _valid_price():
    return _price_text().rlike(PRICE)


def parsed(df: DataFrame) -> DataFrame:
    """item_id, name and price by position; an invalid price is NULL."""
    price = F.when(_valid_price(), _price_text().cast("double"))
    return df.select("source_file", "line_number", "line", "f", _field(0).alias("item_id"),
                     _field(1).alias("name"), price.alias("price"))


def price_list_rescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read by the declared schema; misfit text goes to ``_rescued_data`` JSON with the file path."""
    p = parsed(data_lines(spark, data_dir))
    bad_price = F.when((F.size("f") > 2) & (_price_text() != "") & ~_valid_price(), _price_text())
    extras = F.transform(F.slice("f", 4, F.greatest(F.size("f") - 3, F.lit(0))),
                         lambda x, i: F.struct(F.concat(F.lit("_c"), (i + 3).cast("string")).alias("k"),
                                               x["text"].alias("v")))
    entries = F.concat(F.array(F.struct(F.lit("price").alias("k"), bad_price.alias("v"))), extras)
    entries = F.filter(entries, lambda e: e["v"].isNotNull())
    rescued = F.when(F.size(entries) > 0, F.to_json(F.map_concat(
        F.map_from_entries(entries), F.create_map(F.lit("_file_path"), F.col("source_file"))
    )))
    return p.select("source_file", "line_number", "item_id", "name", "price", rescued.alias("_rescued_data"))


def _malformed():
    return (F.size("f") != 3) | ((_price_text() != "") & ~_valid_price())


def price_list_load(spark: SparkSession, data_dir: str, mode: str = "keep") -> DataFrame:
    """Parse with malformed lines kept (with ``_corrupt_record``), dropped, or failing the load.

    A line is malformed when it does not have exactly three fields or its
    non-empty price is not a number.  In fail mode nothing is returned when
    any line is malformed: the load raises before any write.
    """
    p = parsed(data_lines(spark, data_dir)).withColumn("__bad", _malformed())
    if mode == "fail":
        bad = p.filter("__bad").select("source_file", "line_number").orderBy("source_file", "line_number").limit(1)
        first = bad.collect()
        if first:
            raise Q.ExpectationFailed(f"malformed line {first[0]['line_number']} of {first[0]['source_file']}")
    if mode == "drop":
        p = p.filter(~F.col("__bad"))
    return p.select("source_file", "line_number", "item_id", "name", "price",
                    F.when(F.col("__bad"), F.col("line")).alias("_corrupt_record"))


def price_list_corrupt_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-mode load: every data line, the raw text of malformed ones in ``_corrupt_record``."""
    return price_list_load(spark, data_dir, "keep")


def _repair(fields: list[dict]) -> dict | None:
    """The amount ending in the latest field (the longest among those), from field 3 on."""
    n = len(fields)
    for end in range(n - 1, 1, -1):
        for start in range(2, end + 1):
            span = fields[start:end + 1]
            if any(f["quoted"] for f in span):
                continue
            text = ",".join(f["text"] for f in span)
            if AMOUNT.fullmatch(text):
                name = ",".join(f["text"] for f in fields[1:start])
                return {"name": name, "price": float(text.replace("$", "").replace(",", ""))}
    return None


def _repair_series(s: pd.Series) -> pd.DataFrame:
    fixes = [None if f is None else _repair(list(f)) for f in s]
    return pd.DataFrame({
        "found": [x is not None for x in fixes],
        "name": [x["name"] if x else None for x in fixes],
        "price": [x["price"] if x else None for x in fixes],
    })


def price_list_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices recovered from currency signs, thousands separators and unquoted commas."""
    p = parsed(data_lines(spark, data_dir))
    fix = vectorized(_repair_series, "struct<found:boolean,name:string,price:double>")(F.col("f"))
    x = p.withColumn("fix", fix)
    repaired = ~F.coalesce(_valid_price(), F.lit(False)) & F.coalesce(F.col("fix.found"), F.lit(False))
    return x.select(
        "source_file", "line_number", "item_id",
        F.when(repaired, F.col("fix.name")).otherwise(F.col("name")).alias("name"),
        F.when(repaired, F.col("fix.price")).otherwise(F.col("price")).alias("price"),
        repaired.alias("repaired"),
    )
