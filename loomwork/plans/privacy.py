"""Personal-data scans across the shop's raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loomwork.operators import quality as Q
from loomwork.sources.tables import table

# Whole-value patterns of personal data (case-sensitive, no trimming).
PII_PATTERNS = {
    "email": r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z",
    "phone": r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z",
    "ssn": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z",
    "credit_card": r"^[0-9]{4}[\s-]?[0-9]{4}[\s-]?[0-9]{4}[\s-]?[0-9]{4}\z",
}

SCANNED_TABLES = ["customer_cdc", "health_records"]


def pii_scan(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Per table and string column, the number of values matching each pattern."""
    parts = [Q.pattern_matches(table(spark, data_dir, t), t, PII_PATTERNS) for t in (tables or SCANNED_TABLES)]
    return reduce(lambda a, b: a.unionByName(b), parts)


PII_SCAN_SQL = """
WITH v AS (
  SELECT 'customer_cdc' AS table_name, c AS column_name, val FROM customer_cdc
    UNPIVOT (val FOR c IN (name, email, address, city, state, zip_code, operation, source_file))
  UNION ALL
  SELECT 'health_records', c, val FROM health_records UNPIVOT (val FOR c IN (PII, file_name))),
p AS (SELECT * FROM (VALUES
  ('email', '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}$'),
  ('phone', '^[0-9]{3}-[0-9]{3}-[0-9]{4}$'),
  ('ssn', '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'),
  ('credit_card', '^[0-9]{4}[\\s-]?[0-9]{4}[\\s-]?[0-9]{4}[\\s-]?[0-9]{4}$')) t(pii_type, pat))
SELECT table_name, column_name, pii_type, count(*) AS matches
FROM v, p WHERE regexp_matches(val, pat) GROUP BY ALL
"""
