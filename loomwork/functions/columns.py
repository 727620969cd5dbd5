"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text accepted by the order feeds: date, 'T' or blank, time,
# optional fraction, optional 'Z'.  Anything else ('', 'n/a', '03/14/2022 10:00')
# is not a valid timestamp.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

# Email rule of the customer change feed, applied as written (case-sensitive,
# no trimming).
CUSTOMER_EMAIL = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c) -> Column:
    """Text to a UTC timestamp; invalid text (month 13, '', 'n/a') is NULL."""
    c = col_of(c)
    text = F.regexp_replace(c, "Z$", "")
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(F.regexp_replace(text, "T", " ")))


def epoch_seconds(c) -> Column:
    return F.timestamp_seconds(col_of(c))


def epoch_millis(c) -> Column:
    return F.timestamp_millis(col_of(c))


def epoch_micros(c) -> Column:
    return F.timestamp_micros(col_of(c))


def rule_holds(rule: Column) -> Column:
    """A data-quality rule passes only when it is true; NULL counts as broken."""
    return F.coalesce(rule, F.lit(False))


def age_group(c) -> Column:
    """Half-open decade bands; negative or NULL ages are 'Unknown'.

    Bands: '0-9', '10-19', '20-29', '30-39', '40-49', then '50+'.
    """
    a = col_of(c)
    return (
        F.when(a.isNull() | (a < 0), "Unknown")
        .when(a < 10, "0-9")
        .when(a < 20, "10-19")
        .when(a < 30, "20-29")
        .when(a < 40, "30-39")
        .when(a < 50, "40-49")
        .otherwise("50+")
    )


def cholesterol_group(c) -> Column:
    """Cholesterol codes 0, 1, 2 as 'Normal', 'Above Average', 'High'; else 'Unknown'."""
    v = col_of(c)
    return (
        F.when(v == 0, "Normal")
        .when(v == 1, "Above Average")
        .when(v == 2, "High")
        .otherwise("Unknown")
    )


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    secs = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return (secs / F.lit(86_400_000_000)).cast("bigint")
