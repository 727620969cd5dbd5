"""Row filters and column masks by viewer group.

These transform data for a viewer; they are not access control.  Policies
deny by default: a row is visible only when one of the viewer's groups has a
filter condition that is true for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_policy(df: DataFrame, policy: dict[str, Column], groups: set[str]) -> DataFrame:
    """Rows visible to a viewer in ``groups``; no matching group means no rows."""
    conds = [F.coalesce(cond, F.lit(False)) for g, cond in policy.items() if g in groups]
    if not conds:
        return df.limit(0)
    return df.filter(reduce(lambda a, b: a | b, conds))


def mask_columns(df: DataFrame, masks: dict[str, list[tuple[str | None, Column]]], groups: set[str]) -> DataFrame:
    """Replace columns by the first mask whose group the viewer belongs to.

    ``masks[col]`` is an ordered list of (group, expression); a group of None
    is the default for everyone else.
    """
    out = []
    for c in df.columns:
        if c not in masks:
            out.append(F.col(c))
            continue
        chosen = None
        for group, expr in masks[c]:
            if group is None or group in groups:
                chosen = expr
                break
        out.append((chosen if chosen is not None else F.col(c)).alias(c))
    return df.select(*out)


def partial_email(c: str, keep: int = 2) -> Column:
    """First ``keep`` characters, '***@', then the text after the first '@'."""
    return F.concat(F.substring(F.col(c), 1, keep), F.lit("***@"), F.regexp_extract(F.col(c), "^[^@]*@(.*)$", 1))


def keep_prefix(c: str, n: int, fill: str) -> Column:
    """First ``n`` characters followed by a fixed filler."""
    return F.concat(F.substring(F.col(c), 1, n), F.lit(fill))
