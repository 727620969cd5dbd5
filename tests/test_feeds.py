"""Feeds compared with each other, against reference SQL on plain and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from loomwork.operators.joins import join_checked
from loomwork.operators.quality import ExpectationFailed
from loomwork.plans import feeds
from oracle import assert_same

CASES = [
    (feeds.customer_order_coverage, feeds.CUSTOMER_ORDER_COVERAGE_SQL),
    (feeds.resent_file_check, feeds.RESENT_FILE_CHECK_SQL),
    (feeds.orders_customer_as_of, feeds.ORDERS_CUSTOMER_AS_OF_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_coverage_counts_its_sides(spark, sf_small):
    sides = Observation("sides")
    rows = feeds.customer_order_coverage(spark, sf_small, sides).collect()
    assert sides.get == {s: sum(r["side"] == s for r in rows) for s in ("both", "left_only", "right_only")}


def test_checked_join_stops_at_a_repeated_key(spark):
    left, right = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "d")], "k int, x string"), spark.createDataFrame([(2, 5), (2, 6), (3, 7)], "k int, y int")
    rows = join_checked(left, right, "k", unique="left").select("side", "x", "y").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("left_only", "a", None), ("both", "b", 5), ("both", "b", 6), ("left_only", "c", None), ("left_only", "d", None), ("right_only", None, 7),
    ]))
    with pytest.raises(ExpectationFailed, match="right side holds k = 2"):
        join_checked(left, right, "k")
