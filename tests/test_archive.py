"""Archives in other formats read back unchanged, and comparisons that notice every difference."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from loomwork.plans import archive
from loomwork.sources.archives import read_fixed_width, read_xml, write_fixed_width, write_xml
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_nothing_is_lost(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(archive.order_archive_check(spark, data_dir), archive.ORDER_ARCHIVE_CHECK_SQL, data_dir)


def test_exact_values_survive(spark, tmp_path):
    rows = [
        (1, 0.1 + 0.2, dt.datetime(2022, 3, 1, 1, 2, 3, 456789), "<a> & b"), (2, 1e300, dt.datetime(1969, 12, 31, 23, 59, 59, 1), "é  x"),
        (3, None, None, None), (3, None, None, None), (-4, 5e-324, dt.datetime(2022, 1, 1), "x"),
    ]
    df = spark.createDataFrame(rows, "k long, price double, at timestamp, name string")
    widths = {"k": 6, "price": 26, "at": 32, "name": 10}
    write_xml(df, str(tmp_path / "xml"), "row")
    write_fixed_width(df, str(tmp_path / "text"), widths)
    for copy in (read_xml(spark, str(tmp_path / "xml"), "row", df.schema), read_fixed_width(spark, str(tmp_path / "text"), widths, df.schema)):
        assert tuple(archive.compare_rows(df, copy).first()) == (5, 5, 0, 0)


@pytest.mark.parametrize("value", ["too long", " x", "a\nb", ""])
def test_values_that_would_change_stop_the_write(spark, tmp_path, value):
    with pytest.raises(PySparkException, match="does not fit"):
        write_fixed_width(spark.createDataFrame([(value,)], "name string"), str(tmp_path / "text"), {"name": 5})


def test_comparison_counts_repeats_and_nulls(spark):
    a, b = (spark.createDataFrame(rows, "x int, y string") for rows in ([(1, "a"), (1, "a"), (None, None)], [(1, "a"), (None, None), (None, None), (2, "b")]))
    assert tuple(archive.compare_rows(a, b).first()) == (3, 4, 1, 2)
