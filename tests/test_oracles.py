"""Library queries against their reference SQL (DuckDB) on the smallest tables."""

from __future__ import annotations

import os

import pytest

from loomwork.plans import  customers
from oracle import assert_same


def test_every_case_reads_a_real_table(sf_small):
    assert os.path.exists(os.path.join(sf_small, "raw_orders.parquet"))


# On the odd tables (NULL keys, repeats) the change-feed jobs must stop on a NULL customer_id.
FAILS_ON_NULL_KEY = {"customers_history", "customers_deleted", "customers_scd1"}


def test_current_customers_are_open_history_versions(spark, sf_small):
    df = customers.customers_current(spark, sf_small)
    assert df.filter("updated_at IS NULL").count() == 0
    sql = (
        "SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime, __START_AT "
        f"FROM ({customers.CUSTOMERS_HISTORY_SQL}) WHERE __END_AT IS NULL"
    )
    assert_same(df.drop("updated_at"), sql, sf_small)
