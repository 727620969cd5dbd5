"""Tables kept up to date by streams: every order of arrival and every stop gives the same rows."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loomwork.sources.tables import table
from loomwork.streaming import carts, dashboard
from oracle import assert_same

CASES = [(dashboard.customer_dashboard, dashboard.CUSTOMER_DASHBOARD_SQL), (carts.abandoned_carts, carts.ABANDONED_CARTS_SQL)]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql,names,module", [
    (*CASES[0], ["customer_cdc", "raw_orders", "raw_order_status"], dashboard), (*CASES[1], ["click_log"], carts),
], ids=["dashboard", "carts"])
def test_any_order_of_arrival_and_a_stop(spark, sf_small, tmp_path, monkeypatch, job, sql, names, module):
    data, root = str(tmp_path / "data"), str(tmp_path / "out")
    parts = {name: table(spark, sf_small, name).withColumn("part", F.pmod(F.xxhash64(*table(spark, sf_small, name).columns), F.lit(3))) for name in names}

    def arrive(k):
        for name, rows in parts.items():
            rows.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")

    arrive(2)
    job(spark, data, root).count()
    arrive(0)
    write, calls = module.write_batch, []

    def stop_at_the_second_write(df, target, batch_id):
        write(df, target, batch_id)
        calls.append(target)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(module, "write_batch", stop_at_the_second_write)
    with pytest.raises(StreamingQueryException):
        job(spark, data, root)
    monkeypatch.setattr(module, "write_batch", write)
    arrive(1)
    assert_same(job(spark, data, root), sql, sf_small)
