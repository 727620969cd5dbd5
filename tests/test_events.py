"""Alerts, errors near purchases, token windows and table cells; the small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loomwork.functions.alerts import register_throttled_alerts
from loomwork.plans import corpus, events
from oracle import assert_same


def throttled(rows, hours):
    out, last = [], {}
    for user, time, event in sorted(rows):
        if user in last and time - last[user][1] < dt.timedelta(hours=hours):
            last[user][3] += 1
        else:
            last[user] = [user, time, event, 0]
            out.append(last[user])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_alerts_equal_a_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {
        (r["user_id"], r["ts"], r["event_id"]) for r in spark.read.parquet(f"{data_dir}/events.parquet").collect()
        if r["event_type"] == "error" and r["user_id"] is not None and r["ts"] is not None
    }
    for hours in (24, 300):
        assert sorted(map(tuple, events.error_alerts_throttled(spark, data_dir, hours).collect())) == throttled(rows, hours)


def test_alerts_from_sql_on_any_table(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 3, 1)
    rows = [(rng.choice("ab"), start + dt.timedelta(hours=rng.randrange(100)), k) for k in range(60)]
    rows += [("c", start, 1), ("c", start + dt.timedelta(hours=6), 2)]
    spark.createDataFrame(rows, "host string, seen timestamp_ntz, line int").createOrReplaceTempView("failures")
    register_throttled_alerts(spark)
    found = spark.sql("SELECT host, seen, line, suppressed FROM throttled_alerts(TABLE(failures), 'host', 'seen', 'line', 6)")
    assert sorted(map(tuple, found.collect())) == throttled(rows, 6)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_errors_near_purchases(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(events.errors_near_purchases(spark, data_dir), events.ERRORS_NEAR_PURCHASES_SQL, data_dir)
    assert_same(events.errors_near_purchases(spark, data_dir, 3600), events.ERRORS_NEAR_PURCHASES_SQL.replace("300000000", "3600000000"), data_dir)


def test_token_windows(spark, sf_small):
    found = [tuple(w.values()) for w in corpus.token_windows(" a\xa0b\x1cc  d\ne ", 3, 1)]
    assert found == [(0, 3, 1, 9, "a\xa0b\x1cc  d"), (1, 2, 8, 11, "d\ne")]
    assert corpus.token_windows(None, 3, 1) == corpus.token_windows(" \n", 3, 1) == []
    texts = {r["doc_id"]: r["text"] for r in corpus.documents(spark, sf_small).collect()}
    chunks = corpus.chunk_tokens(spark, sf_small).collect()
    assert {r["doc_id"] for r in chunks} == {k for k, t in texts.items() if t and t.strip()}
    for r in chunks:
        assert r["text"] == texts[r["doc_id"]][r["char_start"] : r["char_end"]] and len(r["text"].split()) == r["token_count"] <= 512
    with pytest.raises(ValueError):
        corpus.chunk_tokens(spark, sf_small, 64, 64)


def test_table_cells(spark, tmp_path):
    page = "<p>no</p><TABLE><tr><th>a&amp;lt; </th><td>&#65;&nbsp;<b>x</b>\n y&#39;</td></tr><tr><td></td></tr></TABLE><table><tr><td>2</td></tr></table>"
    spark.createDataFrame([(1, page), (2, None), (3, "<p>none</p>")], "page_id long, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(map(tuple, corpus.pages_to_cells(spark, str(tmp_path)).collect())) == [
        (1, 0, 0, 0, "a&lt;"), (1, 0, 0, 1, "&#65; x y'"), (1, 0, 1, 0, ""), (1, 1, 0, 0, "2"),
    ]
