"""Jobs without an exact reference query, checked by their laws and error bounds."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from loomwork.plans import clicks, corpus, health


def test_daily_users_within_five_percent(spark, sf_mid):
    got = clicks.daily_users_approx(spark, sf_mid).toPandas()
    exact = clicks.events(spark, sf_mid).filter(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("n")
    ).toPandas()
    m = got.merge(exact, on="event_date")
    assert len(m) == len(exact) == len(got)
    assert (abs(m.approx_users - m.users) <= 0.05 * m.users).all()
    assert (m.events == m.n).all()


def test_revenue_quantiles_rank_error(spark, sf_mid):
    got = clicks.revenue_quantiles_approx(spark, sf_mid).toPandas()
    p = clicks.events(spark, sf_mid).filter(F.col("event_name") == "finalize").select(
        "device", F.col("ecommerce.purchase_revenue_in_usd").alias("r")
    ).filter(F.col("device").isNotNull() & F.col("r").isNotNull()).toPandas()
    for _, row in got.iterrows():
        vals = np.sort(p[p.device == row.device].r.to_numpy())
        assert len(vals) == row.n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(vals, row[col], side="left")
            hi = np.searchsorted(vals, row[col], side="right")
            assert row[col] in vals
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_log_rekey_laws(spark, sf_mid):
    out = clicks.log_rekey(spark, sf_mid).toPandas()
    log = spark.read.parquet(f"{sf_mid}/click_log.parquet").dropDuplicates(["topic", "partition", "offset"]).toPandas()
    assert len(out) == len(log)
    assert out.groupby("key").new_partition.nunique().max() == 1
    for _, g in out.groupby("new_partition"):
        assert sorted(g.new_offset) == list(range(len(g)))
    ts = log.set_index(["topic", "partition", "offset"]).timestamp
    out["ts"] = [ts[(t, p, o)] for t, p, o in zip(out.topic, out.partition, out.offset)]
    for _, g in out[out.key.notna()].groupby("key"):
        g = g.sort_values(["ts", "topic", "partition", "offset"])
        assert g.new_offset.is_monotonic_increasing


def _sentences(text):
    cuts = [m.end(1) for m in re.finditer(r"[.!?](\s+)(?=[^\W\d_])", text) if text[m.end(1)].isupper()]
    spans, start = [], 0
    for c in cuts + [len(text)]:
        piece = text[start:c]
        s = piece.strip()
        if s:
            off = start + (len(piece) - len(piece.lstrip()))
            spans.append((off, off + len(s), s))
        start = c
    return spans


def test_chunk_sentences_offsets(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").toPandas()
    got = corpus.chunk_sentences(spark, sf_small).toPandas()
    for _, d in docs.dropna(subset=["text"]).head(60).iterrows():
        sents = _sentences(d.text)
        want = []
        for ci, i in enumerate(range(0, len(sents), 4)):
            part = sents[i:i + 5]
            want.append((ci, part[0][0], part[-1][1], " ".join(s for _, _, s in part)))
        mine = got[got.doc_id == d.doc_id].sort_values("chunk_index")
        assert [tuple(r) for r in mine[["chunk_index", "char_start", "char_end", "text"]].itertuples(index=False)] == want


def test_mahalanobis_and_pca_match_numpy(spark, sf_mid):
    df = spark.read.parquet(f"{sf_mid}/health_records.parquet").toPandas()
    c = df.dropna(subset=["BMI", "Age", "income"])
    x = c[["BMI", "Age", "income"]].to_numpy(dtype=float)
    inv = np.linalg.inv(np.cov(x, rowvar=False))
    d = x - x.mean(axis=0)
    want = np.sqrt(np.einsum("ij,jk,ik->i", d, inv, d))
    got = health.health_mahalanobis(spark, sf_mid).toPandas()
    assert np.allclose(np.sort(got.distance.to_numpy()), np.sort(want), rtol=1e-6)
    c4 = df.dropna(subset=["BMI", "Age", "Education", "income"])[["BMI", "Age", "Education", "income"]]
    vals = np.sort(np.linalg.eigvalsh(np.cov(c4.to_numpy(dtype=float), rowvar=False)))[::-1]
    pca = health.health_pca(spark, sf_mid).orderBy("component").toPandas()
    assert np.allclose(pca.explained_variance.to_numpy(), vals, rtol=1e-6)
    assert abs(pca.explained_ratio.sum() - 1) < 1e-9


def test_bm25_and_context_are_consistent(spark, sf_small):
    ranks = corpus.bm25_search(spark, sf_small).toPandas()
    ctx = corpus.assemble_context(spark, sf_small).toPandas()
    for _, row in ctx.iterrows():
        mine = ranks[ranks.item_id == row.item_id].sort_values("rank").doc_id.tolist()
        assert list(row.doc_ids) == mine
