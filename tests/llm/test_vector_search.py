"""Exact vector search against plain sums of products."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.llm import vector_search
from oracle import assert_same


def plain(rows, k, is_query):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = set()
    for query in {i for i, _ in rows if is_query(i)}:
        asked = min(v for i, v in rows if i == query)
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in rows if i != query and len(v) == len(asked))
        out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_search_with_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(k, [rng.randrange(-3, 4) for _ in range(20)]) for k in range(700)]
    rows += [(1000 + k, rows[7][1]) for k in range(300)]
    rows += [(2000, None), (2001, [1, None]), (None, [1] * 20), (2005, []), (2010, [5, 6]), (2011, [1, 1]), (2012, [1, 1]), (0, [9] * 20)]
    table = spark.createDataFrame([(i, v, 0, 1) for i, v in rows], "vec_id long, vector array<long>, score int, rank int")
    for queries, least in ((1 << 14, 1 << 10), (20, 50)):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", queries)
        monkeypatch.setattr(vector_search, "LEAST_BLOCK", least)
        found = vector_search.top_inner_products(table, F.col("vec_id") % 10 == 0, 4).collect()
        assert set(map(tuple, found)) == plain(rows, 4, lambda i: i % 10 == 0)
        assert len(found) == len(set(found))
    assert vector_search.top_inner_products(table.limit(0), F.lit(True), 4).count() == 0
    assert vector_search.top_inner_products(table, F.lit(False), 4).count() == 0


def test_large_numbers_stay_exact():
    vectors = np.array([[1 << 30, 1], [1 << 30, 2], [1 << 30, 0]])
    found = list(vector_search.search_block(np.array([9]), np.array([[1 << 30, 1]]), np.arange(3), vectors, 2))
    assert [(i, s) for _, ids, scores in found for i, s in zip(ids, scores)] == [(1, (1 << 60) + 2), (0, (1 << 60) + 1)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_embeddings_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(vector_search.embedding_products(spark, data_dir), vector_search.EMBEDDING_PRODUCTS_SQL, data_dir)
