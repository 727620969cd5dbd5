"""Exact search for the vectors with the greatest inner products, by branch and bound over columns.

Vectors lie column by column.  The search adds up the products of one block of dimensions
after another, those with the most weight first.  What the remaining dimensions can still add
is at most the product of the remaining lengths; a vector that cannot reach a query's k-th
best score with it is dropped, and the rest move together before the next block.

Queries and vectors are dealt out in blocks, and each task searches one block of vectors for
one block of queries.  A task returns k rows for each of its queries, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.udfs import ship_package
from loomwork.sources.tables import table

#: Most queries and vectors in one task, and fewest vectors worth a task of their own.
QUERY_BLOCK, VECTOR_BLOCK, LEAST_BLOCK = 1 << 14, 1 << 18, 1 << 10
_DIMENSIONS, _QUERIES, _VECTORS = 8, 128, 1 << 13
_SCHEMA = "query_id long, vec_id long, score long"


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each row, ties to the lesser id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], ids[kept], scores[kept]


def _possible(queries: np.ndarray, vectors: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, column and score of every pair that reaches the row's floor; ``vectors`` has one row a dimension."""
    dims = len(vectors)
    ends = [*range(_DIMENSIONS, dims, _DIMENSIONS), dims]
    rest = [(np.sqrt((queries[:, e:].astype(float) ** 2).sum(1)), np.sqrt((vectors[e:].astype(float) ** 2).sum(0))) for e in ends]
    scores, first = np.zeros((len(queries), vectors.shape[1]), queries.dtype), 0
    rows = columns = None
    for end, (query_rest, vector_rest) in zip(ends, rest):
        if rows is None:
            scores = scores + queries[:, first:end] @ vectors[first:end]
            reach = np.multiply.outer(query_rest, vector_rest)
            alive = scores + reach * (1 + 1e-9) + 1e-3 >= floor[:, None]
            if end == dims or np.count_nonzero(alive) * 8 < alive.size:
                rows, columns = np.nonzero(alive)
                scores = scores[rows, columns]
        else:
            for d in range(first, end):
                scores = scores + queries[rows, d] * vectors[d, columns]
            alive = scores + query_rest[rows] * vector_rest[columns] * (1 + 1e-9) + 1e-3 >= floor[rows]
            rows, columns, scores = rows[alive], columns[alive], scores[alive]
        first = end
    return rows, columns, scores


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Query id, vector id and score of each query's k best vectors with another id, some queries at a time.

    ``queries`` and ``vectors`` are whole numbers, one row each.  Sums up to 2^53 are exact as
    floating-point numbers; beyond that, Python's numbers take over.
    """
    if not len(queries) or not len(vectors):
        return
    peak = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if peak < 1 << 53 else object
    order = np.argsort(-np.abs(queries.astype(float)).sum(0), kind="stable")
    queries, columns = queries[:, order].astype(kind), np.ascontiguousarray(vectors[:, order].T).astype(kind)
    # A small first part gives every query a floor for the others.
    parts = [0, *range(min(256, len(vectors)), len(vectors), _VECTORS), len(vectors)]
    for at in range(0, len(queries), _QUERIES):
        some, own = queries[at : at + _QUERIES], query_ids[at : at + _QUERIES]
        floor = np.full(len(some), -np.inf)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        for low, high in zip(parts[:-1], parts[1:]):
            rows, places, scores = _possible(some, columns[:, low:high], floor)
            found = ids[low:high][places]
            other = found != own[rows]
            best = _best(*(np.concatenate(c) for c in zip(best, (rows[other], found[other], scores[other]))), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(some)) == k)
            floor[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield own[best[0]], best[1], best[2].astype(np.int64)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vec_col: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the greatest inner product with each query.

    ``vec_col`` holds arrays of whole numbers.  Every vector is compared with every query of the
    same length but that of its own id; ties go to the lesser id.  Rows with a NULL id, a NULL
    vector or a NULL in it take no part.  Of several queries with one id, the least vector
    counts.  A score that does not fit a long stops the job.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<long>").alias("v"), is_query.alias("q"),
    ).where("id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL)")
    n_vectors, n_queries = rows.agg(F.count("*"), F.count(F.when(F.col("q"), 1))).first()
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_vectors // LEAST_BLOCK))
    blocks, stripes = max(1, -(-n_queries // QUERY_BLOCK)), max(1, tasks, -(-n_vectors // VECTOR_BLOCK))

    def dealt(df: DataFrame, query: bool) -> DataFrame:
        own, all_others = (blocks, stripes) if query else (stripes, blocks)
        places = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(all_others - 1)))
        block, stripe = places if query else places[::-1]
        return df.select("id", "v", F.size("v").alias("dims"), F.lit(query).alias("q"), block.alias("block"), stripe.alias("stripe"))

    def search(cell: pa.Table) -> pa.Table:
        asked = cell["q"].to_numpy()
        ids, dims = cell["id"].to_numpy(), cell["dims"][0].as_py()
        numbers = cell["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), dims)
        found = list(search_block(ids[asked], numbers[asked], ids[~asked], numbers[~asked], k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    queries = rows.where("q").groupBy("id").agg(F.min("v").alias("v"))
    cells = dealt(queries, True).unionByName(dealt(rows, False)).groupBy("dims", "block", "stripe")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = cells.applyInArrow(search, _SCHEMA).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best neighbours of every 50th embedding, with components in steps of 1/256 rounded down.

    Vectors with a NULL, infinite or undefined component take no part.
    """
    x = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    embeddings = table(spark, data_dir, "embeddings").where(f"embedding IS NOT NULL AND forall(embedding, x -> {x})")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(embeddings.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5)


EMBEDDING_PRODUCTS_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
           FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
p AS (SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v::DOUBLE[], c.v::DOUBLE[]) AS BIGINT) AS score
      FROM v q JOIN v c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id AND len(q.v) = len(c.v))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM p QUALIFY rank <= 5
"""
