"""Search over the help centre's articles, and cutting them into passages.

* ``hybrid_search``    articles for what visitors typed, by words and by vectors together
* ``chunk_headings``   one passage for each section of an article
* ``chunk_semantic``   passages that end where neighbouring sentences speak of something else

Passages follow each other without gaps, so their texts put together are the article.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.udfs import ship_package, vectorized
from loomwork.operators import text as T
from loomwork.operators import vectors as V
from loomwork.sources.tables import table

#: Queries that one pass over the articles answers; more take further passes.
QUERY_BLOCK = 1_000


# --------------------------------------------------------------------------
# Hybrid search


def _best_of_batches(queries: pd.DataFrame, weights: dict[str, np.ndarray], k: int, word_share: float):
    """Score articles against all queries of a block, keeping each batch's best k of each query."""
    ids, sizes = queries["query_id"].to_numpy(), queries["v"].map(lambda v: 0 if v is None else len(v)).to_numpy()
    vectors = {int(n): np.vstack(queries["v"][sizes == n].to_list()) for n in set(sizes) - {0}}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, near = np.zeros((len(batch), len(ids))), np.zeros((len(batch), len(ids)))
            for row, (terms, norm) in enumerate(zip(batch["terms"], batch["norm"])):
                for term in terms if terms is not None else ():
                    words[row] += weights[term["term"]] * term["weight"] / norm
            lengths = batch["v"].map(lambda v: 0 if v is None else len(v)).to_numpy()
            for size, own in vectors.items():
                rows = np.flatnonzero(lengths == size)
                if len(rows):
                    near[np.ix_(rows, sizes == size)] = np.vstack(batch["v"].iloc[rows].to_list()) @ own.T
            scores = np.round(word_share * words + (1 - word_share) * near, 9)
            articles = batch["article_id"].to_numpy()
            for place, query in enumerate(ids):
                best = np.lexsort((articles, -scores[:, place]))[:k]
                yield pd.DataFrame({
                    "query_id": query, "article_id": articles[best], "score": scores[best, place],
                    "word_similarity": words[best, place], "vector_similarity": near[best, place],
                })

    return run


def hybrid_ranking(queries: DataFrame, articles: DataFrame, k: int, word_share: float = 0.3) -> DataFrame:
    """The k best articles for each query: ``word_share`` times TF-IDF cosine plus the rest times vector cosine.

    A missing, zero or differently long vector counts as 0, as does a text without words.
    Ties go to the smaller article_id.  Every article is scored once for each block of queries,
    where it is read; only k rows per query and batch are compared afterwards.
    """
    spark = articles.sparkSession
    ship_package(spark)
    n = articles.count()
    counts = T.term_counts(articles, "article_id", "text")
    idf = counts.groupBy("term").agg((F.log((1.0 + n) / (1.0 + F.count("*"))) + 1.0).alias("idf"))
    asked = T.term_counts(queries, "query_id", "text").join(idf, "term", "left").select(
        "query_id", "term", (F.col("term_count") * F.coalesce("idf", F.lit(math.log(1.0 + n) + 1.0))).alias("weight")
    )

    def unit(df: DataFrame, key: str) -> DataFrame:
        clean = V.clean_vectors(df.select(key, "embedding"), key, "embedding")
        return clean.select(key, F.transform("__v", lambda x: x / F.col("__norm")).alias("v"))

    found = []
    blocks = -(-queries.count() // QUERY_BLOCK)
    for block in range(blocks):
        here = F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block
        some = queries.where(here).select("query_id").join(unit(queries, "query_id"), "query_id", "left").orderBy("query_id").toPandas()
        if some.empty:
            continue
        place, weights = {q: i for i, q in enumerate(some["query_id"])}, {}
        terms = asked.where(here).toPandas()
        norms = np.sqrt((terms["weight"] ** 2).groupby(terms["query_id"]).sum())
        for query, term, weight in terms.itertuples(index=False):
            weights.setdefault(term, np.zeros(len(place)))[place[query]] = weight / norms[query]
        wanted = spark.createDataFrame([(t,) for t in weights], "term string").withColumn("wanted", F.lit(True))
        weighted = counts.join(idf, "term").join(wanted, "term", "left").withColumn("weight", F.col("term_count") * F.col("idf"))
        by_article = weighted.groupBy("article_id").agg(
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
            F.collect_list(F.when(F.col("wanted"), F.struct("term", "weight"))).alias("terms"),
        )
        rows = articles.select("article_id").join(by_article, "article_id", "left").join(unit(articles, "article_id"), "article_id", "left")
        found.append(rows.mapInPandas(
            _best_of_batches(some, weights, k, word_share),
            "query_id long, article_id long, score double, word_similarity double, vector_similarity double",
        ))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, article_id long, score double, word_similarity double, vector_similarity double")
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionByName(more)
    ranked = T.top_k(scored, "query_id", "score", "article_id", k)
    return ranked.select("query_id", F.col("rank").cast("int"), "article_id", "score", "word_similarity", "vector_similarity")


def hybrid_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten best help articles for each query that visitors typed."""
    return hybrid_ranking(table(spark, data_dir, "help_queries"), table(spark, data_dir, "help_articles"), k)


# --------------------------------------------------------------------------
# Passages by heading

_LINE = re.compile(r"[^\n]*\n|[^\n]+")
_HEADING = re.compile(r" {0,3}(#{1,6})(?:[ \t]+(.*?))??(?:[ \t]+#+)?[ \t]*\r?\n?$")
_FENCE = re.compile(r" {0,3}(`{3,}|~{3,})(.*)")
_SECTION_SCHEMA = "array<struct<chunk_index:int,headings:array<string>,char_start:int,char_end:int,text:string>>"


def _sections(text: str, deepest: int) -> list[tuple[int, tuple[str, ...]]]:
    """Where each section begins, and the headings above it, its own the last.

    Lines inside a fenced code block are no headings.  Text before the first heading is a
    section without one.
    """
    found, path, fence, at = [(0, ())], {}, None, 0
    for line in _LINE.findall(text):
        mark = _FENCE.match(line)
        if fence:
            if mark and mark[1].startswith(fence) and not mark[2].strip():
                fence = None
        elif mark and not (mark[1][0] == "`" and "`" in mark[2]):
            fence = mark[1]
        elif (heading := _HEADING.match(line)) and len(heading[1]) <= deepest:
            level = len(heading[1])
            path = {k: v for k, v in path.items() if k < level} | {level: heading[2] or ""}
            found.append((at, tuple(path.values())))
        at += len(line)
    return found[1:] if len(found) > 1 and not text[: found[1][0]].strip() else found


def _parts(text: str, start: int, end: int, size: int) -> Iterator[tuple[int, int]]:
    """Spans of at most ``size`` characters, cut after a paragraph if one ends there, else a line, sentence or word."""
    while end - start > size:
        cuts = (text.rfind(mark, start, start + size) + len(mark) for mark in ("\n\n", "\n", ". ", " "))
        cut = next((c for c in cuts if start + size // 4 < c <= start + size), start + size)
        yield start, cut
        start = cut
    yield start, end


def heading_chunks(text: str | None, deepest: int = 3, size: int = 1500) -> list[dict]:
    """Passages of a Markdown text, one per heading down to level ``deepest``, at most ``size`` characters each."""
    if not text:
        return []
    sections = _sections(text, deepest)
    starts = [0, *(at for at, _ in sections[1:]), len(text)]
    spans = [(path, *span) for (_, path), a, b in zip(sections, starts, starts[1:]) for span in _parts(text, a, b, size)]
    return [{"chunk_index": k, "headings": list(p), "char_start": a, "char_end": b, "text": text[a:b]} for k, (p, a, b) in enumerate(spans)]


def chunk_headings(spark: SparkSession, data_dir: str, deepest: int = 3, size: int = 1500) -> DataFrame:
    """Help articles cut at headings of level 1 to 3, with the headings above each passage."""
    cut = vectorized(lambda texts: texts.map(lambda t: heading_chunks(t, deepest, size)), _SECTION_SCHEMA)
    return table(spark, data_dir, "help_articles").select("article_id", F.inline(cut("text")))


# --------------------------------------------------------------------------
# Passages by meaning

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n\s*")
_PASSAGE_SCHEMA = "array<struct<chunk_index:int,char_start:int,char_end:int,similarity:double,text:string>>"
Encoder = Callable[[list[str]], np.ndarray]


def _term_counts(texts: list[str], columns: int) -> np.ndarray:
    """Lower-case words of each text, counted in columns by their checksum; each row has unit length."""
    counts = np.zeros((len(texts), columns))
    for row, text in enumerate(texts):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            counts[row, zlib.crc32(word.encode()) % columns] += 1
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)


def fit_encoder(articles: DataFrame, sample: int = 5_000, columns: int = 2_048, penalty: float = 0.1) -> Encoder:
    """An encoder that gives any text a vector like those that the articles already have.

    It is a linear map from word counts to vectors, fitted to ``sample`` articles at most.
    Vectors are taken from their mean, so that texts without anything particular are near none.
    """
    known = V.clean_vectors(articles.where("text IS NOT NULL"), "article_id", "embedding")
    usual = known.groupBy("__dim").count().orderBy(F.desc("count"), "__dim").first()
    if usual is None:
        return lambda texts: np.zeros((len(texts), 1))
    rows = known.where(F.col("__dim") == usual[0]).orderBy(F.xxhash64("article_id"), "article_id").limit(sample).select("text", "__v").toPandas()
    x, y = _term_counts(rows["text"].to_list(), columns), np.vstack(rows["__v"].to_list())
    middle = x.mean(axis=0)
    x = x - middle
    weights = np.linalg.solve(x.T @ x + penalty * np.eye(columns), x.T @ (y - y.mean(axis=0)))
    return lambda texts: (_term_counts(texts, columns) - middle) @ weights


def semantic_chunks(text: str | None, encoder: Encoder, threshold: float) -> list[dict]:
    """Passages of a text, cut between sentences whose vectors have a cosine below ``threshold``.

    ``similarity`` is the cosine at the cut before a passage, NULL for the first.
    """
    if not text:
        return []
    starts = [0, *(m.end() for m in _SENTENCE_END.finditer(text) if 0 < m.end() < len(text)), len(text)]
    vectors = encoder([text[a:b] for a, b in zip(starts, starts[1:])])
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    near = (units[1:] * units[:-1]).sum(axis=1)
    cuts = [(0, None), *((starts[k + 1], float(s)) for k, s in enumerate(near) if s < threshold)]
    ends = [*(at for at, _ in cuts[1:]), len(text)]
    return [
        {"chunk_index": k, "char_start": a, "char_end": b, "similarity": s, "text": text[a:b]} for k, ((a, s), b) in enumerate(zip(cuts, ends))
    ]


def chunk_semantic(spark: SparkSession, data_dir: str, threshold: float = 0.3, encoder: Encoder | None = None) -> DataFrame:
    """Help articles cut where the meaning of neighbouring sentences changes.

    Without an ``encoder``, one is fitted to the vectors that the articles have.
    """
    articles = table(spark, data_dir, "help_articles")
    encoder = encoder or fit_encoder(articles)
    cut = vectorized(lambda texts: texts.map(lambda t: semantic_chunks(t, encoder, threshold)), _PASSAGE_SCHEMA)
    return articles.select("article_id", F.inline(cut("text")))
