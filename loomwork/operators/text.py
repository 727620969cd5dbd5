"""Corpus operators: tokens, term statistics, retrieval scores and chunking.

Per-string work (lower-casing, regex tokenization, slicing) stays in
built-in expressions on arrays; the corpus-level work (document
frequencies, postings joins, rankings) is grouping and joining.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.udfs import ship_package

# Maximal runs of Unicode letters (general category L).
LETTER_RUN = r"\p{L}+"
# Runs of two or more word characters: Unicode letters, digits, underscore.
WORD_RUN = r"[\p{L}\p{Nd}_]{2,}"


def token_array(text: Column, pattern: str = LETTER_RUN) -> Column:
    """Lower-cased tokens of a text as an array; NULL text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0), F.array().cast("array<string>"))


def whitespace_tokens(text: Column) -> Column:
    """Tokens split on white space, case and punctuation kept."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0), F.array().cast("array<string>"))


def tokens(df: DataFrame, id_col: str, text_col: str, pattern: str = LETTER_RUN) -> DataFrame:
    """One row per token: (id, position, token)."""
    return df.select(id_col, F.posexplode(token_array(F.col(text_col), pattern)).alias("position", "token")).select(
        id_col, F.col("position").cast("int"), "token"
    )


def words_by_id(df: DataFrame, id_col: str, text_col: str, tokenize=token_array) -> DataFrame:
    """(id, copies, words): all tokens of each id, and how many rows it has.

    Whole texts are moved, which takes less room than their terms, and whatever is then
    counted or joined by id stays where it is.
    """
    texts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"), F.collect_list(text_col).alias("texts"))
    return texts.select(id_col, "copies", F.flatten(F.transform("texts", lambda text: tokenize(text))).alias("words"))


def words_in_place(df: DataFrame, id_col: str, text_col: str, tokenize=token_array) -> DataFrame:
    """The rows of ``words_by_id``, but only texts whose id has several rows are moved."""
    ids = df.groupBy(id_col).count().where("count > 1").select(F.col(id_col).alias("__again")).checkpoint()
    single = df.select(id_col, F.lit(1).cast("long").alias("copies"), tokenize(F.col(text_col)).alias("words"))
    if ids.isEmpty():
        return single
    same = F.col(id_col).eqNullSafe(F.col("__again"))
    return single.join(ids, same, "left_anti").unionByName(words_by_id(df.join(ids, same, "left_semi"), id_col, text_col, tokenize))


def term_counts(df: DataFrame, id_col: str, text_col: str, pattern: str = LETTER_RUN) -> DataFrame:
    """(id, term, term_count) for every term occurring in a document.

    Each document's words are sorted and counted by themselves, so a task holds the terms of
    one document at a time rather than those of all its documents.
    """
    words = words_by_id(df, id_col, text_col, lambda text: token_array(text, pattern)).select(id_col, F.sort_array("words").alias("words"))
    # Where each term's run of equal words begins.
    first = F.transform("words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i - 1)), i))
    runs = words.select(id_col, "words", F.array_compact(first).alias("first"))
    counted = F.transform("first", lambda at, run: F.struct(
        F.get("words", at).alias("term"), (F.coalesce(F.get("first", run + 1), F.size("words")) - at).cast("long").alias("term_count")
    ))
    return runs.select(id_col, F.inline(counted))


def bigrams(tok: Column) -> Column:
    """Adjacent token pairs of a token array, joined by one space.

    Pass a column reference, not an expression: the array is read once per
    element inside the lambda.
    """
    return F.transform(pair_array(tok), lambda p: F.concat_ws(" ", p["first"], p["second"]))


def pair_array(tok: Column) -> Column:
    """Adjacent token pairs as structs (first, second)."""
    nxt = F.slice(tok, 2, F.greatest(F.size(tok) - 1, F.lit(0)))
    return F.transform(nxt, lambda x, i: F.struct(F.element_at(tok, i + 1).alias("first"), x.alias("second")))


def _idf(counts: DataFrame, n_docs: int) -> DataFrame:
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dfreq.select("term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def _tfidf_raw(counts: DataFrame, idf: DataFrame) -> DataFrame:
    return counts.join(idf, "term").withColumn("raw", F.col("term_count") * F.col("idf"))


def tfidf(counts: DataFrame, id_col: str, n_docs: int) -> DataFrame:
    """Smoothed idf = ln((1 + N) / (1 + df)) + 1, raw weight count * idf, L2-normalized per document."""
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return _tfidf_raw(counts, _idf(counts, n_docs)).select(id_col, "term", (F.col("raw") / norm).alias("weight"))


def tfidf_norms(counts: DataFrame, id_col: str, n_docs: int) -> DataFrame:
    """(id, norm): the length of each document's vector of raw weights, by which ``tfidf`` divides.

    The terms' idf, one row each, is looked up by hash, so the many more counts are not sorted.
    """
    raw = F.col("raw")
    return _tfidf_raw(counts, _idf(counts, n_docs).hint("shuffle_hash")).groupBy(id_col).agg(F.sqrt(F.sum(raw * raw)).alias("norm"))


def top_k(scored: DataFrame, group: str, score: str, tie: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per group by score (descending), ties to the smaller ``tie``.

    The filter on ``row_number`` becomes a per-partition group limit, so
    only k rows per group survive before the final window.  Scores are
    compared at 9 decimals, so equal scores summed in a different order
    still tie.
    """
    w = Window.partitionBy(group).orderBy(F.round(F.col(score), 9).desc(), F.col(tie))
    return scored.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def _bm25_batches(asked: dict, items: list, avgdl: float, k1: float, b: float, k: int | None):
    """Scores of every batch's documents; asked: the (item's place, weight) pairs of each term."""
    asked = {term: tuple(np.array(column) for column in zip(*pairs)) for term, pairs in asked.items()}
    names = pd.Series(items, dtype="Int64")

    def run(batches):
        for docs in batches:
            docs = docs.sort_values("doc_id")
            scores = np.full((len(docs), len(items)), np.nan)
            for row, copies, text in zip(scores, docs["copies"], docs["words"]):
                words = text.split(" ") if text else []
                found = [(*asked[term], f) for term, f in Counter(words).items() if term in asked]
                if found:
                    norm = k1 * (1 - b + b * len(words) / avgdl)
                    places = np.concatenate([place for place, _, _ in found])
                    parts = np.concatenate([weight * (copies * f * (k1 + 1) / (f + norm)) for _, weight, f in found])
                    row[places] = np.bincount(places, parts)[places]
            if k is not None and len(docs) > k:
                best = np.argsort(-np.round(scores, 9), axis=0, kind="stable")[:k]
                doc, item = best.ravel(), np.tile(np.arange(len(items)), len(best))
            else:
                doc, item = (x.ravel() for x in np.indices(scores.shape))
            found = ~np.isnan(scores[doc, item])
            doc, item = doc[found], item[found]
            yield pd.DataFrame({"item_id": names.array[item], "doc_id": docs["doc_id"].array[doc], "score": scores[doc, item]})

    return run


def bm25_scores(words: DataFrame, query_terms: DataFrame, k1: float = 1.5, b: float = 0.75, k: int | None = None) -> DataFrame:
    """Okapi BM25 of every (query, document) sharing a term.

    words: (doc_id, copies, words) as from ``words_in_place``; query_terms: (item_id, term, qn)
    with qn the term's repeats in the query.  A negative idf is replaced by 0.25 times the
    mean idf over all corpus terms.  The queries go to the documents, which are scored where
    they lie.  With ``k``, scores that are not among a query's k best are left out early,
    though more than k can remain.
    """
    ship_package(words.sparkSession)
    length = F.size("words")
    stats = words.agg(F.sum("copies").alias("n"), (F.sum(length * F.col("copies")) / F.sum("copies")).alias("avgdl")).first()
    n_docs, avgdl = int(stats["n"] or 0), float(stats["avgdl"] or 0.0)
    idf = F.log(n_docs - F.col("nt") + 0.5) - F.log(F.col("nt") + 0.5)
    queried = F.broadcast(query_terms.select("term", F.lit(True).alias("queried")).distinct())
    terms = words.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("nt"))
    rated = terms.select("term", idf.alias("idf")).join(queried, "term", "left").agg(
        F.avg("idf").alias("mean"), F.collect_list(F.when(F.col("queried"), F.struct("term", "idf"))).alias("terms")
    ).first()
    weights = {term: 0.25 * rated["mean"] if idf < 0 else idf for term, idf in rated["terms"]}
    places, asked = {}, defaultdict(list)
    for item, term, repeats in query_terms.select("item_id", "term", "qn").collect():
        if term in weights:
            asked[term].append((places.setdefault(item, len(places)), repeats * weights[term]))
    texts = words.select("doc_id", "copies", F.array_join("words", " ").alias("words"))
    return texts.mapInPandas(_bm25_batches(dict(asked), list(places), avgdl, k1, b, k), "item_id long, doc_id long, score double")


def chunk_starts(length: Column, size: int, overlap: int) -> Column:
    """Start offsets 0, step, 2*step, ... below the length (empty for length 0)."""
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    step = size - overlap
    return F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(step))).otherwise(F.array().cast("array<int>"))
