"""How far the word use of sources differs, for every pair of sources with the same language.

Comparing all sources over all terms is a cube: source by source by term.  It is cut into
cells of a block of sources, another block of sources and a block of terms.  Every task gets
the two slices of counts that meet in its cells, sums up the divergence of each pair of
sources over the cell's terms, and the sums are then added up along the terms.  Cells have a
bounded size, however many sources or terms a language has.

Shares of terms are whole numbers, so results don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.llm.buffers import prepare_workers
from loomwork.session import work_dir
from loomwork.sources.tables import table

#: Sources and terms on each side of a cell, on average.
SOURCE_BLOCK, TERM_BLOCK = 32, 1 << 13
#: A summary of languages and sources goes to every worker if it has no more rows than this.
SMALL_ROWS = 100_000
#: Terms are runs of A-Z, a-z and characters beyond ASCII.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_CELL = ["lang", "low", "high", "cut"]


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, within a batch."""
    for batch in batches:
        texts = pc.ascii_lower(pc.replace_substring_regex(batch["text"], _BETWEEN, " "))
        words = pc.ascii_split_whitespace(texts)
        row = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
        coded = words.flatten().dictionary_encode()
        terms, size = coded.dictionary, max(1, len(coded.dictionary))
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        in_row, n = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
        keys, place = np.unique(group[in_row // size] * size + in_row % size, return_inverse=True)
        found = pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(keys // size // max(1, len(source.dictionary)))),
            source.dictionary.take(pa.array(keys // size % max(1, len(source.dictionary)))),
            terms.take(pa.array(keys % size)),
            pa.array(np.bincount(place, n, len(keys)).astype(np.int64)),
            pa.array(np.bincount(place, minlength=len(keys)).astype(np.int64)),
        ], names=["lang", "source", "term", "n", "docs"])
        yield found.filter(pc.not_equal(found["term"], ""))


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, source, term, n, lang_n, first``: counts of terms in at least ``least_docs`` documents of their language.

    ``lang_n`` is the term's count in the language, and ``first`` marks one of its rows there.
    """
    prepare_workers()
    counts = docs.mapInArrow(_batch_counts, "lang string, source string, term string, n long, docs long")
    of_term = Window.partitionBy("lang", "term")
    return (
        counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select(
            "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
            F.sum("docs").over(of_term).alias("lang_docs"), (F.min("source").over(of_term) == F.col("source")).alias("first"),
        )
        .where(F.col("lang_docs") >= least_docs).drop("lang_docs")
    )


def _share(n: str, size: str) -> Column:
    """1 + floor(10^9 * n / size) for whole numbers up to 2 * 10^14, in two steps that fit a long."""
    return F.expr(f"1 + ({n}) * 32000 div ({size}) * 31250 + ({n}) * 32000 % ({size}) * 31250 div ({size})")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _small(df: DataFrame) -> DataFrame:
    """A checkpointed table, marked for every worker if it is small."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every pair of a cell's sources over the terms that occur in the cell."""
    low, high = sources["low"][0].as_py(), sources["high"][0].as_py()
    names, block, rare = sources["source"].combine_chunks(), sources["block"].to_numpy(), sources["rare"].to_numpy()
    coded = terms["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(rare[:, None], len(coded.dictionary), axis=1)
    shares[pc.index_in(terms["source"].combine_chunks(), names).to_numpy(), coded.indices.to_numpy()] = terms["share"].to_numpy()
    left, right, values = [], [], []
    for k in np.flatnonzero(block == low):
        others = np.flatnonzero(block == high)
        others = others[others > k] if low == high else others
        apart = shares[others] - shares[k]
        left.append(np.full(len(others), k))
        right.append(others)
        values.append((apart * apart // (shares[others] + shares[k])).sum(axis=1))
    a, b, value = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (left, right, values))
    a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([value, value])

    def same(name: str) -> pa.Array:
        return pa.array([sources[name][0].as_py()] * len(a), sources[name].type)

    return pa.table({
        "lang": same("lang"), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value,
        "n_terms": np.full(len(a), len(coded.dictionary)), "p": rare[a], "q": rare[b], "v": same("v"),
    })


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source's word use is from that of the others and of its whole language.

    ``docs`` has text, lang and source; NULL in any of them counts as empty.  Words are runs of
    letters and of characters beyond ASCII, and those in fewer than ``least_docs`` documents of a
    language are left out.  A term's share is 1 + floor(10^9 * (n + 2) / (N + 2 * V)), with N
    the occurrences of all V terms of the language in the source or language.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every other source
    of the language, with (p - q)^2 / (p + q) rounded down and summed over the language's
    terms.  Part ``term`` has the terms that the source uses most beyond its language.  A
    language without kept terms has only pairs, with value 0; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folder = work_dir(spark, "source_divergence")
    kept_terms(docs, least_docs).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    of_lang = Window.partitionBy("lang")
    sums = terms.groupBy("lang", "source").agg(
        F.sum("n").alias("n"), F.count_if("first").alias("v"), F.sum(F.when(F.col("first"), F.col("lang_n"))).alias("lang_n"),
    )
    sizes = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("size"), F.coalesce(F.sum("v").over(of_lang), F.lit(0)).alias("v"),
        F.sum("lang_n").over(of_lang).alias("lang_size"), F.count("*").over(of_lang).alias("sources"),
    )
    sources = _small(sizes.select(
        "lang", "source", "size", "v", "lang_size", F.when(F.col("v") > 0, _share("2", "size + 2 * v")).otherwise(1).alias("rare"),
        F.ceil(F.col("sources") / SOURCE_BLOCK).alias("blocks"), F.greatest(F.ceil(F.col("v") / TERM_BLOCK), F.lit(1)).alias("cuts"),
    ))

    shares = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n + 2", "size + 2 * v").alias("share"),
        _share("lang_n + 2", "lang_size + 2 * v").alias("usual"), "blocks", F.expr("pmod(xxhash64(term), cuts)").alias("cut"),
    )
    block = F.expr("pmod(xxhash64(source), blocks)")
    partner = F.explode(F.expr("sequence(0L, blocks - 1)"))

    def dealt(df: DataFrame, *columns: str) -> DataFrame:
        """Rows for every cell of their source's block and any other."""
        met = df.select("*", block.alias("block"), partner.alias("partner"))
        return met.select(
            "lang", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "cut", "source", *columns,
        ).groupBy(*_CELL)

    cells = sources.select("*", F.explode(F.expr("sequence(0L, cuts - 1)")).alias("cut"))
    compared = dealt(shares, "term", "share").cogroup(dealt(cells, "block", "rare", "v")).applyInArrow(
        _compare, "lang string, source string, item string, value long, n_terms long, p long, q long, v long",
    )
    pairs = compared.groupBy("lang", "source", "item", "p", "q", "v").agg(F.sum("value").alias("found"), F.sum("n_terms").alias("n_terms"))
    # Terms that occur in neither source have the same shares everywhere.
    value = F.col("found") + (F.col("v") - F.col("n_terms")) * _divergence("p", "q")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pair_part = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")).withColumn("rank", F.row_number().over(best))
    term_part = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence("share", "usual").alias("value"),
    ).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pair_part.unionByName(term_part)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of the ``documents`` table, and the terms typical of each."""
    return source_divergence(table(spark, data_dir, "documents"))
