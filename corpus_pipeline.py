"""From raw documents to token ids for training.

Documents without text in any language are dropped, one document of each group of near
duplicates stays, documents with benchmark passages are dropped, secrets are blacked out,
and the rest is encoded.  Every stage's result is written as Parquet before the next reads
it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.decontamination import found_items
from loomwork.llm.language_id import fit_languages, has_letters, identify_languages
from loomwork.llm.secret_scan import blacked_out, fit_secret_scanner
from loomwork.llm.sentencepiece_codec import MODEL, piece_codes
from loomwork.llm.simhash_dedup import one_of_each_group
from loomwork.session import work_dir
from loomwork.sources.tables import table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language; NULL texts and those without letters go.

    Without any labelled document no language can be told, so every text with letters stays.
    """
    model = fit_languages(docs)
    return docs.where(identify_languages(docs, model)["score"] > 0 if model.classes else has_letters(docs["text"]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least id."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return docs.where(F.size(found_items(docs["text"], table(spark, sf_dir, "benchmark"))) == 0)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in the text replaced and ``n_chars`` brought up to date."""
    clean = blacked_out(docs["text"], fit_secret_scanner(docs))
    changed = {"text": clean}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(clean.eqNullSafe(docs["text"]), docs["n_chars"]).otherwise(F.length(clean).cast("long"))
    return docs.withColumns(changed)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids (packed 32-bit numbers) and whether they decode to the text."""
    codes = piece_codes(docs["text"], os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return docs.select("doc_id", "text", codes.alias("codes")).select(
        "doc_id", (F.octet_length("codes.ids") / 4).cast("long").alias("n_tokens"), "codes.ids",
        F.col("codes.decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", black_out_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
