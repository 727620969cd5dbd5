"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit of the codewords, a naive Bayes classifier
over hashed letter trigrams decides on which side of that bit a text lies.  Decoding sums
a logistic loss between each codeword and the bits' margins and takes the nearest
codeword, so a few wrong bits do not change the answer.  A text whose two nearest
codewords are about as near is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import SLICE_BYTES, arrow_udf, prepare_workers, row_slices, utf8
from loomwork.sources.tables import table

BUCKETS = 1 << 15
#: About so many labelled documents of each language are learned from.
TRAIN_DOCS = 10_000
UNKNOWN = "und"
#: A text is ambiguous if its second language is within this share of the best one's probability.
AMBIGUITY = 0.5

#: Letters keep their (lower-cased) byte; all that isn't a letter counts as a space.
_FOLD = np.full(256, 0x20, dtype=np.uint32)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 for each class; every pair of rows differs in many columns.

    Up to seven classes get the exhaustive code: all ways to split them in two.  More get
    15 balanced columns for each doubling, whose least distance is the best of 200 draws.
    """
    if classes < 2:
        return np.ones((classes, 1), dtype=np.float32)
    if classes <= 7:
        rows = np.arange(1, 1 << (classes - 1))
        bits = (rows[None, :] >> np.arange(classes)[:, None]) & 1
        return np.where(bits, 1, -1).astype(np.float32)
    random, width = np.random.default_rng(7), int(15 * np.ceil(np.log2(classes)))
    half = np.arange(classes) % 2 * 2 - 1
    draws = (np.stack([random.permutation(half) for _ in range(width)], axis=1) for _ in range(200))
    return max(draws, key=lambda m: -np.max(m @ m.T - 2 * width * np.eye(classes))).astype(np.float32)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte; BUCKETS where it would cross a text's end or has no letter."""
    folded = _FOLD[data]
    codes = np.full(len(data), BUCKETS, dtype=np.int32)
    if len(data) < 3:
        return codes
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    key = ((a << np.uint32(16)) | (b << np.uint32(8)) | c) * np.uint32(0x9E3779B1)
    codes[:-2] = np.where((a == 0x20) & (b == 0x20) & (c == 0x20), BUCKETS, key >> np.uint32(17))
    ends = offsets[1:]
    for back in (1, 2):
        at = ends - back
        codes[at[at >= offsets[:-1]]] = BUCKETS
    return codes


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language over all rows of a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        data, offsets = utf8(batch.column(1))
        for i, j in row_slices(offsets):
            own = offsets[i : j + 1] - offsets[i]
            codes = _trigrams(data[offsets[i] : offsets[j]], own)
            byte_lang = np.repeat(langs[i:j], np.diff(own))
            for lang in set(langs[i:j]):
                sums = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                sums += np.bincount(codes[byte_lang == lang], minlength=BUCKETS + 1)
    for lang, sums in totals.items():
        at = np.flatnonzero(sums[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(sums[at])],
            names=["lang", "bucket", "n"],
        )


def _lettered(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    latin = np.concatenate(([0], np.cumsum((_FOLD[data] != 0x20) & (data < 0x80))))
    lettered = latin[offsets[1:]] > latin[offsets[:-1]]
    for row in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
        lettered[row] = any(map(str.isalpha, texts[int(row)].as_py()))
    return lettered


class LanguageModel:
    """Codewords and trigram weights; ``classes`` holds the languages in sorted order."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.classes = sorted(counts)
        self.code = codewords(len(self.classes))
        self.weights = np.zeros((BUCKETS + 1, self.code.shape[1]), dtype=np.float32)
        if len(self.classes) > 1:
            share = np.stack([(counts[c] + 0.5) / (counts[c].sum() + 0.5 * BUCKETS) for c in self.classes])
            for bit, column in enumerate(self.code.T):
                self.weights[:BUCKETS, bit] = np.log(share[column > 0].mean(0) / share[column < 0].mean(0))

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row for each text: how near it is to each language's codeword, summing to 1."""
        out = np.zeros((len(offsets) - 1, len(self.classes)), dtype=np.float64)
        for i, j in row_slices(offsets):
            own = offsets[i : j + 1] - offsets[i]
            codes = _trigrams(data[offsets[i] : offsets[j]], own)
            margins = np.zeros((j - i, self.code.shape[1]))
            full = np.flatnonzero(np.diff(own))
            if len(full):
                if len(codes) > SLICE_BYTES:
                    # One long text, whose weights are added up piece by piece.
                    pieces = range(0, len(codes), SLICE_BYTES)
                    sums = sum(self.weights[codes[k : k + SLICE_BYTES]].sum(axis=0, dtype=np.float64) for k in pieces)[None, :]
                else:
                    sums = np.add.reduceat(self.weights[codes], own[:-1][full], axis=0, dtype=np.float64)
                known = np.add.reduceat((codes < BUCKETS).astype(np.int64), own[:-1][full])
                margins[full] = sums / np.sqrt(np.maximum(known, 1))[:, None]
            loss = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :]).sum(2)
            nearness = np.exp(loss.min(1, keepdims=True) - loss)
            out[i:j] = nearness / nearness.sum(1, keepdims=True)
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        """``lang``, ``score`` and ``ambiguous`` for each text."""
        data, offsets = utf8(texts)
        lettered = _lettered(texts, data, offsets)
        if not self.classes:
            lettered[:] = False
            best, score, ambiguous = np.zeros(len(texts), int), np.zeros(len(texts)), ~lettered
        else:
            near = self.probabilities(data, offsets)
            best, score = near.argmax(1), near.max(1)
            second = np.partition(near, -2, axis=1)[:, -2] if len(self.classes) > 1 else np.zeros(len(near))
            ambiguous = ~lettered | (second > AMBIGUITY * score)
        names = np.array([*self.classes, UNKNOWN], dtype=object)
        return pa.StructArray.from_arrays(
            [
                pa.array(names[np.where(lettered, best, len(self.classes))], pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
                pa.array(ambiguous),
            ],
            names=["lang", "score", "ambiguous"],
        )


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", train_docs: int = TRAIN_DOCS
) -> LanguageModel:
    """Learn a model from rows with a text and a language.

    About ``train_docs`` rows of each language are used, chosen by a hash of ``key``, so a
    language that holds most of the table costs no more than a rare one.  The driver
    receives one count per language and trigram bucket.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    draw = F.pmod(F.xxhash64(F.lit("train"), "key"), F.lit(1_000_000))
    chosen = F.lit(False)
    for name, n in sizes.items():
        chosen |= (F.col("lang") == name) & (draw < int(1_000_000 * min(1.0, train_docs / n)))
    prepare_workers()
    counted = (
        rows.where(chosen).select("lang", "text").mapInArrow(_count_trigrams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = {}
    for name, own in counted.groupby("lang"):
        counts[name] = np.zeros(BUCKETS)
        counts[name][own["bucket"].to_numpy()] = own["n"].to_numpy()
    return LanguageModel(counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text"):
    """The column of ``model``'s answer for ``text``: lang, score and ambiguous."""
    return arrow_udf(model.predict, "struct<lang: string, score: double, ambiguous: boolean>")(docs[text])


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""
    return arrow_udf(lambda texts: pa.array(_lettered(texts, *utf8(texts))), "boolean")(text)


def held_out(key: str = "doc_id"):
    """A fifth of the documents, by checksum of their id, that is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, ambiguous.

    ``und`` with score 0 marks a NULL text or one without any letter.
    """
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return (
        docs.select("doc_id", held_out().alias("held_out"), identify_languages(docs, model).alias("p"))
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")
    )
