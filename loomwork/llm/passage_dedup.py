"""Removal of passages that repeat across or within documents.

A passage repeats if a window of so many consecutive words also starts earlier in the
corpus.  Most windows occur once, so they are not compared one by one.  Each window is
represented by its anchor, the word sequence inside it with the least hash; equal windows
have equal anchors, and neighbouring windows mostly share one.  Only windows whose anchor
occurs more than once can repeat, and only those are then looked up by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import arrow_udf, prepare_workers, row_slices, utf8, window_hashes, word_bounds, word_hashes
from loomwork.operators.ordering import dense_number
from loomwork.sources.tables import table

WINDOW_WORDS = 20
ANCHOR_WORDS = 7


def _sliced_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, word hashes and each row's first word, for bounded slices of a batch."""
    data, offsets = utf8(texts)
    for i, j in row_slices(offsets):
        part = data[offsets[i] : offsets[j]]
        starts, ends, rows = word_bounds(part, offsets[i : j + 1] - offsets[i])
        yield i, j, word_hashes(part, starts, ends), np.searchsorted(rows, np.arange(j - i + 1))


def _whole_windows(first_word: np.ndarray, count: int, size: int) -> np.ndarray:
    """Which of ``count`` word positions begin a window that ends in the same row."""
    whole = np.zeros(count + 1, dtype=np.int32)
    long = np.diff(first_word) >= size
    np.add.at(whole, first_word[:-1][long], 1)
    np.add.at(whole, first_word[1:][long] - size + 1, -1)
    return np.cumsum(whole[:-1]) > 0


def anchors(hashes: np.ndarray, first_word: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchors in order: hash, first and last start of the windows represented, and whether it stands there twice."""
    starts = np.flatnonzero(_whole_windows(first_word, len(hashes), window))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, np.zeros(0, bool)
    grams = window_hashes(hashes, anchor)
    low, span, width = grams, 1, window - anchor + 1
    while span < width:  # the minimum over ``width`` neighbours from minima over fewer
        step = min(span, width - span)
        low, span = np.minimum(low[: len(low) - step], low[step:]), span + step
    # In text that repeats every few words, neighbouring windows share an anchor from different places.
    twice = np.zeros(len(low), dtype=np.int32)
    for apart in range(1, width + 1):
        again = np.flatnonzero(grams[apart:] == grams[: max(0, len(grams) - apart)]) + apart
        for back in range(width if len(again) else 0):
            at = again[(again >= back) & (again - back < len(low))]
            twice[at[low[at - back] == grams[at]] - back] = 1
    least = low[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return least[first], starts[first], starts[last], np.add.reduceat(twice[starts], first) > 0


def _anchor_rows(window: int, anchor: int, places: bool):
    """Anchor hashes of ``key, text`` rows, with key and window starts if ``places`` are asked for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, hashes, first_word in _sliced_words(batch.column(batch.num_columns - 1)):
                found, first, last, twice = anchors(hashes, first_word, window, anchor)
                if not places:
                    found = np.concatenate((found, found[twice]))
                columns = {"anchor": pa.array(found.view(np.int64))}
                if places:
                    row = np.searchsorted(first_word, first, "right") - 1
                    columns["key"] = batch.column(0).take(pa.array(row + i))
                    columns["first"] = pa.array((first - first_word[row]).astype(np.int32))
                    columns["last"] = pa.array((last - first_word[row]).astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return rows


def _window_rows(window: int):
    """Hash, key and start of every window that starts within the ranges of its row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("ranges").is_valid())
            for i, j, hashes, first_word in _sliced_words(batch.column("text")):
                ranges = batch.column("ranges").slice(i, j - i)
                row = np.repeat(np.arange(j - i), ranges.value_lengths().to_numpy(zero_copy_only=False))
                first, last = (ranges.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                size = last - first + 1
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
                row = np.repeat(row, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_hashes(hashes, window)[at + first_word[row]].view(np.int64)),
                     batch.column("key").take(pa.array(row + i)), pa.array(at.astype(np.int32))],
                    names=["window", "key", "start"],
                )

    return rows


def repeat_candidates(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``key, ranges``: the word positions, by first and last, where a window begins that may repeat."""
    prepare_workers()
    repeated = (
        docs.select("text").mapInArrow(_anchor_rows(window, anchor, False), "anchor long")
        .groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    )
    places = docs.mapInArrow(_anchor_rows(window, anchor, True), "anchor long, key long, first int, last int")
    return places.join(repeated, "anchor").groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _cut(window: int):
    def cut(texts: pa.Array, ranges: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = []
        for text, own, kept in zip(texts, ranges, firsts):
            words = (text.as_py() or "").encode("utf-8").split()
            if own.is_valid:
                again = np.zeros(len(words) + 1, dtype=bool)
                for place in own.as_py():
                    again[place["first"] : place["last"] + 1] = True
                if kept.is_valid:
                    again[kept.values.to_numpy()] = False
                at = np.flatnonzero(again)
                gone = np.zeros(len(words) + 1, dtype=np.int32)
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
                left = np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()
            else:
                left = range(len(words))
            rows.append((len(words), len(words) - len(left), b" ".join([words[k] for k in left])))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept"],
        )

    return cut


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Every document with its words and without those that a repeated window covers.

    Returns key, n_words, n_removed and ``kept``, the remaining words joined by one space.
    The first copy of a passage stays whole: the one with the least key, then the least
    position.  Keys must be whole numbers.  Rows with the same key are documents of their own,
    in an order that follows from their texts.  A NULL text has no words, and a row without a
    key neither loses words nor makes others lose theirs.

    Windows are equal if their 64-bit hashes are; two different ones agree by chance about
    once in 10 million windows at 100 TB of text, and practically never below 1 TB.  Each
    hash is reduced to its first place before it is shuffled, so a passage found in every
    document costs no more than others; whatever may repeat and isn't a first place goes.
    """
    rows, owners = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), None
    keyed = rows.where("key IS NOT NULL")
    if not keyed.groupBy("key").count().where("count > 1").isEmpty():
        numbered = dense_number(keyed.withColumn("mark", F.xxhash64("text")), ["key", "mark"], "place").checkpoint()
        owners = numbered.select(F.col("key").alias("owner"), F.col("place").alias("key"))
        rows = numbered.select(F.col("place").alias("key"), "text").unionByName(rows.where("key IS NULL"))
    marked = rows.join(repeat_candidates(rows.where("key IS NOT NULL"), window), "key", "left")
    firsts = (
        marked.select("key", "text", "ranges").mapInArrow(_window_rows(window), "window long, key long, start int")
        .groupBy("window").agg(F.min(F.struct("key", "start")).alias("place"))
        .groupBy("place.key").agg(F.collect_list("place.start").alias("firsts"))
    )
    cut = arrow_udf(_cut(window), "struct<n_words: long, n_removed: long, kept: string>")
    kept = marked.join(firsts, "key", "left").select("key", cut("text", "ranges", "firsts").alias("cut")).select("key", "cut.*")
    if owners is not None:
        kept = kept.join(owners, "key", "left").select(F.col("owner").alias("key"), "n_words", "n_removed", "kept")
    return kept.withColumnRenamed("key", key)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removal of repeated passages: doc_id, n_words, n_removed, kept_sha256."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
