"""Benchmark passages inside training documents.

For every benchmark item, windows of the item's own length slide over a document.  Each
window gets a SimHash of its five-word shingles; an index over blocks of the fingerprint
bits finds all items within a given number of differing bits; and the weighted Jaccard
similarity of the shingles, repeats included, confirms or drops each candidate.

A window can only be similar to an item if the two share a shingle.  So windows are
fingerprinted just where a document has a shingle of some item, which loses none.

A document shorter than an item is one window as a whole.  It is compared with every item
that shares enough shingles with it, without fingerprints.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import arrow_udf, row_slices, utf8, window_hashes, word_bounds, word_hashes
from loomwork.sources.tables import table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Windows at the least similarity differ in 10 of 64 bits on average, and in more than 22 about once in 20,000.
MAX_BITS = 22
#: Benchmark text that one index holds; a larger benchmark is searched in blocks of this size.
BLOCK_CHARS = 16_000_000
_HITS = "array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
#: Words are runs of ASCII letters and digits and of all other scripts' characters.
_BREAKS = np.ones(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _BREAKS[_first : _last + 1] = False


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word; A-Z and the accented capitals of Western Europe count as small letters."""
    folded = _FOLD[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    folded[accented] += 0x20
    starts, ends, rows = word_bounds(folded, offsets, _BREAKS)
    return word_hashes(folded, starts, ends), rows


def simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes: the majority of every bit."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    ones = bits.sum(1, dtype=np.int32)
    return np.packbits(2 * ones > shingles.shape[1], axis=1).view(np.uint64).ravel()


class HammingBlocks:
    """Finds all of a set of 64-bit fingerprints within ``radius`` bits of a query.

    Of eight blocks of eight bits, at least one differs in no more than an eighth of the
    radius, so it is enough to look up each block's near values.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        values = np.arange(256, dtype=np.uint8)
        blocks = fingerprints.view(np.uint8).reshape(-1, 8)
        self.near = [np.bitwise_count(values[:, None] ^ blocks[None, :, k]) <= radius // 8 for k in range(8)]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, fingerprint number and differing bits of every match."""
        found = np.zeros((len(queries), len(self.fingerprints)), dtype=bool)
        for k, block in enumerate(queries.view(np.uint8).reshape(-1, 8).T):
            found |= self.near[k][block]
        query, item = np.nonzero(found)
        bits = np.bitwise_count(queries[query] ^ self.fingerprints[item])
        close = bits <= self.radius
        return query[close], item[close], bits[close]


class BenchmarkIndex:
    """The items of a benchmark by length in words and by the shingles they hold."""

    def __init__(self, items: Sequence[tuple[int, str]], min_similarity: float, radius: int):
        self.min_similarity = min_similarity
        data, offsets = utf8(pa.array([text for _, text in items], pa.string()))
        hashes, rows = _hashed_words(data, offsets)
        own = [hashes[rows == k] for k in range(len(items))] if len(items) < 64 else np.split(
            hashes, np.searchsorted(rows, np.arange(1, len(items)))
        )
        by_size: dict[int, list[int]] = defaultdict(list)
        self.ids, self.shingles = [], []
        for (item_id, _), words in zip(items, own):
            if len(words):
                by_size[len(words)].append(len(self.ids))
                self.ids.append(item_id)
                self.shingles.append(window_hashes(words, min(SHINGLE_WORDS, len(words))))
        self.by_size = {n: np.array(members) for n, members in by_size.items()}
        self.blocks = {
            n: HammingBlocks(simhash(np.stack([self.shingles[k] for k in members])), radius)
            for n, members in by_size.items()
        }
        #: For each shingle length, the shingles of all items and the item lengths each occurs in.
        self.known: dict[int, tuple[np.ndarray, list[list[int]]]] = {}
        for k in {min(SHINGLE_WORDS, n) for n in by_size}:
            sizes: dict[int, set[int]] = defaultdict(set)
            for n, members in by_size.items():
                if min(SHINGLE_WORDS, n) == k:
                    for member in members:
                        for value in self.shingles[member].tolist():
                            sizes[value].add(n)
            values = np.array(sorted(sizes), dtype=np.uint64)
            self.known[k] = values, [sorted(sizes[v]) for v in values.tolist()]
        #: For each shingle length, every shingle of every item in order, and the item it is from.
        self.holders: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for k in self.known:
            members = [m for n, own in by_size.items() if min(SHINGLE_WORDS, n) == k for m in own]
            held = np.concatenate([self.shingles[m] for m in members])
            order = np.argsort(held)
            self.holders[k] = held[order], np.repeat(members, [len(self.shingles[m]) for m in members])[order]
        self.lengths = np.array([len(own) for own in self.shingles])
        self.longest = {k: max(n for n in by_size if min(SHINGLE_WORDS, n) == k) for k in self.known}

    def similarity(self, window: np.ndarray, item: int) -> float:
        a, b = Counter(window.tolist()), Counter(self.shingles[item].tolist())
        return (a & b).total() / (a | b).total()

    def longer_items(self, document: np.ndarray, k: int) -> Iterator[tuple[int, float]]:
        """Items with more shingles than the whole ``document`` that are similar to it, with the similarity."""
        held, holders = self.holders[k]
        own = np.unique(document)
        places = zip(np.searchsorted(held, own, "left").tolist(), np.searchsorted(held, own, "right").tolist())
        items, shared = np.unique(np.concatenate([holders[a:b] for a, b in places]), return_counts=True)
        longer = self.lengths[items] > len(document)
        # The similarity is at most the share of the item's shingles that the document has.
        near = np.minimum(shared, len(document)) / self.lengths[items] >= self.min_similarity
        for item in items[longer & near].tolist():
            if (similarity := self.similarity(document, item)) >= self.min_similarity:
                yield item, similarity

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, the items found in it with the most similar window of each."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        data, offsets = utf8(texts)
        for i, j in row_slices(offsets):
            hashes, rows = _hashed_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            first_word = np.searchsorted(rows, np.arange(j - i + 1))
            for k, (values, sizes) in self.known.items():
                shingles = window_hashes(hashes, k)
                marks = np.zeros(1 << 16, dtype=bool)
                marks[values >> np.uint64(48)] = True
                hits = np.flatnonzero(marks[shingles >> np.uint64(48)])
                place = np.minimum(np.searchsorted(values, shingles[hits]), len(values) - 1)
                true = (values[place] == shingles[hits]) & (rows[hits] == rows[hits + k - 1])
                for row in np.unique(rows[hits[true]]).tolist():
                    first, n = int(first_word[row]), int(first_word[row + 1] - first_word[row])
                    if n >= self.longest[k]:
                        continue
                    for item, similarity in self.longer_items(shingles[first : first + n - k + 1], k):
                        found[i + row].append({"item_id": self.ids[item], "similarity": similarity, "first_word": 0, "n_words": n})
                starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
                for at, which in zip(hits[true].tolist(), place[true].tolist()):
                    row = rows[at]
                    for n in sizes[which]:
                        low = max(int(first_word[row]), at - (n - k))
                        high = min(int(first_word[row + 1]) - n, at)
                        if starts[n] and starts[n][-1][1] >= low - 1:
                            low = starts[n][-1][1] + 1
                        if low <= high:
                            starts[n].append((low, high))
                for n, ranges in starts.items():
                    begins = np.concatenate([np.arange(a, b + 1) for a, b in ranges]) if ranges else np.zeros(0, int)
                    for row, hit in self._verified(shingles, begins, n, k, rows):
                        found[i + row].append(hit | {"first_word": hit["first_word"] - int(first_word[row])})
        return pa.array(found, pa.list_(pa.struct([
            ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())
        ])))

    def _verified(self, shingles: np.ndarray, begins: np.ndarray, n: int, k: int, rows: np.ndarray) -> Iterator[tuple[int, dict]]:
        nearest: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        span = np.arange(n - k + 1)
        for part in range(0, len(begins), 2048):
            at = begins[part : part + 2048]
            windows, members, bits = self.blocks[n].search(simhash(shingles[at[:, None] + span]))
            for window, member, differ in zip(at[windows].tolist(), members.tolist(), bits.tolist()):
                nearest[int(rows[window]), int(self.by_size[n][member])].append((differ, window))
        for (row, item), candidates in nearest.items():
            best = (0.0, 0)
            for _, window in sorted(candidates):
                best = max(best, (self.similarity(shingles[window : window + len(span)], item), -window))
                if best[0] == 1.0:
                    break
            if best[0] >= self.min_similarity:
                yield row, {"item_id": self.ids[item], "similarity": best[0], "first_word": -best[1], "n_words": n}


def found_items(
    text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
    min_similarity: float = MIN_SIMILARITY, radius: int = MAX_BITS, block_chars: int = BLOCK_CHARS,
) -> Column:
    """The benchmark items inside each ``text``: an array of item_id, similarity, first_word, n_words.

    The benchmark is read in blocks of bounded size, each with an index of its own, so its
    size is not limited.  Items without a word or an id are skipped; NULL texts hold none.
    """
    columns, block, size = [], [], 0

    def close() -> None:
        index = BenchmarkIndex(block, min_similarity, radius)
        columns.append(arrow_udf(index.search, _HITS)(text))

    rows = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).dropna().distinct()
    for row in rows.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= block_chars:
            close()
            block, size = [], 0
    if block or not columns:
        close()
    return columns[0] if len(columns) == 1 else F.concat(*columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id, similarity, first_word, n_words.

    Words count from 0 and are runs of letters and digits; documents without items have no row.
    """
    docs = table(spark, data_dir, "documents")
    items = found_items(docs["text"], table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(items).alias("hit")).select("doc_id", "hit.*")
