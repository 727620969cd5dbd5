"""Vectorized access to the text of an Arrow batch.

Text columns reach Python workers as one UTF-8 buffer with row offsets.  These helpers
split that buffer into words and hash words and word windows with NumPy, a bounded
slice of rows at a time, so that no Python code runs per word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loomwork.functions.udfs import ship_package

SLICE_BYTES = 1 << 20
BATCH_ROWS = 1000
#: Space and the control characters from tab to carriage return end a word.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def prepare_workers() -> None:
    """Ship this package to the workers and bound the rows of an Arrow batch, as texts can be long."""
    ship_package()
    spark = SparkSession.getActiveSession()
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) != BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def arrow_udf(fn: Callable[..., pa.Array], return_type: str):
    """A column function over Arrow arrays whose code ships with this package."""
    prepare_workers()
    return F.arrow_udf(fn, return_type)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets where each begins and the last ends; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """Start, end and row of every word; ``breaks`` tells which bytes separate words."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    letter = ~breaks[data]
    before = np.concatenate(([False], letter[:-1])) & ~edge[:-1]
    after = np.concatenate((letter[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(letter & ~before)
    ends = np.flatnonzero(letter & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, from one running sum."""
    n = len(values)
    if int(base) not in _TABLES or len(_TABLES[int(base)][0]) <= n:
        size = max(n, SLICE_BYTES)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        _TABLES[int(base)] = _powers(base, size), _powers(inverse, size)
    up, down = _TABLES[int(base)]
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * up[:n], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    return mixed(_span_sums(data.astype(np.uint64) + np.uint64(1), starts, ends, _WORD_BASE))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, in order."""
    first = np.arange(max(0, len(hashes) - size + 1))
    return mixed(_span_sums(hashes, first, first + size, _WINDOW_BASE))


def overlap_test(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a span shares a character with any of ``spans``, in logarithmic time."""
    ordered = sorted(spans)
    starts, reach = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps
