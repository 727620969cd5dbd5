"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint takes, for each of 64 bits, the majority over the hashes of its
word shingles.  Documents are linked if their fingerprints differ in few bits, and linked
documents form groups.

The index has two layers.  Its upper nodes are masked bit patterns: the 64 bits are cut
into blocks, and two fingerprints within the radius must agree in some pair of blocks, so
each fingerprint joins one node for every pair.  Inside a node, fingerprints are sorted by
Gray rank and grouped level by level; a group keeps the bits that all its members share.
Two groups whose shared bits already differ in more than the radius are dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import arrow_udf, prepare_workers
from loomwork.operators.components import connected_components
from loomwork.session import work_dir
from loomwork.sources.tables import table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one task compares at a time; fuller nodes are cut into tiles of this size.
TILE = 20_000
_FANOUT = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles; 0 without any word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text, shingle_words: int = SHINGLE_WORDS):
    """The column of fingerprints of a text column."""
    return arrow_udf(
        lambda texts: pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64()), "long"
    )(text)


class _Forest:
    """Links that join members for the first time; links inside a known group are dropped."""

    def __init__(self, size: int):
        self.group = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            apart = self.group[a] != self.group[b]
            a, b = a[apart], b[apart]
            # Each group joins at most one other group below it in a step, so no link closes a ring.
            high = np.maximum(self.group[a], self.group[b])
            _, first = np.unique(high, return_index=True)
            parent = np.arange(len(self.group))
            parent[high[first]] = np.minimum(self.group[a], self.group[b])[first]
            self.links += zip(a[first].tolist(), b[first].tolist())
            while not np.array_equal(parent, above := parent[parent]):
                parent = above
            self.group = parent[self.group]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def near_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between 64-bit values that connect all values within ``radius`` bits of each other.

    A pair within the radius may be left out only if other links already connect it.
    """
    values = np.sort(values)
    values = values[np.argsort(gray_rank(values), kind="stable")]
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > _FANOUT:
        pattern, shared = levels[-1]
        starts = np.arange(0, len(pattern), _FANOUT)
        ones = np.bitwise_and.reduceat(pattern & shared, starts)
        differ = np.bitwise_or.reduceat(pattern, starts) ^ np.bitwise_and.reduceat(pattern, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~differ
        levels.append((ones & shared, shared))

    forest = _Forest(len(values))
    top = len(levels[-1][0])
    stack = [(len(levels) - 1, *np.triu_indices(top))]
    while stack:
        level, a, b = stack.pop()
        pattern, shared = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= radius
        a, b = a[near], b[near]
        if not level:
            forest.add(a[a != b], b[a != b])
            continue
        below = len(levels[level - 1][0])
        child = np.arange(_FANOUT)
        for i in range(0, len(a), 4096):
            left = (a[i : i + 4096, None, None] * _FANOUT + child[:, None] + 0 * child).ravel()
            right = (b[i : i + 4096, None, None] * _FANOUT + 0 * child[:, None] + child).ravel()
            keep = (left <= right) & (right < below)
            stack.append((level - 1, left[keep], right[keep]))
    ends = np.array(forest.links, dtype=np.int64).reshape(-1, 2)
    return values[ends[:, 0]], values[ends[:, 1]]


def _link_nodes(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            bounds = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = np.diff(bounds)
            found = []
            # Pairs of small nodes are compared all at once, by their distance in the list.
            small = np.flatnonzero(sizes <= _FANOUT)
            for gap in range(1, _FANOUT):
                own = small[sizes[small] > gap]
                if not len(own):
                    break
                count = sizes[own] - gap
                at = np.repeat(bounds[own] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                a, b = values[at], values[at + gap]
                near = np.bitwise_count(a ^ b) <= radius
                found.append((a[near], b[near]))
            for node in np.flatnonzero(sizes > _FANOUT):
                found.append(near_links(values[bounds[node] : bounds[node + 1]], radius))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return link


def block_masks(radius: int) -> list[int]:
    """Masks of the bits of two blocks each: values within ``radius`` bits agree under one of them."""
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def linked_fingerprints(distinct: DataFrame, radius: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of the column ``fingerprint`` within ``radius`` bits.

    ``distinct`` holds every fingerprint once.  A node with more than ``tile`` fingerprints
    is cut into parts, and each pair of parts is compared by a task of its own.
    """
    nodes = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(radius)))).alias("mask", "pattern"),
    )
    full = (
        nodes.groupBy("mask", "pattern").count().where(F.col("count") > tile)
        .select("mask", "pattern", F.ceil(F.col("count") / tile).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = (
        nodes.join(full, ["mask", "pattern"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("mask", "pattern", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")
    )
    prepare_workers()
    return tiles.mapInArrow(_link_nodes(radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, fingerprint_column: str, key: str, radius: int = MAX_BITS
) -> DataFrame:
    """``fingerprint, component_id``: for every fingerprint, the least ``key`` of all documents linked to it.

    Equal fingerprints are one node, so a text copied any number of times costs one row.
    """
    first = (
        docs.groupBy(F.col(fingerprint_column).alias("fingerprint")).agg(F.min(key).alias("first_key")).checkpoint()
    )
    groups = connected_components(linked_fingerprints(first.select("fingerprint"), radius))
    named = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    return named.join(least, "component").select("fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the least key of each near-duplicate group, with all their columns.

    Rows without a key stay only if no linked row has one; of rows with the same key, one
    stays.  The rows are written once with their fingerprints, so that each has a number
    of its own.
    """
    path = work_dir(docs.sparkSession, "near_duplicates") + "/marked"
    place = F.struct(docs[key].isNull(), docs[key], F.monotonically_increasing_id())
    docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"), fingerprints(docs[text]).alias("fingerprint"), place.alias("place")
    ).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    groups = near_duplicate_groups(marked, "fingerprint", "place")
    return marked.join(groups, "fingerprint").where("place = component_id").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    NULL, empty and blank texts have fingerprint 0 and are linked like any other.
    """
    docs = table(spark, data_dir, "documents")
    marked = docs.select("doc_id", fingerprints(docs["text"]).alias("fingerprint")).checkpoint()
    groups = near_duplicate_groups(marked, "fingerprint", "doc_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
