"""Allow and block rules for page addresses, looked up in a Bloom filter cascade.

A rule names a host and the start of a path.  Every address is turned into the rules that
could cover it: each of its parent domains with each path start as long as some rule's.
The cascade answers exactly which of these are listed.  Its first filter holds the listed
keys; the next holds the keys of the corpus that pass the first one by mistake; the next
the listed keys that pass the second by mistake, and so on until no mistake is left.  As
it was built over all keys of the corpus, no lookup in the corpus errs, and no join with
the rules is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import arrow_udf, mixed, prepare_workers
from loomwork.sources.tables import table

ALLOW, BLOCK = "allow", "block"
_SALT = "second hash"
_ANSWERS = "struct<place: int, allowed: boolean>"

#: Verdict, host and path start of each rule for the crawl.
CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


class BloomFilter:
    """A Bloom filter over keys given as rows of two 64-bit hashes."""

    def __init__(self, keys: np.ndarray, error: float, level: int):
        self.hashes = max(1, round(-np.log2(error)))
        self.size = max(64, int(np.ceil(len(keys) * self.hashes / np.log(2))))
        self.salt = mixed(np.array([level + 1], dtype=np.uint64))[0]
        self.bits = np.zeros(self.size, dtype=bool)
        for at in self._places(keys):
            self.bits[at] = True
        self.bits = np.packbits(self.bits, bitorder="little")

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        first, step = mixed(keys[:, 0] ^ self.salt), mixed(keys[:, 1] ^ self.salt) | np.uint64(1)
        for k in range(self.hashes):
            yield (first + np.uint64(k) * step) % np.uint64(self.size)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for at in self._places(keys):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _members(keys: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are rows of ``listed``."""
    pair = np.dtype([("a", np.uint64), ("b", np.uint64)])
    return np.isin(np.ascontiguousarray(keys).view(pair).ravel(), np.ascontiguousarray(listed).view(pair).ravel())


class BloomCascade:
    """Exact membership of ``listed`` among all keys that ``add_mistakes`` has seen."""

    def __init__(self, listed: np.ndarray, universe: int):
        self.listed = listed
        self.levels = [BloomFilter(listed, min(0.5, np.sqrt(0.5) * max(1, len(listed)) / max(1, universe)), 0)]

    def mistakes(self, keys: np.ndarray) -> np.ndarray:
        """Keys that pass the first filter without being listed."""
        passed = keys[self.levels[0].holds(keys)]
        return passed[~_members(passed, self.listed)]

    def add_mistakes(self, mistakes: np.ndarray) -> None:
        """Build the further levels from all mistakes of the first."""
        inside, outside = self.listed, mistakes
        while len(outside):
            self.levels.append(BloomFilter(outside, 0.5, len(self.levels)))
            inside, outside = outside, inside[self.levels[-1].holds(inside)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        answer, open_ = np.zeros(len(keys), dtype=bool), np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            open_ = open_[level.holds(keys[open_])]
            answer[open_] = depth % 2 == 0
        return answer


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def covering_keys(host: Column, path: Column, host_parts: Sequence[int], path_sizes: Sequence[int]) -> Column:
    """All keys of rules that would cover the address, the longest first.

    Rules have hosts of ``host_parts`` names between dots and paths of ``path_sizes`` characters.
    """
    parts = F.size(F.split(host, r"\."))
    domains = F.filter(
        F.array(*(F.when(parts >= n, F.substring_index(host, ".", -n)) for n in host_parts)), lambda d: d.isNotNull()
    )
    starts = F.filter(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_sizes)), lambda p: p.isNotNull()
    )
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(
        starts, lambda p: F.struct((F.length(d) + F.length(p)).alias("n"), F.length(d).alias("host"), F.concat(d, p).alias("key"))
    )))
    return F.transform(F.sort_array(pairs, asc=False), lambda x: x["key"])


def _hashed(keys: Column) -> Column:
    """Two hashes of each key, one after the other."""
    return F.flatten(F.transform(keys, lambda k: F.array(F.xxhash64(k), F.xxhash64(F.lit(_SALT), k))))


def _hash_rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, 2)


def build_cascades(spark: SparkSession, keys: DataFrame, rules: Sequence[tuple[str, str, str]]) -> dict[str, BloomCascade]:
    """A cascade for the allow and one for the block rules, exact over the array column ``keys``.

    ``rules`` is a configured list and its filters are sent to every task.  Their size grows
    with the rules and only with the logarithm of the corpus: the first filter's error is
    set so that about as many keys pass it by mistake as are listed.
    """
    listed = {kind: sorted({host + path for verdict, host, path in rules if verdict == kind}) for kind in (ALLOW, BLOCK)}
    if both := set(listed[ALLOW]) & set(listed[BLOCK]):
        raise ValueError(f"rules that both allow and block: {sorted(both)[:5]}")
    universe = keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    cascades = {}
    for kind, own in listed.items():
        hashed = spark.createDataFrame([(own,)], "keys array<string>").select(_hashed(F.col("keys"))).first()[0]
        cascades[kind] = BloomCascade(np.array(hashed, dtype=np.int64).view(np.uint64).reshape(-1, 2), universe)

    def mistakes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _hash_rows(batch.column(0))
            for kind, cascade in cascades.items():
                wrong = np.unique(cascade.mistakes(rows), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(wrong), pa.string()), pa.array(wrong[:, 0]), pa.array(wrong[:, 1])],
                    names=["kind", "a", "b"],
                )

    prepare_workers()
    wrong = keys.select(_hashed(F.col("keys"))).mapInArrow(mistakes, "kind string, a long, b long").distinct().toPandas()
    for kind, cascade in cascades.items():
        cascade.add_mistakes(wrong.loc[wrong["kind"] == kind, ["a", "b"]].to_numpy(np.int64).view(np.uint64))
    return cascades


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``keep`` columns, host, path, rule and verdict for every row of ``pages``.

    A rule covers its host with all subdomains where the path begins with the rule's path;
    the longest such rule decides.  An address that no rule covers isn't listed and is
    allowed; so are NULL and addresses without ``://``, whose host and path are empty.
    """
    parts = pages.select(*keep, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    names, sizes = sorted({host.count(".") + 1 for _, host, _ in rules}), sorted({len(path) for _, _, path in rules})
    keyed = parts.withColumn("keys", covering_keys(F.col("host"), F.col("path"), names, sizes))
    cascades = build_cascades(pages.sparkSession, keyed.select("keys"), rules)

    def decide(lists: pa.Array) -> pa.Array:
        rows = _hash_rows(lists)
        allowed, blocked = cascades[ALLOW].holds(rows), cascades[BLOCK].holds(rows)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) // 2
        first = np.cumsum(sizes) - sizes
        hits = np.flatnonzero(allowed | blocked)
        row = np.searchsorted(np.cumsum(sizes), hits, "right")
        row, at = np.unique(row, return_index=True)
        place, fine = np.zeros(len(lists), np.int32), np.ones(len(lists), bool)
        place[row] = hits[at] - first[row] + 1
        fine[row] = allowed[hits[at]]
        return pa.StructArray.from_arrays([pa.array(place), pa.array(fine)], names=["place", "allowed"])

    answer = keyed.withColumn("answer", arrow_udf(decide, _ANSWERS)(_hashed(F.col("keys"))))
    return answer.select(
        *keep, "host", "path",
        F.when(F.col("answer.place") > 0, F.get("keys", F.col("answer.place") - 1)).alias("rule"),
        F.when(F.col("answer.allowed"), ALLOW).otherwise(BLOCK).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page: page_id, host, path, rule, verdict."""
    return judge_urls(table(spark, data_dir, "pages"), CRAWL_RULES)
