"""Token ids of a corpus in compressed shards that answer queries without being unpacked.

A shard holds its ids as a wavelet matrix: one plane of bits for each bit of an id, the
highest first, where every plane lists the ids with a 0 in the plane before ahead of those
with a 1.  With the number of ones before each block of a plane, the shard gives the id at
a position, counts an id before a position and finds an id's k-th occurrence, reading only
one block for each plane.  Shards follow each other in order of document id.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomwork.llm.buffers import prepare_workers
from loomwork.session import work_dir
from loomwork.sources.tables import table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 1 << 22
#: A worker forgets its words when it has seen so many different ones.
CACHE_WORDS = 1_000_000
_BLOCK = 1 << 15
_MARK = r"([a-z])([!-/:-@\[-`{-~])"
_WHOLE = r"<\||[A-Z]\p{M}"
_ONE_KIND = r"^(?:\p{L}+|[^\p{Z}\p{C}\p{L}\p{N}']+|\p{N})$"
_HEAD = struct.Struct("<8sQQBQ")
_MAGIC = b"wavelet1"
_SHARD = "part int, place int, n_tokens long, shard binary"


class WordTokenizer:
    """Token ids by the tokenizers library, which encodes each different word only once.

    The tokenizer ignores case, drops white space and never joins what stands on both sides
    of a space, or a letter with a punctuation mark after it.  So the ids of a text are those
    of its words.  Words seen are kept in columns: their texts, and where the ids of each
    begin.  Texts that may hold special tokens, or capitals with a combining accent (which
    can have no lower-case form of their own), are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        # Tasks already share the cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.min_scalar_type(size)
        self.last = np.array([(self.tokenizer.id_to_token(k) or "").endswith("</w>") for k in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.words, self.starts, self.ids = pa.array([""]), np.zeros(2, np.int64), np.zeros(0, self.kind)

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Encode new words; those of one kind of character go to the library many at a time."""
        plain = pc.match_substring_regex(words, _ONE_KIND)
        together, apart = words.filter(plain).to_pylist(), words.filter(pc.invert(plain)).to_pylist()
        groups = [together[k : k + 500] for k in range(0, len(together), 500)]
        order, ids, sizes = [], [], []
        for group, found in zip(groups, self._library([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.last[found]) + 1
            if len(ends) == len(group):
                order += group
                ids.append(found)
                sizes.append(np.diff(ends, prepend=0))
            else:
                apart += group
        found = self._library(apart)
        sizes.append(np.array([len(f) for f in found], np.int64))
        self.words = pa.concat_arrays([self.words, pa.array(order + apart, pa.string())])
        self.ids = np.concatenate([self.ids, *ids, *found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; NULL is empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _WHOLE)
        parted = pc.replace_substring_regex(pc.ascii_lower(pc.if_else(whole, "", texts)), _MARK, r"\1 \2")
        rows = pc.ascii_split_whitespace(parted)
        words = rows.flatten().dictionary_encode()
        new = words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, self.words)))
        if len(new):
            if len(self.words) + len(new) > CACHE_WORDS:
                self._forget()
                new = words.dictionary.filter(pc.not_equal(words.dictionary, ""))
            self._learn(new)
        places = pc.index_in(words.dictionary, self.words).to_numpy()[words.indices.to_numpy()]
        sizes = self.starts[places + 1] - self.starts[places]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        out = np.split(ids, ends[rows.offsets.to_numpy()[1:-1]]) if len(texts) else []
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            out[k] = self._library([texts[k].as_py()])[0]
        return out


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def pack_shard(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    """One shard file: documents with their token counts, then the bit planes of all ids."""
    known = np.array([d is not None for d in doc_ids], dtype=bool)
    docs = np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes() + np.array(counts, dtype="<u8").tobytes() + known.tobytes()
    planes = max(1, int(ids.max(initial=0)).bit_length())
    squeeze = zstandard.ZstdCompressor(level=1).compress
    docs = squeeze(docs)
    out = [_HEAD.pack(_MAGIC, len(ids), len(doc_ids), planes, len(docs)), docs]
    for plane in reversed(range(planes)):
        ones = (ids >> plane) & 1 == 1
        bits = np.packbits(ones, bitorder="little")
        blocks = [squeeze(bits[k : k + _BLOCK // 8].tobytes()) for k in range(0, len(bits), _BLOCK // 8)]
        before = np.concatenate(([0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ids), _BLOCK), dtype=np.int64)) if len(ids) else []))
        ends = np.concatenate(([0], np.cumsum([len(b) for b in blocks])))
        out += [before.astype("<u8").tobytes(), ends.astype("<u8").tobytes(), *blocks]
        ids = np.concatenate((ids[~ones], ids[ones]))
    return b"".join(out)


class TokenShard:
    """Reads a shard file; positions count the shard's ids from 0."""

    def __init__(self, data: bytes):
        magic, self.n_tokens, n_docs, self.planes, size = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        at = _HEAD.size + size
        docs = zstandard.ZstdDecompressor().decompress(data[_HEAD.size : at])
        known = np.frombuffer(docs, bool, n_docs, 16 * n_docs)
        self.doc_ids = [d if k else None for d, k in zip(np.frombuffer(docs, "<i8", n_docs).tolist(), known.tolist())]
        self.counts = np.frombuffer(docs, "<u8", n_docs, 8 * n_docs).astype(np.int64)
        self.data, self.index = data, []
        blocks = -(-self.n_tokens // _BLOCK)
        for _ in range(self.planes):
            before = np.frombuffer(data, "<u8", blocks + 1, at).astype(np.int64)
            ends = np.frombuffer(data, "<u8", blocks + 1, at + 8 * (blocks + 1)).astype(np.int64)
            at += 16 * (blocks + 1)
            self.index.append((before, ends + at))
            at += int(ends[-1])

    def _bits(self, plane: int, block: int) -> np.ndarray:
        ends = self.index[plane][1]
        raw = zstandard.ZstdDecompressor().decompress(self.data[ends[block] : ends[block + 1]])
        return np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little", count=min(_BLOCK, self.n_tokens - block * _BLOCK))

    def _ones(self, plane: int, position: int) -> int:
        """Ones of a plane before a position."""
        block, rest = divmod(position, _BLOCK)
        return int(self.index[plane][0][block]) + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _zeros(self, plane: int) -> int:
        return self.n_tokens - int(self.index[plane][0][-1])

    def token(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for plane in range(self.planes):
            bit = int(self._bits(plane, position // _BLOCK)[position % _BLOCK])
            ones = self._ones(plane, position)
            position = self._zeros(plane) + ones if bit else position - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, position: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``position`` stand below the last plane."""
        low, high = 0, position
        for plane in range(self.planes):
            ones = self._ones(plane, low), self._ones(plane, high)
            if token >> (self.planes - 1 - plane) & 1:
                low, high = self._zeros(plane) + ones[0], self._zeros(plane) + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int, position: int | None = None) -> int:
        """How often ``token`` occurs before a position, or in the whole shard."""
        if token >> self.planes:
            return 0
        low, high = self._range(token, self.n_tokens if position is None else position)
        return high - low

    def find(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of ``token``, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        at = self._range(token, 0)[0] + k
        for plane in reversed(range(self.planes)):
            before = self.index[plane][0]
            bit = token >> (self.planes - 1 - plane) & 1
            rank = at - self._zeros(plane) if bit else at
            totals = before if bit else np.minimum(np.arange(len(before)) * _BLOCK, self.n_tokens) - before
            block = int(np.searchsorted(totals, rank, "right")) - 1
            at = block * _BLOCK + int(np.flatnonzero(self._bits(plane, block) == bit)[rank - int(totals[block])])
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n_tokens, dtype=np.uint32)
        for plane in reversed(range(self.planes)):
            blocks = range(len(self.index[plane][0]) - 1)
            ones = np.concatenate([np.zeros(0, np.uint8), *(self._bits(plane, b) for b in blocks)]).astype(bool)
            above = np.empty_like(ids)
            zeros = self._zeros(plane)
            above[~ones], above[ones] = ids[:zeros], ids[zeros:] | np.uint32(1 << (self.planes - 1 - plane))
            ids = above
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                       end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text and write shards of about ``shard_tokens`` ids in order of ``key``.

    Every file under ``path`` holds one shard with its place in that order.  NULL texts are
    empty, so only their end id is written; rows without a key come first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, place = _tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], tokenizer.kind)
        keys, counts, ids, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            shard = pack_shard(keys, counts, np.concatenate(ids))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "place": place, "n_tokens": size, "shard": shard}],
                pa.schema([("part", pa.int32()), ("place", pa.int32()), ("n_tokens", pa.int64()), ("shard", pa.binary())]),
            )

        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                ids += [own, end]
                keys.append(doc)
                counts.append(len(own) + 1)
                size += counts[-1]
                if size >= shard_tokens:
                    yield close()
                    keys, counts, ids, size, place = [], [], [], 0, place + 1
        if keys:
            yield close()

    prepare_workers()
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    rows.mapInArrow(pack, _SHARD).write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards under ``path``: doc_id, start, n_tokens and its packed 32-bit ids.

    ``start`` counts the ids of all documents before it.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = TokenShard(data.as_py())
                ids, ends = shard.tokens().astype("<u4").tobytes(), np.cumsum(shard.counts)
                starts = ends - shard.counts
                for i in range(0, len(ends), 1000):
                    own = slice(i, i + 1000)
                    packed = [ids[4 * a : 4 * b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[own], pa.int64()), pa.array(starts[own] + first), pa.array(shard.counts[own]), pa.array(packed, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    prepare_workers()
    shards = spark.read.parquet(path)
    order = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("part", "place", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("first"))
    return shards.join(F.broadcast(firsts), ["part", "place"]).select("first", "shard").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def document_token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards and report from the files: doc_id, start, n_tokens, ids_crc32.

    The tokenizer is read from ``tokenizer_dir``, or from the folder that TOKENIZER_DIR names.
    """
    path = work_dir(spark, "token_shards") + "/shards"
    write_token_shards(
        table(spark, data_dir, "documents"), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
