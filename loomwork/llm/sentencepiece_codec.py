"""Encoding and decoding with a SentencePiece BPE model, by backtracking over longest matches.

Byte-pair encoding merges neighbouring symbols in order of score.  Its result is the one
sequence of pieces in which every two neighbours stay apart when their joint text is merged
again.  The encoder therefore takes the longest piece at each position, checks it against
the piece before, tries shorter ones if the two don't fit, and steps back if none does; a
field of failed positions keeps it from trying a dead end twice.  Compatible pairs are
remembered, so merging itself runs once for each pair of pieces.

No merge joins two bytes that stand side by side in no piece, so texts are cut between such
bytes, and each different part is encoded once.  Parts and their ids are kept in columns.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import SLICE_BYTES, arrow_udf, utf8
from loomwork.sources.tables import table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: A worker forgets the parts it has encoded when they and their ids take so many bytes.
CACHE_BYTES = 16 << 20
#: A worker forgets which pieces fit together when it knows so many pairs.
CACHE_PAIRS = 100_000
#: Texts that tell whether a model treats spaces, rare characters and marks as this encoder does.
PROBES = ["a", " a  b ", "\ta\n\nb\r\n", "ﬁ Ａ① é é 日本", "▁x ▁", "<s> </s> <unk> <0x41>", "😀\x00​~", "1234 5,678.90"]


class PieceCodec:
    """Encodes and decodes texts as the model's library does.

    A model that changes texts before it encodes them, or that merges by other rules, is left
    to the library itself: ``own`` is then False.
    """

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.score: dict[str, float] = {}
        self.ids_of: dict[str, list[int]] = {}
        self.byte_ids = [model.unk_id()] * 256
        texts = []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k).replace(SPACE, " ")
            if model.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                texts.append(b"")
            else:
                self.score[piece] = model.get_score(k)
                self.ids_of[piece] = [k]
                texts.append(piece.encode())
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.text_starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        #: Pairs of bytes that some piece joins; the bytes of one character always stay together.
        self.joined = np.zeros((256, 256), dtype=bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in self.score:
            code = np.frombuffer(piece.encode(), np.uint8)
            self.joined[code[:-1], code[1:]] = True
        self.matches = ahocorasick.Automaton()
        #: The next shorter piece that each piece begins with; a single character has none.
        self.shorter: dict[str, str] = {}
        for piece in self.score:
            if len(piece) > 1:
                self.matches.add_word(piece, (len(piece) - 1, piece))
            cuts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((c for c in cuts if c in self.score), piece[0] if len(piece) > 1 else "")
        self.matches.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self._forget()
        tops = [p for p, s in self.score.items() if s >= 0][:1000] + list(self.score)[::31]
        probes = [*PROBES, " ".join(tops)]
        self.own = [c.tolist() for c in self._encode(pa.array(probes))] == [self._library(t) for t in probes]

    def _forget(self) -> None:
        self.parts, self.starts, self.ids = pa.array([b""]), np.zeros(2, np.int64), np.zeros(0, np.uint32)

    def _library(self, text: str) -> list[int]:
        return self.model.encode(text, add_bos=True, add_eos=True)

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, the best score first and then from the left."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        """Whether two pieces, or one at the start of a part, stay as they are when merged again."""
        if len(self.fits) >= CACHE_PAIRS:
            self.fits.clear()
        fits = self.fits[left, right] = self.merge(left + right) == [p for p in (left, right) if p]
        return fits

    def pieces(self, part: str) -> list[str]:
        """The pieces of a part of a text; a character without a piece stands for itself."""
        longest = list(part)
        for last, (back, piece) in self.matches.iter(part):
            longest[last - back] = piece
        known, shorter, size = self.fits.get, self.shorter.get, len(part)
        out, at, failed = [], 0, bytearray(size + 1)
        before, piece = "", longest[0]
        while True:
            while piece:
                if not failed[at + len(piece)]:
                    fits = known((before, piece))
                    if fits or (fits is None and self._fit(before, piece)):
                        break
                piece = shorter(piece, "")
            if piece:
                out.append(piece)
                at += len(piece)
                if at == size:
                    return out
                before, piece = piece, longest[at]
            else:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
                before, piece = out[-1] if out else "", shorter(piece, "")

    def _learn(self, parts: pa.Array) -> None:
        """Encode new parts and keep their ids."""
        found, sizes = [], []
        for part in parts.to_pylist():
            before = len(found)
            for piece in self.pieces(part.decode()):
                found += self.ids_of.get(piece) or [self.byte_ids[b] for b in piece.encode()]
            sizes.append(len(found) - before)
        self.parts = pa.concat_arrays([self.parts, parts])
        self.ids = np.concatenate([self.ids, np.array(found, np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def _part_ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive parts, and how many each has."""
        coded = parts.dictionary_encode()
        new = coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, self.parts)))
        if len(new):
            if self.parts.nbytes + self.ids.nbytes + self.starts.nbytes > CACHE_BYTES:
                self._forget()
                new = coded.dictionary
            self._learn(new)
        places = pc.index_in(coded.dictionary, self.parts).to_numpy()[coded.indices.to_numpy()]
        sizes = self.starts[places + 1] - self.starts[places]
        return _gathered(self.ids, self.starts[places], sizes), sizes

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        spaced = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        data, rows = utf8(pc.if_else(pc.equal(spaced, ""), "", pc.binary_join_element_wise(" ", spaced, "")))
        cut = np.ones(len(data) + 1, dtype=bool)
        for k in range(0, len(data) - 1, SLICE_BYTES):
            pair = data[k : k + SLICE_BYTES + 1]
            cut[k + 1 : k + len(pair)] = ~self.joined[pair[:-1], pair[1:]]
        cut[rows] = True
        starts = np.flatnonzero(cut)
        ids, ends, first, done = [], np.zeros(len(rows), np.int64), 0, 0
        while first < len(starts) - 1:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1)
            edges = starts[first : last + 1]
            parts = pa.Array.from_buffers(
                pa.binary(), last - first,
                [None, pa.py_buffer((edges - edges[0]).astype(np.int32)), pa.py_buffer(data[edges[0] : edges[-1]])],
            )
            found, sizes = self._part_ids(parts)
            here = slice(*np.searchsorted(rows, [edges[0] + 1, edges[-1] + 1]))
            ends[here] = done + np.cumsum(sizes)[np.searchsorted(edges, rows[here]) - 1]
            ids.append(found)
            first, done = last, done + len(found)
        flat = np.concatenate([np.zeros(0, np.uint32), *ids])
        ends = np.maximum.accumulate(ends)
        return [
            np.concatenate(([self.begin], flat[a:b], [self.end])).astype(np.uint32) for a, b in zip(ends[:-1], ends[1:])
        ]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """All ids of each text with begin and end; NULL counts as empty."""
        if self.own:
            return self._encode(texts)
        return [np.array(self._library(t), np.uint32) for t in texts.fill_null("").to_pylist()]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ids stand for, without the space put before the first word."""
        if not self.own:
            return self.model.decode(ids.tolist()).encode()
        out = []
        for k in range(0, len(ids), SLICE_BYTES):
            some = ids[k : k + SLICE_BYTES]
            starts = self.text_starts[some]
            out.append(_gathered(self.texts, starts, self.text_starts[some + 1] - starts).tobytes())
        return b"".join(out)[1:]


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def piece_codes(text: Column, model_file: str) -> Column:
    """``ids`` (packed 32-bit numbers, the lowest byte first) and ``decoded`` text of every text; NULL counts as empty.

    ``model_file`` must be readable on every worker.
    """

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model_file)
        ids = codec.encode(texts)
        decoded = pa.array(map(codec.decode, ids), pa.binary(), size=len(ids)).cast(pa.string())
        packed = pa.array((k.astype("<u4").tobytes() for k in ids), pa.binary(), size=len(ids))
        return pa.StructArray.from_arrays([packed, decoded], names=["ids", "decoded"])

    return arrow_udf(encode, "struct<ids: binary, decoded: string>")(text)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The model is read from ``tokenizer_dir``, or from the folder that TOKENIZER_DIR names.
    """
    docs = table(spark, data_dir, "documents")
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return docs.select("doc_id", piece_codes(docs["text"], model_file).alias("codes")).select(
        "doc_id",
        (F.octet_length("codes.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("codes.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("codes.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
