"""Secrets in text: known patterns and strings that look random.

Long strings of letters, digits and the signs of base64 are candidates.  An equals sign
belongs to one only at its end, as padding, so in ``name=value`` the value is judged alone.
Two questions decide whether a candidate is a secret.

Is it random?  Under the encoding that its characters suggest, three tests must not reject
randomness: chi-squared on the frequency of the alphabet's characters, the number of runs
above and below the middle of the alphabet, and the correlation of neighbours.

Could it be text?  How likely the corpus's own letter sequences make the string, against
how likely a random source does, bounds the chance that text looks so random.  This chance
falls with length, and among strings of similar length the Benjamini-Hochberg procedure
sets how small it must be for few of the reported strings to be text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import arrow_udf, overlap_test, prepare_workers, row_slices, utf8, word_bounds
from loomwork.sources.tables import table

MIN_LENGTH = 16
#: Reported random strings that may be ordinary text, as a share.
FALSE_DISCOVERIES = 0.01
#: A string counts as random unless one of the three tests finds it rarer than this, divided by three.
NOT_RANDOM = 0.001
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia")

_DIGITS, _SMALL, _LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from narrow to wide; a string is read in the first that holds all its characters.
ENCODINGS = tuple(
    (frozenset(letters), letters) for letters in (
        _DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _SMALL, _LARGE, _LARGE + "234567", _SMALL + _DIGITS, _LARGE + _DIGITS,
        _LARGE + _SMALL, _LARGE + _SMALL + _DIGITS, _LARGE + _SMALL + _DIGITS + "+/", _LARGE + _SMALL + _DIGITS + "-_",
        _LARGE + _SMALL + _DIGITS + "+/-_",
    )
)
_ALPHABET = (_LARGE + _SMALL + _DIGITS + "+/-_=").encode()
_OTHER = len(_ALPHABET)
_VALUE = re.compile(rb"[^=]+(?:=+\Z)?")
_CLASS = np.full(256, _OTHER, dtype=np.int32)
_CLASS[list(_ALPHABET)] = np.arange(_OTHER)
_HEX_BREAKS = np.ones(256, dtype=bool)
_HEX_BREAKS[list(b"0123456789abcdef")] = False


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Assigned passwords and keys, access keys and long hexadecimal numbers, by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> tuple[float, int]:
    """The least of three tests' p-values that ``text`` is random in its encoding, and the alphabet's size."""
    body = text.rstrip("=")
    letters = next((letters for own, letters in ENCODINGS if own.issuperset(body)), None)
    if letters is None or not body:
        return 0.0, len(_ALPHABET)
    n, size = len(body), len(letters)
    at = np.array([letters.index(c) for c in body])
    # Chi-squared by the cube-root approximation; only an uneven alphabet counts against randomness.
    chi = float(((np.bincount(at, minlength=size) - n / size) ** 2).sum() * size / n)
    spread = 2 / (9 * (size - 1))
    uniform = math.erfc(((chi / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2
    high = at >= size / 2
    above, below = int(high.sum()), int(n - high.sum())
    if not above or not below:
        return 0.0, size
    expected = 2 * above * below / n + 1
    variance = max((expected - 1) * (expected - 2) / max(1, n - 1), 1e-9)
    runs = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(variance))
    centred = at - at.mean()
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n))
    return min(uniform, runs, serial), size


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = _OTHER + 1
    totals = np.zeros(width * width, dtype=np.int64)
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        for i, j in row_slices(offsets):
            codes = _CLASS[data[offsets[i] : offsets[j]]]
            totals += np.bincount(codes[:-1] * width + codes[1:], minlength=width * width)
    at = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(totals[at])], names=["pair", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Natural logarithm of the chance of each character after each other one, over all rows of the column ``text``."""
    prepare_workers()
    counted = texts.select("text").mapInArrow(_count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.zeros((_OTHER + 1, _OTHER + 1))
    for row in counted:
        pairs[divmod(row["pair"], _OTHER + 1)] = row["n"]
    # Pairs seen rarely lean on how common the second character is, so that no string explains itself.
    single = (pairs.sum(0) + 0.1) / (pairs.sum() + 0.1 * len(pairs))
    return np.log((pairs + 100 * single) / (pairs.sum(1, keepdims=True) + 100)).astype(np.float32)


class SecretScanner:
    """Finds secrets with a letter model and, once they are known, the limits for each length band."""

    def __init__(self, model: np.ndarray, limits: dict[int, int] | None = None):
        self.model, self.limits = model, limits or {}
        self.breaks = _CLASS == _OTHER

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, first and last byte, length band and evidence of every random-looking string.

        The evidence is the logarithm to base 2 of how much likelier the string is from a
        random source than from text, rounded down.
        """
        starts, ends, rows = word_bounds(data, offsets, self.breaks)
        long = np.flatnonzero(ends - starts >= MIN_LENGTH).tolist()
        values = (
            (k, int(starts[k]) + m.start(), int(starts[k]) + m.end())
            for k in long for m in _VALUE.finditer(data[starts[k] : ends[k]].tobytes())
        )
        for k, low, high in values:
            if high - low < MIN_LENGTH:
                continue
            codes = _CLASS[data[low:high]]
            if codes.min() >= 52:  # numbers without a letter are personal data or plain figures
                continue
            as_text = float(self.model[_OTHER, codes[0]] + self.model[codes[:-1], codes[1:]].sum(dtype=np.float64))
            chance, size = randomness(data[low:high].tobytes().decode("ascii"))
            # The encoding was chosen after the fact, which costs a factor of their number.
            evidence = (-as_text - (high - low) * math.log(size) - math.log(len(ENCODINGS))) / math.log(2)
            random = chance >= NOT_RANDOM / 3
            yield int(rows[k]), low, high, (high - low).bit_length(), int(max(0, evidence)) if random else 0

    def evidence(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            found = [
                (band, bits) for i, j in row_slices(offsets)
                for *_, band, bits in self.candidates(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            ]
            band, bits = (pa.array([x[k] for x in found], pa.int32()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([band, bits], names=["band", "bits"])

    def spans(self, texts: pa.Array) -> pa.Array:
        """All secrets of each text by start: kind, first and last character."""
        data, offsets = utf8(texts)
        random: dict[int, list[tuple[int, int]]] = {}
        hexed = set()
        for i, j in row_slices(offsets):
            part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            for row, low, high, band, bits in self.candidates(part, own):
                if bits >= self.limits.get(band, math.inf):
                    random.setdefault(i + row, []).append((low - int(own[row]), high - int(own[row])))
            starts, ends, rows = word_bounds(part, own, _HEX_BREAKS)
            hexed.update((rows[ends - starts >= 24] + i).tolist())
        out = []
        for row in range(len(texts)):
            raw = data[offsets[row] : offsets[row + 1]].tobytes()
            small = raw.lower()
            spans = base_spans(raw.decode("utf-8")) if row in hexed or any(k in small for k in _KEYWORDS) else []
            if row in random:
                taken = overlap_test((a, b) for _, a, b in spans)
                # Characters before each byte: all bytes but those that continue a character.
                before = np.cumsum((data[offsets[row] : offsets[row + 1]] & 0xC0) != 0x80)
                for low, high in random[row]:
                    first = int(before[low]) - 1
                    if not taken(first, first + high - low):
                        spans.append(("random", first, first + high - low))
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: s[1])])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def discovery_limits(found: list[tuple[int, int, int]], share: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """The least evidence to report in each length band, from counts by band and evidence.

    2 to the power of minus the evidence bounds the chance that text gives as much.
    """
    limits = {}
    for band in {b for b, _, _ in found}:
        own = sorted(((bits, n) for b, bits, n in found if b == band), reverse=True)
        tried, reported = sum(n for _, n in own), 0
        for bits, n in own:
            reported += n
            if 2.0**-bits <= share * reported / tried:
                limits[band] = bits
    return limits


def fit_secret_scanner(docs: DataFrame, text: str = "text", share: float = FALSE_DISCOVERIES) -> SecretScanner:
    """Learn letter sequences and limits from all texts of a table."""
    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL")
    scanner = SecretScanner(letter_model(texts))
    prepare_workers()
    counts = texts.mapInArrow(scanner.evidence, "band int, bits int").groupBy("band", "bits").count().collect()
    return SecretScanner(scanner.model, discovery_limits([tuple(row) for row in counts], share))


def secrets(text: Column, scanner: SecretScanner) -> Column:
    """All secrets of a text: an array of kind, start and end in characters; none for NULL."""
    return arrow_udf(scanner.spans, "array<struct<kind: string, start: int, end: int>>")(text)


def blacked_out(text: Column, scanner: SecretScanner, mark: str = "<secret>") -> Column:
    """The text with every secret replaced by ``mark``; NULL stays NULL."""

    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, scanner.spans(texts)):
            body, kept, last = value.as_py(), [], 0
            for span in spans.as_py():
                if span["start"] >= last:
                    kept += [body[last : span["start"]], mark]
                last = max(last, span["end"])
            out.append("".join([*kept, body[last:]]) if kept else body)
        return pa.array(out, pa.string())

    return arrow_udf(clean, "string")(text)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    The counts and the digest cover the patterns; ``spans`` also lists random strings.
    """
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets(docs["text"], fit_secret_scanner(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined_spans(known).cast("binary"), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"),
    )
