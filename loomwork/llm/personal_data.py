"""Personal data in text: fixed patterns and a semi-Markov conditional random field.

Email and network addresses, card numbers and phone numbers in their usual form are found
by pattern.  The model adds those written differently, such as phone numbers without a plus
sign or addresses with ``(at)``.  It scores whole candidate segments by what they hold and
what surrounds them, and chooses boundaries and kinds together, by dynamic programming over
segments of bounded length.  It learns from a sample of the corpus's own pattern matches,
half of them rewritten in such other forms, and from the numbers around that are none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.buffers import arrow_udf, overlap_test, prepare_workers, utf8
from loomwork.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
#: Different text windows that the model learns from, at most: a fifth for each kind and a fifth without any.
TRAIN_WINDOWS = 600
#: Longer windows are learned from in pieces.
TRAIN_CHARS = 400
MAX_PARTS = 16
#: Segments that start within so many parts are scored at once, which bounds memory for windows of any length.
BLOCK_PARTS = 1024
_CONTEXT = 24
_SPANS = "array<struct<kind: string, start: int, end: int, matched: boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: A place is looked at if it has an at sign or at least four digits close together.
_CUE = re.compile(r"@|[(\[]at[)\]]|[0-9](?:[\x20().\[\]/-]{0,3}[0-9]){3,}")
_PART = re.compile(r"[0-9]+|[A-Za-z]+|\s+|[(\[](?:at|dot|\.)[)\]]|.", re.DOTALL)
_GAP = re.compile(r"[\s,;|]+")
_CUED = np.zeros(256, dtype=bool)
_CUED[list(b"0123456789@")] = True


def _luhn(digits: str) -> bool:
    doubled = [int(c) for c in digits[-2::-2]]
    return (sum(int(c) for c in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches by start and kind; none of one kind overlap."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        # The name before an at sign reaches back over all characters that a name may have.
        domain = _DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def cue_windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around every cue; cues near each other share one, however many they are."""
    low = high = None
    for m in _CUE.finditer(text):
        if high is not None and m.start() - _CONTEXT <= high:
            high = min(len(text), m.end() + _CONTEXT)
            continue
        if high is not None:
            yield low, high
        low, high = max(0, m.start() - _CONTEXT), min(len(text), m.end() + _CONTEXT)
    if high is not None:
        yield low, high


def segment_features(parts: list[str], first: int, last: int) -> np.ndarray:
    """What the segment ``parts[first:last]`` holds as a whole and what stands next to it."""
    own = parts[first:last]
    text = "".join(own)
    groups = [p for p in own if p[0].isdigit()]
    digits, letters = len(_digits(text)), sum(c.isalpha() for c in text)
    ats = sum(p in ("@", "(at)", "[at]") for p in own)
    before, after = parts[first - 1] if first else " ", parts[last] if last < len(parts) else " "
    beyond = parts[last + 1] if last + 1 < len(parts) else " "
    spaces = sum(p.isspace() for p in own)
    dotted = sum(p in (".", "(.)", "[.]", "(dot)", "[dot]") for p in own)
    return np.array([
        1, digits == 0, digits < 7, 7 <= digits < 9, 9 <= digits <= 11, 12 <= digits <= 15, 13 <= digits <= 19, digits > 19,
        12 <= digits <= 19 and _luhn(_digits(text)),
        len(groups) == 1, len(groups) == 4 and dotted == 3 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        len({len(g) for g in groups}) == 1 and len(groups) > 1, len(groups) > 4,
        ats == 1, ats > 1, ats == 1 and dotted > 0 and own[-1].isalpha() and own[0] not in "(@.", ats == 0 and letters > 0,
        own[0] == "+", own[0] == "(", "-" in own, dotted > 0, spaces > 0, spaces > 3,
        before[-1].isalnum() or before in "+-.@_%(", after[0].isalnum() or after in "@_%",
        after in ("-", ".", "(.)", "[.]", "(dot)", "[dot]") and beyond[0].isalnum(), before == ")" or after == ")",
        before.isspace() and after.isspace(),
    ], dtype=np.float64)


class SegmentModel:
    """A semi-Markov conditional random field over the parts of a text window."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @staticmethod
    def segments(parts: list[str], first: int = 0, last: int | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """All candidate segments of up to MAX_PARTS parts that start in ``parts[first:last]``, with their features."""
        last = len(parts) if last is None else min(last, len(parts))
        near = parts[first : last + MAX_PARTS]
        cue = [p[0].isdigit() or p in ("@", "(at)", "[at]") for p in near]
        ends = [p[0].isalnum() for p in near]
        spans = [
            (first + a, first + b) for a in range(last - first) if ends[a] or near[a] in "+("
            for b in range(a + 1, min(len(near), a + MAX_PARTS) + 1) if ends[b - 1] and any(cue[a:b])
        ]
        features = [segment_features(parts, a, b) for a, b in spans]
        return spans, np.array(features) if spans else np.zeros((0, len(segment_features([" "], 0, 1))))

    def _ahead(self, n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
        """Logarithm of the summed weight of all segmentations up to each part."""
        total = np.full(n + 1, -np.inf)
        total[0] = 0
        into: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (_, b) in enumerate(spans):
            into[b].append(k)
        summed = np.logaddexp.reduce(scores, axis=1) if len(spans) else scores
        for b in range(1, n + 1):
            total[b] = np.logaddexp.reduce([total[b - 1], *(total[spans[k][0]] + summed[k] for k in into[b])])
        return total

    def gradient(self, n: int, spans: list[tuple[int, int]], features: np.ndarray, truth: dict[tuple[int, int], int]) -> np.ndarray:
        """Slope of the log-likelihood of one window whose entities are ``truth``."""
        out = np.zeros_like(self.weights)
        if not spans:
            return out
        scores = features @ self.weights.T
        ahead = self._ahead(n, spans, scores)
        behind = self._ahead(n, [(n - b, n - a) for a, b in spans], scores)[::-1]
        at = np.array(spans)
        chance = np.exp(ahead[at[:, 0]][:, None] + scores + behind[at[:, 1]][:, None] - ahead[n])
        for k, span in enumerate(spans):
            if span in truth:
                chance[k, truth[span]] -= 1
        return -(chance.T @ features)

    def entities(self, text: str) -> list[tuple[str, int, int]]:
        """The best segmentation's entities: kind, start and end."""
        parts = _PART.findall(text)
        best = [0.0] + [-np.inf] * len(parts)
        step: list[tuple[int, int] | None] = [None] * (len(parts) + 1)
        for first in range(0, len(parts), BLOCK_PARTS):
            spans, features = self.segments(parts, first, first + BLOCK_PARTS)
            scores = features @ self.weights.T
            top, kinds, k = scores.max(1).tolist(), scores.argmax(1).tolist(), 0
            for a in range(first, min(first + BLOCK_PARTS, len(parts))):
                while k < len(spans) and spans[k][0] == a:
                    if (score := best[a] + top[k]) > best[spans[k][1]]:
                        best[spans[k][1]], step[spans[k][1]] = score, (a, kinds[k])
                    k += 1
                if best[a] >= best[a + 1]:
                    best[a + 1], step[a + 1] = best[a], None
        at = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).tolist()
        found, b = [], len(parts)
        while b:
            if step[b] is None:
                b -= 1
            else:
                a, kind = step[b]
                found.append((KINDS[kind], at[a], at[b]))
                b = a
        return found[::-1]


def _rewritten(kind: str, text: str) -> str:
    """A match in a form that the patterns don't cover."""
    if kind == "email":
        return text.replace("@", "(at)")
    if kind == "ip":
        return text.replace(".", "[.]")
    if kind == "card":
        digits = _digits(text)
        return ".".join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return re.sub(r"^\+[0-9]*[\x20-]?", "", text)


def train_segment_model(windows: list[str], rounds: int = 40) -> SegmentModel:
    """Fit the model on text windows, with their pattern matches as truth, by gradient ascent."""
    examples = []
    for number, window in enumerate(windows):
        taken, spans = 0, []
        for kind, a, b in base_spans(window):
            if a >= taken:
                spans.append((kind, a, b))
                taken = b
        text, entities, last = "", {}, 0
        for kind, a, b in spans:
            text += window[last:a]
            body = _rewritten(kind, window[a:b]) if number % 2 else window[a:b]
            entities[len(text), len(text) + len(body)] = KINDS.index(kind)
            text, last = text + body, b
        parts = _PART.findall(text + window[last:])
        place = {int(c): k for k, c in enumerate(np.concatenate(([0], np.cumsum([len(p) for p in parts]))))}
        truth = {(place.get(a, -1), place.get(b, -1)): kind for (a, b), kind in entities.items()}
        spans, features = SegmentModel.segments(parts)
        if truth.keys() <= set(spans):
            examples.append((len(parts), spans, features, truth))
    model = SegmentModel(np.zeros((len(KINDS), len(segment_features([" "], 0, 1)))))
    model.weights[:, 0] = -3
    speed = np.full_like(model.weights, 1e-6)
    for _ in range(rounds if examples else 0):
        slope = sum(model.gradient(*example) for example in examples) / len(examples) - 1e-4 * model.weights
        speed += slope**2
        model.weights += 0.5 * slope / np.sqrt(speed)
    return model


def training_pieces(text: str) -> Iterator[str]:
    """The cue windows of a text; long ones in pieces of up to TRAIN_CHARS characters that cut no pattern match."""
    for low, high in cue_windows(text):
        window, start, last = text[low:high], 0, 0
        if len(window) > TRAIN_CHARS:
            inside = np.zeros(len(window) + 1, dtype=bool)
            for _, a, b in base_spans(window):
                inside[a + 1 : b] = True
            for cut in (*(m.end() for m in _GAP.finditer(window) if not inside[m.end()]), len(window)):
                if cut - start > TRAIN_CHARS and last > start:
                    yield window[start:last]
                    start = last
                last = cut
        if len(window) - start <= TRAIN_CHARS:
            yield window[start:]


def training_windows(docs: DataFrame, text: str = "text", count: int = TRAIN_WINDOWS) -> list[str]:
    """Up to ``count`` different windows around numbers and at signs, chosen by a hash of their text.

    Each kind of pattern match gets a fifth of the places, and so do windows without any.
    Places that one of them can't fill go to the others.
    """
    strata = (*KINDS, "none")

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a partition's first windows of each kind can be among the first of all.
        kept: dict[str, dict[str, str]] = {kind: {} for kind in strata}
        for batch in batches:
            for value in batch.column(0).to_pylist():
                for piece in training_pieces(value):
                    order = hashlib.blake2b(piece.encode(), digest_size=8).hexdigest()
                    for kind in {k for k, _, _ in base_spans(piece)} or {"none"}:
                        kept[kind][order] = piece
                        if len(kept[kind]) > 4 * count:
                            kept[kind] = dict(sorted(kept[kind].items())[:count])
        rows = [(kind, *item) for kind, own in kept.items() for item in sorted(own.items())[:count]]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in range(3)], names=["kind", "place", "piece"])

    prepare_workers()
    cued = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    sample = cued.mapInArrow(least, "kind string, place string, piece string").distinct().persist()
    drawn = [
        [(r["place"], r["piece"]) for r in sample.where(F.col("kind") == kind).orderBy("place").limit(count).collect()]
        for kind in strata
    ]
    sample.unpersist()
    chosen = dict(item for own in drawn for item in own[: count // len(strata)])
    spare = sorted({item for own in drawn for item in own if item[0] not in chosen})
    return [*chosen.values(), *(piece for _, piece in spare[: count - len(chosen)])]


def fit_segment_model(docs: DataFrame, text: str = "text", train_windows: int = TRAIN_WINDOWS) -> SegmentModel:
    """Learn from ``train_windows`` different windows of a table's texts."""
    return train_segment_model(training_windows(docs, text, train_windows))


def personal_data(text: Column, model: SegmentModel) -> Column:
    """Personal data of a text by start: an array of kind, start and end in characters, and matched.

    Pattern matches (``matched``) always stay; the model's entities are added where they overlap none.
    """

    def spans(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        cues = np.concatenate(([0], np.cumsum(_CUED[data])))
        marked = cues[offsets[1:]] > cues[offsets[:-1]]
        out = []
        for row in range(len(texts)):
            value = texts[row].as_py() if marked[row] or _has_written_at(data, offsets, row) else ""
            known = base_spans(value)
            found, taken = [(*span, True) for span in known], overlap_test((a, b) for _, a, b in known)
            for low, high in cue_windows(value):
                for kind, a, b in model.entities(value[low:high]):
                    if not taken(low + a, low + b):
                        found.append((kind, low + a, low + b, False))
            found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            out.append([{"kind": k, "start": a, "end": b, "matched": m} for k, a, b, m in found])
        return pa.array(out, pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("matched", pa.bool_())
        ])))

    return arrow_udf(spans, _SPANS)(text)


def _has_written_at(data: np.ndarray, offsets: np.ndarray, row: int) -> bool:
    raw = data[offsets[row] : offsets[row + 1]].tobytes()
    return b"(at)" in raw or b"[at]" in raw


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: doc_id, a count for each kind, base_sha256, spans.

    Counts and digest cover the pattern matches; ``spans`` also lists what the model adds.
    """
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data(docs["text"], fit_segment_model(docs)).alias("found"))
    known = F.filter("found", lambda s: s["matched"])
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )
