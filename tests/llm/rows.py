"""Small document tables for the tests; all texts, names, numbers and keys are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row int, fingerprint string, ids int"
WORDS = {
    "en": "the of and that with from there which would about other their people water".split(),
    "fr": "le la les des être avec pour dans été très même où ça élève garçon forêt".split(),
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ".", ","]) + str(rng.randrange(9) or "") for _ in range(words))


def documents(spark, extra: list[tuple[int | None, str | None]] = (), count: int = 60):
    """Random texts, copies, odd rows and columns named like those that operators return."""
    rng = random.Random(11)
    texts = [sentence(rng, "fr" if k % 3 == 0 else "en", rng.randrange(1, 90)) for k in range(count)]
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(100 + k, texts[k % 7]) for k in range(12)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "!!! 123 ???"), (204, "the " * 20_000), (205, "x" * 50_000)]
    rows += [(206, texts[1] + "\n" + texts[2] + "\n" + texts[1]), (207, "日本語 😀 naïve\x00 \u2581 x"), *extra]
    data = [(k, t, "fr" if k is not None and k < count and k % 3 == 0 else "en", None, None if t is None else len(t), "s", 1, "f", 0) for k, t in rows]
    return spark.createDataFrame(data, SCHEMA)
