"""The divergence audit against a plain loop over sources and terms."""

from __future__ import annotations

import random
import re
from collections import Counter

from loomwork.llm import source_divergence


def plain(rows, least_docs, top):
    counts, langs, docs = {}, {}, {}
    for text, lang, source in ([x or "" for x in row] for row in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        counts.setdefault((lang, source), Counter()).update(words)
        langs.setdefault(lang, Counter()).update(words)
        docs.setdefault(lang, Counter()).update(set(words))
    kept = {lang: [t for t, n in c.items() if n >= least_docs] for lang, c in docs.items()}

    def shares(count, lang):
        size = sum(count[t] for t in kept[lang]) + 2 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept[lang]}

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    own, usual, out = {g: shares(c, g[0]) for g, c in counts.items()}, {k: shares(c, k) for k, c in langs.items()}, set()
    for (lang, source), p in own.items():
        pairs = [(-sum(apart(p[t], q[t]) for t in p), s.encode(), s) for (k, s), q in own.items() if k == lang and s != source]
        terms = [
            (-apart(p[t], usual[lang][t]), t.encode(), t) for t in p if counts[lang, source][t] and p[t] > usual[lang][t]
        ]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_divergence_in_small_and_large_cells(spark, monkeypatch):
    rng = random.Random(6)
    words = ["the", "The", "naïve", "ÉTÉ", "日本", "x1y", "a_b", "it's", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "fr"]), f"s{rng.randrange(9)}") for _ in range(200)]
    rows += rows[:20] * 3 + [(None, None, None), ("", "en", "no words"), ("rare", "de", "a"), ("words", "de", None), ("the \x00 the\nthe", "en", "")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, item string, n int")
    expected = plain(rows, 5, 3)
    for sources, terms in ((32, 8192), (2, 4)):
        monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", sources)
        monkeypatch.setattr(source_divergence, "TERM_BLOCK", terms)
        found = source_divergence.source_divergence(table, 5, 3).collect()
        assert set(map(tuple, found)) == expected and len(found) == len(expected)
    monkeypatch.setattr(source_divergence, "SMALL_ROWS", 0)
    assert set(map(tuple, source_divergence.source_divergence(table, 5, 3).collect())) == expected
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_do_not_overflow(spark):
    row = spark.sql("SELECT 150000000000000L AS n, 199999999999999L AS size")
    assert row.select(source_divergence._share("n", "size")).first()[0] == 1 + 10**9 * 150000000000000 // 199999999999999
