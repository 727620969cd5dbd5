"""Search and passages of help articles; the Markdown texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from loomwork.plans import help_centre


def brute_force(queries, articles, k):
    def words(text):
        return Counter(re.findall(r"[^\W\d_]+", (text or "").lower()))

    seen = Counter(w for a in articles for w in words(a["text"]))

    def idf(word):
        return math.log((1 + len(articles)) / (1 + seen[word])) + 1

    def cosine(a, b):
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(w, 0) for w, x in a.items()) / norm if norm else 0.0

    def vector(a, b):
        if not a or not b or len(a) != len(b):
            return 0.0
        norm = np.linalg.norm(a) * np.linalg.norm(b)
        return float(np.dot(a, b) / norm) if norm else 0.0

    def weigh(text):
        return {w: n * idf(w) for w, n in words(text).items()}

    weighed = [(a["article_id"], weigh(a["text"]), a["embedding"]) for a in articles]
    for q in queries:
        asked = weigh(q["text"])
        scores = [(-round(0.3 * cosine(asked, w) + 0.7 * vector(q["embedding"], v), 9), i) for i, w, v in weighed]
        yield from ((q["query_id"], rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_hybrid_search_equals_brute_force(spark, request, folder, monkeypatch):
    data_dir = request.getfixturevalue(folder)
    queries, articles = (spark.read.parquet(f"{data_dir}/{t}.parquet").collect() for t in ("help_queries", "help_articles"))
    expected = sorted(brute_force(queries, articles, 10))
    for block in (1000, 25):
        monkeypatch.setattr(help_centre, "QUERY_BLOCK", block)
        found = sorted(tuple(r)[:4] for r in help_centre.hybrid_search(spark, data_dir).collect())
        assert [r[:3] for r in found] == [r[:3] for r in expected]
        assert np.allclose([r[3] for r in found], [r[3] for r in expected], atol=2e-9)


def test_headings():
    text = "intro\n# One\na\n```sh\n# no heading\n```\n## Two ##\nb\n#### Deep\nc\n#hash\n~~~\n## no\n```\n~~~\n### Three\n# \nend"
    chunks = help_centre.heading_chunks(text)
    assert "".join(c["text"] for c in chunks) == text
    assert [c["headings"] for c in chunks] == [[], ["One"], ["One", "Two"], ["One", "Two", "Three"], [""]]
    assert help_centre.heading_chunks("\n# A\nx")[0]["headings"] == ["A"] and help_centre.heading_chunks(None) == help_centre.heading_chunks("") == []
    long = "# Long\n" + "A sentence of words. " * 200 + "\n\n" + "x" * 4000
    parts = help_centre.heading_chunks(long)
    assert "".join(c["text"] for c in parts) == long and max(len(c["text"]) for c in parts) <= 1500
    assert parts[0]["text"].endswith(". ") and {tuple(c["headings"]) for c in parts} == {("Long",)}


def _rebuilt(spark, data_dir, chunks):
    texts = {r["article_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/help_articles.parquet").collect() if r["text"]}
    found: dict[int, list] = {}
    for r in sorted(chunks, key=lambda r: (r["article_id"], r["chunk_index"])):
        assert texts[r["article_id"]][r["char_start"] : r["char_end"]] == r["text"]
        found.setdefault(r["article_id"], []).append(r["text"])
    return {k: "".join(v) for k, v in found.items()} == texts


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_passages_rebuild_their_articles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert _rebuilt(spark, data_dir, help_centre.chunk_headings(spark, data_dir).collect())
    chunks = help_centre.chunk_semantic(spark, data_dir).collect()
    assert _rebuilt(spark, data_dir, chunks)
    assert all((r["similarity"] is None) == (r["chunk_index"] == 0) and (r["similarity"] or 0) < 0.3 for r in chunks)


def test_cuts_fall_between_topics(spark):
    # Two topics with words and vectors of their own.
    topics = {"card bank payment invoice refund": [1.0, 0.0, 0.1], "sofa fabric cushion leather stain": [0.0, 1.0, 0.1]}
    rows = [(k, " ".join(words.split()[k % 5 :] + words.split()[: k % 3]), v) for k in range(40) for words, v in topics.items()]
    encoder = help_centre.fit_encoder(spark.createDataFrame([*rows, (99, None, None), (98, "x", [1.0])], "article_id int, text string, embedding array<float>"))
    text = "Pay the invoice by card. The bank sends a refund.\nA stain on leather! Clean the cushion of the sofa? Ask the bank for payment."
    chunks = help_centre.semantic_chunks(text, encoder, 0.3)
    assert [c["text"].strip()[:7] for c in chunks] == ["Pay the", "A stain", "Ask the"]
