"""Search structures of the training-data jobs against comparing everything with everything."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from loomwork.llm.buffers import overlap_test
from loomwork.llm.secret_scan import SecretScanner
from loomwork.llm.simhash_dedup import near_links
from loomwork.llm.url_filters import judge_urls


def _groups(n: int, links) -> list[int]:
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("seed", range(6))
def test_near_fingerprints_equal_brute_force(seed):
    rng = random.Random(seed)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(rng.randrange(6)):
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    place = {v: k for k, v in enumerate(values)}
    found = [(place[int(a)], place[int(b)]) for a, b in zip(*near_links(np.array(values, np.uint64), 3))]
    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    assert len(values) > 100 and all((values[i] ^ values[j]).bit_count() <= 3 for i, j in found)
    assert _groups(len(values), found) == _groups(len(values), near)


def test_overlaps_equal_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        spans = [(a, a + rng.randrange(1, 9)) for a in (rng.randrange(60) for _ in range(rng.randrange(8)))]
        taken = overlap_test(spans)
        for low in range(60):
            high = low + rng.randrange(1, 5)
            assert taken(low, high) == any(a < high and b > low for a, b in spans)


def test_random_strings_among_wide_characters():
    """The keys are made up for the test."""
    rng, letters = random.Random(8), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(5)]
    text = "ä€😀 " + " é ".join(keys) + " password=" + keys[0]
    scanner = SecretScanner(np.full((len(letters) + 10, len(letters) + 10), -9.0, np.float32), {b: 1 for b in range(64)})
    found = scanner.spans(pa.array(["x", text]))[1].as_py()
    assert [text[s["start"]:s["end"]] for s in found] == [*keys, f"password={keys[0]}"]


def test_hosts_with_very_many_dots(spark):
    deep = "a." * 20_000
    urls = [f"http://{deep}example.com/en/x", f"http://{deep}org/", "http://..net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("block", "net", "/es/")]
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()} == {
        0: ("example.com/en/", "block"), 1: (None, "allow"), 2: ("net/es/", "block"),
    }
