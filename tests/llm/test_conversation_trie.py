"""The prefix trie against rebuilt conversations; all turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.llm import conversation_trie


def plain(rows, base, head):
    turns: dict[int, list] = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    full = {c: turns.get(base(c), [])[: head(c)] + v[head(c) :] for c, v in turns.items()}
    members: dict[tuple, list[int]] = {}
    for conv, sequence in full.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:depth]), []).append(conv)
    children, leaves, saved = (dict.fromkeys(members, 0) for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(full[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["yes", "no", "é😀", ""])) for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(c, t, "user", f"same {t}") for c in range(100, 160) for t in range(4)]
    rows += [(70, t, "user", f"long {t % 3}") for t in range(400)] + [(71, t, "user", f"long {t % 3}") for t in range(350)]
    return rows + [(None, 1, "user", "lost"), (80, None, None, None), (80, None, None, None), (80, 2, "user", "b"), (80, 2, "bot", "a"), (85, 1, "user", "short")]


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_trie_equals_rebuilt_conversations(spark, rows, coalesced):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, node string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        head = F.crc32(F.col("conv_id").cast("string")) % 6
        found = conversation_trie.prefix_trie(table, F.col("conv_id") - F.col("conv_id") % 10, head, 5).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in found)
    assert got == plain(rows, lambda c: c - c % 10, lambda c: zlib.crc32(str(c).encode()) % 6)


def test_empty_table(spark, rows):
    table = spark.createDataFrame(rows[:1], "conv_id long, turn long, role string, text string").limit(0)
    assert conversation_trie.prefix_trie(table, F.col("conv_id"), F.lit(0), 5).count() == 0


def test_powers():
    prime, base = conversation_trie.MODULI[0]
    exponents = [0, 1, 2, 63, 10**9]
    assert conversation_trie._powers(base, prime, np.array(exponents)).tolist() == [pow(base, e, prime) for e in exponents]
