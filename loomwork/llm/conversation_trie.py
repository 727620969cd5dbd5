"""The prefix tree of conversations that borrow their first turns from another one.

Many chat records repeat the beginning of an earlier conversation.  They are described here
by a base conversation, how many of its turns they start with, and their own later turns.
The tree shows which beginnings they share and how much text is saved by storing each once.

No rebuilt text is ever made.  Every turn has a reference, a number that stands for its role
and text, and a sequence of turns has a fingerprint that can be put together from those of
its parts: its length and the sum of reference * base^position, modulo two primes.  The
fingerprint of any rebuilt beginning follows from the base's head and the conversation's own
turns.  Equal fingerprints of equal length that end in the same reference had equal
fingerprints one turn before, so comparing the last references of every node, and the text
behind equal references once, proves all beginnings equal.

Sums over a subtree need no walk along its depth.  Every node belongs to its least member,
which then owns all its later turns too, so a subtree's sums are those of what its members own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.udfs import ship_package
from loomwork.sources.tables import table

#: Primes below 2^31 and the base of the fingerprint modulo each.
MODULI = ((2147483647, 1103515245), (2147483629, 1812433253 % 2147483629))
_SCAN = "part int, conv_id long, pos long, ref long, size long, chars long, s0 long, s1 long, t0 long, t1 long"


def _powers(base: int, prime: int, exponents: np.ndarray) -> np.ndarray:
    out, square = np.ones(len(exponents), np.int64), base
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out = np.where(exponents >> bit & 1, out * square % prime, out)
        square = square * square % prime
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position, characters so far and fingerprint so far of every turn, as if its conversation began in this task."""
    part, last, before = TaskContext.get().partitionId(), None, (0, 0, 0, 0)
    for batch in batches:
        conv, ref, size = (batch[c].to_numpy() for c in ("conv_id", "ref", "size"))
        if not len(conv):
            continue
        starts = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
        runs = np.diff(np.append(starts, len(conv)))
        carried = np.where(np.arange(len(conv)) < runs[0], 1, 0) * (conv[0] == last)
        pos = np.arange(1, len(conv) + 1) - np.repeat(starts, runs) + carried * before[0]

        def so_far(values: np.ndarray, earlier: int) -> np.ndarray:
            total = np.cumsum(values)
            return total - np.repeat(total[starts] - values[starts], runs) + carried * earlier

        terms = [ref % p * _powers(b, p, pos) % p for p, b in MODULI]
        sums = [so_far(t, e) % p for t, e, (p, _) in zip(terms, before[2:], MODULI)]
        columns = [np.full(len(conv), part, np.int32), conv, pos, ref, size, so_far(size, before[1]), *sums, *terms]
        last, before = conv[-1], tuple(int(columns[k][-1]) for k in (2, 5, 6, 7))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _SCAN.split(", ")])


def _turn_reference(turns: DataFrame) -> Column:
    """A number for each role and text; another seed is taken if two different turns share one."""
    content = F.struct("role", "text")
    for seed in range(100):
        ref = F.xxhash64(F.lit(seed), "role", "text")
        seen = turns.groupBy(ref.alias("ref")).agg(F.min(content).alias("least"), F.max(content).alias("most"))
        if seen.where("least <> most").isEmpty():
            return ref
    raise ValueError("no seed gives different turns different references")


def _positions(turns: DataFrame) -> DataFrame:
    """Place, size and fingerprint of every turn in its conversation.

    Turns are sorted over all tasks, so a conversation of any length is spread out.  At most
    two conversations of each task go on in another; what came before is added to those.
    """
    start = F.substring("text", 1, 64)
    scanned = (
        turns.withColumns({"ref": _turn_reference(turns), "size": F.length("text").cast("long")})
        .repartitionByRange("conv_id", "turn", "role", start).sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "ref", "size").mapInArrow(_scan, _SCAN).checkpoint()
    )
    ends = scanned.groupBy("conv_id", "part").agg(F.max(F.struct("pos", "chars", "s0", "s1")).alias("end"))
    split = ends.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "end"))).alias("parts")).where("size(parts) > 1")
    earlier = []
    for row in split.collect():
        pos, chars, sums = 0, 0, [0, 0]
        for part, end in row["parts"]:
            shift = [pow(b, pos, p) for p, b in MODULI]
            earlier.append((row["conv_id"], part, pos, chars, *sums, *shift))
            sums = [(s + f * e) % p for s, f, e, (p, _) in zip(sums, shift, end[2:], MODULI)]
            pos, chars = pos + end[0], chars + end[1]
    carried = turns.sparkSession.createDataFrame(
        earlier, "conv_id long, part int, pos0 long, chars0 long, e0 long, e1 long, f0 long, f1 long"
    )
    joined = scanned.join(F.broadcast(carried), ["conv_id", "part"], "left")
    return joined.select(
        "conv_id", (F.col("pos") + F.coalesce("pos0", F.lit(0))).alias("pos"), "ref", "size",
        (F.col("chars") + F.coalesce("chars0", F.lit(0))).alias("chars"),
        *(F.expr(f"(coalesce(e{k}, 0) + coalesce(f{k}, 1) * s{k}) % {p}").alias(f"s{k}") for k, (p, _) in enumerate(MODULI)),
        *(F.expr(f"coalesce(f{k}, 1) * t{k} % {p}").alias(f"t{k}") for k, (p, _) in enumerate(MODULI)),
    )


def _node(s0: str, s1: str) -> Column:
    """Both sums of a fingerprint in one number."""
    return F.expr(f"({s0}) * {1 << 31} + ({s1})")


def _before(k: int, s: str, t: str) -> str:
    return f"({s} - {t} + {MODULI[k][0]}) % {MODULI[k][0]}"


def memberships(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for every beginning of every rebuilt conversation, the empty one included."""
    positions = _positions(turns)
    first = F.struct("pos", "chars", "s0", "s1", "t0", "t1", "ref", "size")
    convs = positions.groupBy("conv_id").agg(
        F.max("pos").alias("n"), F.max("chars").alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("pos") <= longest_head, first))).alias("own"),
    ).withColumns({"base_id": base.cast("long"), "head": F.least(head, F.lit(longest_head)).cast("int")})
    bases = convs.select(F.col("conv_id").alias("base_id"), F.col("own").alias("theirs"))
    zero = "named_struct('pos', 0L, 'chars', 0L, 's0', 0L, 's1', 0L)"
    at = "if({n} > 0, struct({a}[{n} - 1].pos, {a}[{n} - 1].chars, {a}[{n} - 1].s0, {a}[{n} - 1].s1), " + zero + ")"
    linked = (
        convs.join(bases, "base_id", "left")
        .withColumn("taken", F.expr("slice(coalesce(theirs, array()), 1, head)"))
        .withColumns({"left_out": F.expr(at.format(a="own", n="int(least(head, n))")), "b": F.expr(at.format(a="taken", n="size(taken)"))})
        .select(
            "conv_id", "head", "taken", "left_out", "b", (F.size("taken") + F.col("n") - F.col("left_out.pos")).alias("length"),
            (F.col("b.chars") + F.col("total") - F.col("left_out.chars")).alias("all_chars"),
        )
    ).checkpoint()
    root = linked.selectExpr("conv_id", "0L depth", "0L node", "CAST(NULL AS long) parent", "CAST(NULL AS long) ref", "0L size", "0L chars", "length", "all_chars")
    taken = linked.select("conv_id", "length", "all_chars", F.explode("taken").alias("x")).select(
        "conv_id", F.col("x.pos").alias("depth"), _node("x.s0", "x.s1").alias("node"),
        _node(_before(0, "x.s0", "x.t0"), _before(1, "x.s1", "x.t1")).alias("parent"), "x.ref", "x.size", "x.chars", "length", "all_chars",
    )
    # Own turns move back by as many places as the base has turns too few.
    moved = {}
    for k, (p, b) in enumerate(MODULI):
        back = F.array(*(F.lit(pow(b, -gap, p)) for gap in range(longest_head + 1)))[F.col("head") - F.size("taken")]
        moved[f"m{k}"] = (F.col(f"b.s{k}") + (F.col(f"s{k}") - F.col(f"left_out.s{k}") + p) % p * back) % p
        moved[f"u{k}"] = F.col(f"t{k}") * back % p
    own = positions.join(linked, "conv_id").where(F.col("pos") > F.col("head")).withColumns(moved).select(
        "conv_id", (F.col("pos") - F.col("head") + F.size("taken")).alias("depth"), _node("m0", "m1").alias("node"),
        _node(_before(0, "m0", "u0"), _before(1, "m1", "u1")).alias("parent"), "ref", "size",
        (F.col("b.chars") + F.col("chars") - F.col("left_out.chars")).alias("chars"), "length", "all_chars",
    )
    return root.unionByName(taken).unionByName(own)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node as text, comma-joined, as far as they follow each other in a batch."""
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("depth", "node", "conv_id")))
        runs = [(*key, [r[2] for r in run]) for key, run in groupby(rows, key=lambda r: r[:2])]
        yield pa.RecordBatch.from_pydict({
            "depth": [r[0] for r in runs], "node": [r[1] for r in runs], "first": [r[2][0] for r in runs],
            "ids": pa.array([",".join(map(str, r[2])) for r in runs], pa.string()),
        })


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's pieces of text, which arrive in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for depth, node, ids in zip(*(batch[c].to_pylist() for c in ("depth", "node", "ids"))):
            if (depth, node) == key:
                digest.update(b",")
            else:
                done += [(*key, digest.hexdigest())] if key else []
                key, digest = (depth, node), hashlib.sha256()
            digest.update(ids.encode())
        yield _hashes(done)
    yield _hashes([(*key, digest.hexdigest())] if key else [])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    kinds = {"depth": pa.int64(), "node": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=[*kinds])


def prefix_trie(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``turns`` has conv_id, turn, role and text.  A conversation starts with the first ``head``
    turns of conversation ``base`` (both are expressions of conv_id; ``head`` is at most
    ``longest_head``) and goes on with its own turns after its first ``head``.  Turns go by
    number, NULL first, then by role and text.  NULL roles and texts are empty, and turns
    without a conv_id are left out.  An absent base gives no turns.

    Returns conv_id (the least conversation that begins so), depth (turns), parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens (characters saved in the subtree by storing
    shared turns once), and ends_sha256: the hash of the ids of conversations that end here.
    An empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    members = memberships(turns, base, head, longest_head).checkpoint()
    key = ["depth", "node"]
    mixed = F.raise_error(F.lit("different turns have equal fingerprints"))
    nodes = members.groupBy(*key).agg(
        F.min(F.struct("conv_id", "all_chars")).alias("least"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.min(F.col("chars") - F.col("size")).alias("chars_before"), F.min("parent").alias("parent"),
        F.when(F.min("ref") != F.max("ref"), mixed.cast("long")).otherwise(F.min("ref")).alias("ref"),
    ).checkpoint()
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    owned = nodes.groupBy(F.col("least.conv_id").alias("conv_id")).agg(
        F.sum("size").alias("owned_chars"), F.count_if(F.col("n_children") == 0).alias("owned_leaves")
    )
    owners = members.select(*key, "conv_id", "all_chars").join(owned, "conv_id", "left").fillna(0, ["owned_chars", "owned_leaves"])
    sums = owners.groupBy(*key).agg(
        F.sum("all_chars").alias("all_chars"), F.sum("owned_chars").alias("owned_chars"), F.sum("owned_leaves").alias("n_leaves"),
        F.min(F.struct("conv_id", "owned_chars")).alias("least_owned"),
    )
    ended = members.where("depth = length").select(*key, "conv_id")
    pieces = ended.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id").mapInArrow(
        _joined_ids, "depth long, node long, first long, ids string"
    )
    ends = pieces.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(_hashed_ids, "depth long, node long, ends_sha256 string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("least.conv_id").alias("parent_conv_id"))
    # Characters of all members' turns from here on, less those of the distinct turns.
    with_copies = F.col("all_chars") - F.col("n_convs") * F.col("chars_before")
    distinct = F.col("owned_chars") - F.col("least_owned.owned_chars") + F.col("least.all_chars") - F.col("chars_before")
    return nodes.join(sums, key).join(ends, key, "left").join(parents, ["depth", "parent"], "left").select(
        F.col("least.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (with_copies - distinct).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of the ``conversations`` table, in blocks of 100 that share the first one's beginning."""
    head = F.crc32(F.col("conv_id").cast("string")) % 6
    return prefix_trie(table(spark, data_dir, "conversations"), F.col("conv_id") - F.col("conv_id") % 100, head, 5)
