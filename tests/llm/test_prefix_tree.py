"""The prefix tree and subtree totals against direct walks. Made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from marquee.llm.prefix_tree import prefix_tree, subtree_totals


def tree_by_walk(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(path))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                 sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_equals_a_direct_walk(spark):
    rng = random.Random(2)
    talks = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.randrange(5))] for c in range(40)}
    talks[41] = [("u", "é")] * 9
    talks |= {c: talks[41] for c in range(600, 640)}
    rows = [(c, None if i == 0 else i, r or None, t or None, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == tree_by_walk(talks)


def test_totals_of_long_chains_and_wide_nodes(spark):
    rng = random.Random(1)
    parent = {0: None} | {i: i - 1 for i in range(1, 60)} | {i: rng.randrange(i) for i in range(60, 120)} | {i: 7 for i in range(120, 400)}
    rows = [(str(n), None if p is None else str(p), n, 1) for n, p in parent.items()]
    got = subtree_totals(spark.createDataFrame(rows, "node string, parent string, value long, size long"), ["value", "size"])
    want = {n: [n, 1] for n in parent}
    for n in sorted(parent, reverse=True):
        if parent[n] is not None:
            want[parent[n]] = [a + b for a, b in zip(want[parent[n]], want[n])]
    assert {int(r.node): [r.value, r.size] for r in got.collect()} == want


def test_an_empty_table_has_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
