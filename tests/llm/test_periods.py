"""Periodic runs against a direct search at every period. Made-up texts."""

from __future__ import annotations

import random

from marquee.llm.periods import periodic_runs


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i:end + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if len(stretch) >= max(6, 4 * q) and not smaller:
                out.append((i, len(stretch), q))
            i = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[str]:
    words: list[int] = []
    for _ in range(rng.randrange(7)):
        unit = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33]))]
        words += (unit * 8)[:rng.randrange(1, len(unit) * 7 + 1)] if rng.random() < 0.7 else unit
    return [f"é{w}" for w in words]


def test_runs_equal_a_direct_search(spark):
    rng = random.Random(4)
    docs = {i: made_up_words(rng) for i in range(400)}
    docs[400] = ["a", "b", "c", "d"] * 30_000 + ["e"]
    rows = [(i, rng.choice([" ", "\n", "\t  "]).join(w), 0) for i, w in docs.items()] + [(-1, None, 1), (-2, "", 2), (-3, " \n ", 3), (-1, None, 1)]
    out = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(out) == len(rows)
    for r in out:
        words = docs.get(r.doc_id, [])
        want = runs_by_search(words) if r.doc_id != 400 else [(0, 120_000, 4)]
        assert [tuple(x) for x in r.runs] == want
        assert r.n_words == len(words)
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(want, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (tuple(r.strongest) if r.strongest else None) == best


def test_an_empty_table_has_no_runs(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
