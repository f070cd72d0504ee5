"""Name suggestions and style-tag clusters, checked against brute force on small built rows."""

from __future__ import annotations

import random
import re

from marquee.operators.resolve import build_alias_index
from marquee.plans.curation import MIN_SIMILARITY, similar_forms, style_tag_clusters, unmatched_name_suggestions

ALIASES = [(1, "p", "林一,Lin Yi,小林", "solo"), (2, "p", "林一乐队,Band One", None), (3, "p", "Mo Yan,莫言", None),
           (4, "p", "null, ,Kay", None)]


def _form(s):
    return re.sub(r"[\s\W_]+", "", s.lower())


def _grams(form):
    framed = "^" + form + "$"
    return {framed[i:i + 2] for i in range(len(framed) - 1)}


def _edits(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_suggestions_equal_brute_force(spark):
    index = build_alias_index(spark.createDataFrame(ALIASES, "id bigint, platform string, artistname string, "
                                                              "remark string"))
    names = [("lin yi.", 5), ("linyi", 2), ("林一乐", 1), ("mo yan!", 3), ("zzz", 9), ("kay", 1), ("k", 1), ("--", 2)]
    unmatched = spark.createDataFrame(names, "name_key string, rows bigint")
    got = {r.name_key: (r.suggested, r.alias, round(r.similarity, 9), r.edits)
           for r in unmatched_name_suggestions(unmatched, index).collect()}
    want = {}
    idx = [(r.alias, r.canonical) for r in index.collect()]
    for name, _ in names:
        nf = _form(name)
        if not nf:
            continue
        best = None
        for alias, canonical in idx:
            af = _form(alias)
            if not af:
                continue
            g1, g2 = _grams(nf), _grams(af)
            sim = 2.0 * len(g1 & g2) / (len(g1) + len(g2))
            if sim < MIN_SIMILARITY:
                continue
            key = (-sim, _edits(nf, af), canonical, alias)
            if best is None or key < best[0]:
                best = (key, (canonical, alias, round(sim, 9), _edits(nf, af)))
        if best:
            want[name] = best[1]
    assert got == want
    assert got["lin yi."][0] == "林一" and "zzz" not in got


def test_bigram_index_misses_no_similar_pair(spark):
    draw = random.Random(5)
    forms = [sorted({"".join(draw.choices("abc", [6, 2, 1], k=draw.randint(1, 9))) for _ in range(120)}) for _ in range(2)]
    names, aliases = (spark.createDataFrame([(f,) for f in side], "form string") for side in forms)
    for least in (0.3, 0.5, 0.8, 1.0):
        got = {(r.form, r.a_form): r.similarity for r in similar_forms(names, aliases, least).collect()}
        pairs = {(a, b): 2.0 * len(_grams(a) & _grams(b)) / (len(_grams(a)) + len(_grams(b))) for a in forms[0] for b in forms[1]}
        assert got == {pair: value for pair, value in pairs.items() if value >= least}


def test_style_clusters_by_dominant_tag(spark):
    rows = [("A", "流行,摇滚", 1), ("A", "流行", 1), ("A", "Rock / 摇滚", 1), ("B", "民谣", 1), ("B", "民谣、流行", 1),
            ("C", "摇滚,流行", 1), ("C", "流行,摇滚", 1), ("D", None, 1), ("E", "流行", 0)]
    df = spark.createDataFrame(rows, "artist_name string, style_classify string, isdisplay int")
    got = {r.artist_name: (r.cluster, r.share, r.runner_up, r.tagged_rows, r.cluster_size)
           for r in style_tag_clusters(df).collect()}
    # A has 流行 and 摇滚 twice each: the tie goes to the smaller tag, 摇滚 (U+6447 < U+6D41).
    assert got == {
        "A": ("摇滚", 2 / 3, "流行", 3, 2),
        "B": ("民谣", 1.0, "流行", 2, 1),
        "C": ("摇滚", 1.0, "流行", 2, 2),
    }
