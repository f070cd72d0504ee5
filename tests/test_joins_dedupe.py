"""Alias resolution (exact, forum, tag containment, case-sensitive rename) and survivor choice."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.dedupe import distinct_records, keep_most_complete, merge_vendor_listings
from marquee.operators.resolve import (
    attribute_by_tags,
    build_alias_index,
    contained_alias_winners,
    exact_alias_map,
    recanonicalize,
    resolve_artists,
)

ALIAS_SCHEMA = "id bigint, platform string, artistname string, remark string"


def aliases(spark):
    # Made-up alias rows, with the odd entries the alias table carries: outer spaces, an empty
    # entry, the text null, a trailing comma and an alias claimed by two rows.
    return spark.createDataFrame(
        [(1, "p", "林一,Lin,小林", "solo"), (2, "p", "林一乐队,Band", None),
         (5, None, " Kay , ,null,Shared,", ""), (7, "p", "Mo,shared", "duo")],
        ALIAS_SCHEMA,
    )


def test_alias_index_trims_skips_and_highest_id_wins(spark):
    idx = {r.alias: (r.canonical, r.artist_note) for r in build_alias_index(aliases(spark)).collect()}
    assert idx["lin"] == ("林一", "solo")
    assert idx["林一"] == ("林一", "solo")
    assert idx["kay"] == ("Kay", "")
    assert idx["shared"] == ("Mo", "duo")
    assert "null" not in idx and "" not in idx


def test_exact_resolution_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, "LIN"), (2, "Nobody"), (3, "Lin,Band"), (4, None)], "k int, artist_name string")
    out = resolve_artists(rows, build_alias_index(aliases(spark))).orderBy("k").collect()
    assert [(r.artist_name, r.isdisplay, r.artist_note) for r in out] == [
        ("林一", 1, "solo"), ("Nobody", 0, None), ("Lin,Band", 0, None), (None, 0, None)]


def test_forum_index_matches_only_forum_names(spark):
    rows = spark.createDataFrame([(1, "小林"), (2, "林一")], "k int, artist_name string")
    idx = build_alias_index(aliases(spark), include_canonical=False)
    out = resolve_artists(rows, idx).orderBy("k").collect()
    assert [(r.artist_name, r.isdisplay, r.artist_note) for r in out] == [("林一", 1, "solo"), ("林一", 0, None)]


def test_tag_attribution_longest_alias_then_exact_flag(spark):
    rows = spark.createDataFrame(
        [(1, "x", "音乐,林一乐队", True), (2, "Lin", "音乐", True), (3, "LIN", "林一", False), (4, "Zed", None, True)],
        "k int, artist_name string, tags string, by_tags boolean",
    )
    out = attribute_by_tags(rows, build_alias_index(aliases(spark)), F.col("tags"), F.col("by_tags")).orderBy("k")
    got = [(r.artist_name, r.isdisplay, r.artist_note) for r in out.collect()]
    assert got == [("林一乐队", 1, None), ("Lin", 1, "solo"), ("林一", 1, "solo"), ("Zed", 0, None)]


def test_prefix_candidates_equal_plain_containment(spark):
    idx = build_alias_index(aliases(spark))
    tags = spark.createDataFrame([("音乐,林一乐队",), ("band lin",), ("mo",), ("小林kay",), ("",)], "tags string")
    fast = {r.tags: r.tag_artist for r in contained_alias_winners(tags, idx).collect()}
    # Brute force: every alias tested against every tag string, longest then smallest alias wins.
    pairs = [(t.tags, a.alias, a.canonical) for t in tags.collect() for a in idx.collect() if a.alias in t.tags]
    slow = {}
    for t, a, c in sorted(pairs, key=lambda p: (p[0], -len(p[1]), p[1])):
        slow.setdefault(t, c)
    assert fast == slow


def test_recanonicalize_is_case_sensitive(spark):
    rows = spark.createDataFrame([("Lin",), ("LIN",), ("shared",)], "artist_name string")
    out = recanonicalize(rows, exact_alias_map(aliases(spark))).collect()
    assert sorted(r.artist_name for r in out) == sorted(["林一", "LIN", "Mo"])


def test_distinct_after_cleaning(spark):
    rows = spark.createDataFrame([("a", 10000), ("a", 10000), ("b", None), ("b", None)], "t string, n bigint")
    assert distinct_records(rows).count() == 2


EP = "dt string, site_name string, show_name string, host string, guest string, comment_counts bigint, " \
     "fav_counts bigint, step_counts bigint, tag string"


def test_most_complete_record_and_ties(spark):
    rows = spark.createDataFrame(
        [("m", "s", "show", "h", None, 5, None, 1, "first"), ("m", "s", "show", "h", None, 2, 2, 1, "second"),
         ("m", "s", "x", None, None, 1, 1, 1, "b"), ("m", "s", "x", None, None, 1, 1, 1, "a"),
         ("m", "s", "x", None, None, 3, None, None, None)],
        EP,
    )
    keys = ["dt", "site_name", "show_name", "host", "guest"]
    out = keep_most_complete(rows, keys, ["comment_counts", "fav_counts", "step_counts"])
    got = {r.show_name: (r.tag, r.fav_counts) for r in out.collect()}
    assert got == {"show": ("first", None), "x": ("a", 1)}
    again = keep_most_complete(rows.repartition(7), keys, ["comment_counts", "fav_counts", "step_counts"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


CONCERT = "dt string, performer string, concert_time string, site_name string, concert_place string, product string"


def test_vendor_merge(spark):
    rows = spark.createDataFrame(
        [("m", "A", "t1", "yongle_concert", "x", "yongle"), ("m", "A", "t1", "damai_concert", "y", "damai"),
         ("m", "B", "t1", "yongle_concert", "q", "yongle"), ("m", "B", "t1", "yongle_concert", "p", "yongle"),
         ("m", "C", "t1", "damai_concert", "z", "damai"), ("m", "C", "t1", "damai_concert", "w", "damai"),
         ("m", None, "t1", "damai_concert", "n", "damai"), ("m", None, "t1", "damai_concert", "n", "damai")],
        CONCERT,
    )
    out = merge_vendor_listings(rows, ["dt", "performer", "concert_time"], preferred="damai_concert")
    got = sorted((r.performer or "", r.site_name, r.concert_place, r.product) for r in out.collect())
    assert got == [("", "damai_concert", "n", "damai"), ("A", "yongle_damai", "y", "yongledamai"),
                   ("B", "yongle_concert", "p", "yongle"), ("C", "damai_concert", "w", "damai")]
