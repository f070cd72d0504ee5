"""Name decisions merged into the alias table, against resolving every row under both tables. Made-up decisions."""

from __future__ import annotations

import datetime as dt

from marquee import catalog
from marquee.operators.resolve import build_alias_index
from marquee.plans import tables as jobs
from marquee.plans.alias_decisions import accepted_aliases, extended_aliases

ALIASES = "id long, platform string, artistname string, remark string"
DECISIONS = "decision_id long, name string, artist string, decision string, decided_at timestamp_ntz"


def test_the_latest_decision_counts(spark):
    aliases = spark.createDataFrame([(5, None, "Ann,a1", "note"), (9, None, "Bob,ann2", None)], ALIASES)
    at = lambda hour: dt.datetime(2017, 4, 1, hour)
    decisions = spark.createDataFrame([
        (1, " New ", "ANN ", " Accept", at(1)), (2, "later", "ann", "accept", at(1)), (3, "Later", "ann", "reject", at(2)),
        (4, "tie", "ann", "reject", at(3)), (5, "tie", "a1", "accept", at(3)), (6, "old", "bob", "accept", None), (7, "old", "ann", "accept", at(1)),
        (8, "a1", "bob", "accept", at(1)), (9, "x,y", "bob", "accept", at(1)), (10, "null", "bob", "accept", at(1)), (11, None, "bob", "accept", at(1)),
        (12, "who", "nobody", "accept", at(1)), (13, "none", None, "accept", at(1)), (14, "blank", "bob", None, at(1))], DECISIONS)
    found = accepted_aliases(decisions, build_alias_index(aliases))
    assert {tuple(r) for r in found.collect()} == {("new", "Ann", "note", -1), ("tie", "Ann", "note", -5), ("old", "Ann", "note", -7)}
    extended = build_alias_index(extended_aliases(aliases, found))
    index = {r.alias: (r.canonical, r.artist_note) for r in extended.collect()}
    assert index == {"ann": ("Ann", "note"), "a1": ("Ann", "note"), "bob": ("Bob", None), "ann2": ("Bob", None)} | dict.fromkeys(
        ["new", "tie", "old"], ("Ann", "note"))
    assert accepted_aliases(decisions, extended).count() == 0


def test_newly_resolved_rows_equal_two_full_runs(spark, odd_tables, tmp_path):
    out = str(tmp_path / "aliases")
    got = {tuple(r) for r in catalog.alias_curation_apply(spark, odd_tables, out).collect()}
    lines, before, after = catalog.crawl(spark, odd_tables), catalog.artist_alias(spark, odd_tables), spark.read.parquet(out)
    assert after.columns == before.columns and after.count() > before.count()
    want = set()
    for job in (jobs.songs, jobs.artist_profiles, jobs.albums, jobs.music_videos):
        old = {r.line_id: r.artist_name for r in job(lines, before).where("isdisplay = 0").collect()}
        want |= {(r.line_id, job.__name__, r.product, r.dt, old[r.line_id], r.artist_name)
                 for r in job(lines, after).where("isdisplay = 1").collect() if r.line_id in old}
    assert got == want and len({r[1] for r in got}) > 1
