"""Written monthly tables: reruns, back-fills beside crawled rows, quarantine and one literal row. Made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import catalog, monthly
from marquee.plans import audits, monitoring
from marquee.plans import tables as jobs
from marquee.sources import warehouse

LINES = "line_id long, folder string, dt string, fetched_at timestamp_ntz, line string"
ALIASES = "id long, platform string, artistname string, remark string"
WHEN = dt.datetime(2017, 3, 2)


def lines_of(spark, *rows):
    return spark.createDataFrame([(i, folder, "20170301", WHEN, text) for i, (folder, text) in enumerate(rows)], LINES)


def stored(spark, out, table, columns="source string"):
    return warehouse.read_table(spark, str(out), table, StructType.fromDDL(columns))


def test_backfill_and_crawl_reruns_keep_each_others_rows(spark, small_tables, tmp_path):
    out = str(tmp_path / "tables")
    crawled = monthly.tv_series(spark, small_tables, out).count()
    filled = monthly.backfill_tv_series(spark, small_tables, out).count()
    assert monthly.backfill_tv_series(spark, small_tables, out).count() == filled > 0
    assert monthly.tv_series(spark, small_tables, out).count() == crawled
    whole = stored(spark, out, "tv_series").groupBy("source").count()
    assert {r["source"]: r["count"] for r in whole.collect()} == {"crawl": crawled, "database": filled}
    bad = audits.crawl_intake(catalog.crawl(spark, small_tables)).where("folder = 'tv' and status = 'bad_json'").count()
    assert stored(spark, out, "tv_series_quarantine", "line string").where("line is not null").count() == bad


def test_intake_quarantines_bad_lines_with_their_text(spark, small_tables, tmp_path):
    got = monthly.crawl_intake(spark, small_tables, str(tmp_path))
    assert got.columns == ["line_id", "folder", "dt", "status", "site", "routed"]
    bad = stored(spark, tmp_path, "quarantine", "line string")
    assert bad.count() == got.where("status = 'bad_json'").count() > 0
    assert bad.where("line is null").count() == 0


def test_episodes_take_a_run_date(spark, small_tables):
    got = monthly.episodes(spark, small_tables, run_date="2017-03-05")
    assert [r.dt for r in got.select("dt").distinct().collect()] == ["20170304"]


def test_forum_names_resolve_and_microblogs_are_always_shown(spark):
    lines = lines_of(spark, ("weibotieba", '{"site_name":"baidu_tieba","artist_name":["Aa吧"]}'),
                     ("weibotieba", '{"site_name":"stars_weibo","stars_name":["Aa吧"]}'),
                     ("weibotieba", '{"site_name":"baidu_tieba","artist_name":["other"]}'))
    forums = spark.createDataFrame([(1, None, "Aa,aa吧", "note")], ALIASES)
    got = {r.line_id: (r.artist_name, r.isdisplay, r.artist_note) for r in jobs.social_accounts(lines, forums).collect()}
    assert got == {0: ("Aa", 1, "note"), 1: ("Aa吧", 1, None), 2: ("other", 0, None)}


def test_count_fields_add_up_to_the_lines(spark):
    site = next(iter(jobs.specs.SONGS.routes))
    text = [f'{{"site_name":"{site}","play_counts":{v}}}' for v in ('["1,234"]', '["3万"]', '[""]', '["many"]')]
    lines = lines_of(spark, *[("gequ", t) for t in text], ("gequ", f'{{"site_name":"{site}"}}'), ("gequ", "{broken"))
    got = audits.count_parse_audit(lines).collect()
    assert [(r.field, r.absent, r.blank, r.parsed, r.failed) for r in got] == [("play_counts", 1, 1, 2, 1)]


@pytest.mark.parametrize("share, want", [(0.5, {"a": 3}), (0.2, {"a": 3, "b": 1, "c": 1})])
def test_frequent_names_hold_their_share(spark, share, want):
    names = spark.createDataFrame([(n,) for n in "aaabc"], "name_key string")
    assert {r.name_key: r.approx_count for r in monitoring.heavy_hitters(names, share).collect()} == want
