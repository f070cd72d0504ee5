"""The monthly run writes every table from one parse; its counts equal each job run alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee import catalog
from marquee.plans import batch
from marquee.plans import tables as jobs


def test_month_run_counts_equal_single_jobs(spark, odd_tables):
    got = {(r.job, r.dt, r.product): r.rows for r in catalog.crawl_month_run(spark, odd_tables).collect()}
    lines = catalog.crawl(spark, odd_tables)
    aliases, forum = catalog.artist_alias(spark, odd_tables), catalog.forum_alias(spark, odd_tables)
    singles = {
        "songs": jobs.songs(lines, aliases), "artist_profiles": jobs.artist_profiles(lines, aliases),
        "albums": jobs.albums(lines, aliases), "music_videos": jobs.music_videos(lines, aliases),
        "movies": jobs.movies(lines), "tv_series": jobs.tv_series(lines), "variety_shows": jobs.variety_shows(lines),
        "episodes": jobs.episodes(lines), "best_episodes": jobs.best_episodes(lines), "concerts": jobs.concerts(lines),
        "box_office": jobs.box_office(lines), "social_accounts": jobs.social_accounts(lines, forum),
    }
    want = {}
    for name, df in singles.items():
        for r in df.groupBy("dt", "product").count().collect():
            want[(name, r.dt, r.product)] = r["count"]
    for r in jobs.popularity_index(lines).groupBy("event_day").count().collect():
        want[("popularity_index", r.event_day, None)] = r["count"]
    assert got == want
    assert any(k[0] == "popularity_index" for k in got)


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reading_some_columns_cleans_only_what_they_need(spark, small_tables):
    rows = catalog._monthly_rows(spark, small_tables, ["best_episodes", "music_videos"])
    assert "barrage_counts" in plan_of(rows["best_episodes"])
    assert "barrage_counts" not in plan_of(rows["best_episodes"].select("show_name", "host", "guest", "product", "dt"))
    assert "min_by" not in plan_of(rows["best_episodes"].select("show_name", "host", "guest", "product", "dt"))
    assert "introduce" in plan_of(rows["music_videos"])
    assert "introduce" not in plan_of(rows["music_videos"].select("artist_name", "mv_name", "isdisplay", "product", "dt"))


def test_months_of_the_shared_parse_lie_apart(spark, small_tables, tmp_path):
    crawl = catalog.crawl(spark, small_tables)
    parsed = batch.shared_parse(crawl, ["gequ"], str(tmp_path / "parsed"), by=("folder", "dt"))
    months = {r.dt for r in crawl.where("folder = 'gequ'").select("dt").distinct().collect()}
    assert {p.name for p in (tmp_path / "parsed" / "folder=gequ").iterdir()} == {f"dt={m}" for m in months}
    assert parsed.count() == crawl.count()
