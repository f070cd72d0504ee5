"""Database back-fills: only routed sites, the crawl table's schema, type rules and fallbacks."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee import catalog
from marquee.plans import backfill
from marquee.plans import tables as jobs

SERIES = ("id bigint, site_id string, tv_title string, tv_series string, first_play_time string, score string, "
          "masterstar string, director string, tv_type string, tv_tag string, region string, play_amount string, "
          "introduce string, screenwriter string, language string")


def test_series_backfill_rules(spark):
    rows = [
        (1, "1", "剧A", "40", "2017-03-01", "8.5", "甲,乙", "丙", "", "爱情", "大陆", "1,234万", "x", "丁", "汉语"),
        (2, "2", "剧B", "", "null", "null", None, None, "null", "悬疑", None, "3亿", "", None, None),
        (3, "2", "剧C", None, None, None, None, None, None, "古装", None, "", None, None, None),
        (4, "9", "剧D", "1", None, None, None, None, "剧情", "x", None, "1", None, None, None),
        (5, "1", "剧E", None, None, None, None, None, "剧情", "都市", None, "abc", None, None, None),
    ]
    out = {r.tv_name: r for r in backfill.backfill_tv_series(spark.createDataFrame(rows, SERIES), "20170301").collect()}
    assert sorted(out) == ["剧A", "剧B", "剧C", "剧E"]
    a, b, c, e = out["剧A"], out["剧B"], out["剧C"], out["剧E"]
    assert (a.site_name, a.product, a.dt) == ("aiqiyi_tv", "aiqiyi", "20170301")
    assert (b.site_name, b.product) == ("tencent_tv", "qq")
    assert (a.play_counts, b.play_counts, c.play_counts, e.play_counts) == (12340000, 300000000, None, None)
    assert (a.style_classify, b.style_classify, c.style_classify, e.style_classify) == ("爱情", "悬疑", "古装", "剧情")
    assert (a.score_level, b.score_level, a.tv_counts, b.tv_counts) == (8.5, None, 40, None)
    assert b.firstplay_time is None and b.introduce is None


def test_backfills_union_with_crawl_tables(spark, small_tables):
    lines = catalog.crawl(spark, small_tables)
    pairs = [
        (jobs.tv_series(lines), catalog.backfill_tv_series(spark, small_tables)),
        (jobs.movies(lines), catalog.backfill_movies(spark, small_tables)),
        (jobs.variety_shows(lines), catalog.backfill_variety_shows(spark, small_tables)),
        (jobs.concerts(lines), catalog.backfill_concerts(spark, small_tables)),
    ]
    for crawled, filled in pairs:
        crawled = crawled.drop("line_id")
        assert [(f.name, f.dataType) for f in filled.schema.fields] == \
               [(f.name, f.dataType) for f in crawled.schema.fields]
        both = crawled.unionByName(filled)
        assert both.count() == crawled.count() + filled.count()


def test_backfill_keeps_only_routed_site_ids(spark, small_tables):
    legacy = spark.read.parquet(f"{small_tables}/legacy_concerts.parquet")
    want = legacy.where(F.col("site_id").isin("4", "5")).count()
    got = catalog.backfill_concerts(spark, small_tables)
    assert got.count() == want
    assert {r.product for r in got.select("product").distinct().collect()} <= {"yongle", "damai"}
