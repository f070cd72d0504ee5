"""Reports over the monthly tables against values worked out by hand, with ties, nulls and repeated rows. Made-up rows."""

from __future__ import annotations

import datetime as dt

from marquee.plans import reports

JAN, FEB, MAR = "20170101", "20170201", "20170301"


def rows_of(df):
    """The rows as tuples; a row that comes twice fails the test."""
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def songs(spark):
    return spark.createDataFrame([
        ("Ann", JAN, "qq", "s", 5, 10, 1), ("Ann", JAN, "qq", "s", 5, 10, 1), ("Ann", JAN, "xiami", "s", 7, None, 1), ("Ann", JAN, "qq", "t", 12, 30, 1),
        ("Ann", JAN, "qq", None, 99, 5, 1), ("Ann", FEB, "qq", "u", None, None, 1), ("zed", JAN, "qq", "s", 1000, 1000, 0), ("Zed", FEB, "xiami", "s", 1, 1, 0),
    ], "artist_name string, dt string, product string, song_name string, play_counts long, fans_counts long, isdisplay int")


def test_plays_and_top_songs_of_listed_artists(spark):
    assert rows_of(reports.artist_cross_site_plays(songs(spark))) == {
        ("Ann", JAN, "qq", 121, 30, 4), ("Ann", JAN, "xiami", 7, None, 1), ("Ann", FEB, "qq", None, None, 1)}
    # Both songs have 12 plays: the repeated row of one site counts once.
    assert rows_of(reports.top_songs_per_artist(songs(spark))) == {(JAN, "Ann", 1, "s", 12), (JAN, "Ann", 2, "t", 12), (FEB, "Ann", 1, "u", 0)}
    assert rows_of(reports.top_songs_per_artist(songs(spark), 1)) == {(JAN, "Ann", 1, "s", 12), (FEB, "Ann", 1, "u", 0)}


def test_unmatched_names_ignore_case(spark):
    more = songs(spark).selectExpr("if(song_name is null, null, artist_name) artist_name", "dt", "product", "0 isdisplay").where("artist_name is null")
    assert rows_of(reports.unmatched_artist_names(songs(spark), more)) == {("zed", 2, 2, JAN, FEB)}


def test_fans_growth_skips_months_without_fans(spark):
    profiles = spark.createDataFrame([
        ("Ann", "qq", JAN, 10, 1), ("Ann", "qq", JAN, 8, 1), ("Ann", "qq", FEB, None, 1), ("Ann", "qq", MAR, 7, 1), ("Ann", "xiami", MAR, 1, 1), ("Bob", "qq", JAN, 5, 0),
    ], "artist_name string, product string, dt string, fans_counts long, isdisplay int")
    assert rows_of(reports.artist_fans_growth(profiles)) == {
        ("Ann", "qq", JAN, 10, None, None, None), ("Ann", "qq", MAR, 7, JAN, 10, -3), ("Ann", "xiami", MAR, 1, None, None, None)}


def test_fan_ranking_adds_both_networks(spark):
    social = spark.createDataFrame([
        (JAN, "b", "weibo", 5, 1), (JAN, "b", "weibo", 3, 1), (JAN, "b", "tieba", 2, 1), (JAN, "a", "tieba", 7, 1), (JAN, "c", "weibo", None, 1), (JAN, "d", "weibo", 99, 0),
        (FEB, "b", "weibo", 0, 1)], "dt string, artist_name string, product string, fans_counts long, isdisplay int")
    assert rows_of(reports.social_fan_ranking(social)) == {(JAN, 1, "a", None, 7, 7), (JAN, 2, "b", 5, 2, 7), (FEB, 1, "b", 0, None, 0)}


def test_films_match_across_sites_but_for_case_and_spaces(spark):
    films = spark.createDataFrame([
        (JAN, "The Film", "p", 10, 8.0), (JAN, "the　film", "p", 30, None), (JAN, "THEFILM", "q", None, 9.0), (JAN, "The Film!", "q", None, None), (JAN, None, "p", 1, 1.0),
    ], "dt string, movie_name string, product string, play_counts long, score_level double")
    assert rows_of(reports.film_site_coverage(films)) == {(JAN, "thefilm", 2, 9.0, 30, 3), (JAN, "thefilm!", 1, None, None, 1)}


def test_series_progress_takes_the_latest_month(spark):
    series = spark.createDataFrame([
        ("p", "s", JAN, 40, 40), ("p", "s", FEB, 40, None), ("p", "s", FEB, None, 12), ("q", "s", JAN, 10, 10), ("p", "t", FEB, None, 3), ("p", None, FEB, 1, 1),
    ], "product string, tv_name string, dt string, tv_counts long, update_counts long")
    assert rows_of(reports.series_episode_progress(series)) == {("p", "s", FEB, 40, 12, False), ("q", "s", JAN, 10, 10, True), ("p", "t", FEB, None, 3, None)}


def test_box_office_ranks_and_growth(spark):
    box = spark.createDataFrame([
        (JAN, "b", 50, 5), (JAN, "b", 50, 5), (JAN, "a", 50, None), (JAN, "c", 90, 1), (JAN, "d", None, 9), (JAN, None, 99, 9), (MAR, "b", 40, 2),
    ], "dt string, mv_title string, total_piaofang long, today_piaofang long")
    assert rows_of(reports.box_office_leaders(box, 2)) == {(JAN, 1, "c", 90, 1), (JAN, 2, "a", 50, None), (MAR, 1, "b", 40, 2)}
    assert rows_of(reports.box_office_daily_growth(box)) == {
        ("a", JAN, 50, None, None, None), ("b", JAN, 50, None, None, None), ("c", JAN, 90, None, None, None), ("b", MAR, 40, JAN, 50, -10)}


def test_concerts_per_city_and_month(spark):
    concerts = spark.createDataFrame([
        ("X", "2017-03-05,2017-04-01", "yongle", "Ann"), ("X", "on 2017-03-09", "yongledamai", "Ann"), ("X", "soon", "damai", None), (None, None, "damai", "Bob"),
    ], "ship_city string, concert_time string, product string, performer string")
    assert rows_of(reports.concert_calendar(concerts)) == {("X", "2017-03", 2, 1, 1), ("X", None, 1, 0, 0), (None, None, 1, 0, 1)}


def test_episodes_per_show_and_day(spark):
    best = spark.createDataFrame([
        ("s", "2017-03-05", "p", 3), ("s", "2017-03-05 20:00", "q", None), ("s", "2017-02-30", "p", 1), ("s", "at 2017-03-05", "p", 1), (None, "2017-03-05", "p", 1),
        ("S", "2017-03-05", "p", None)], "show_name string, publish_time string, product string, sp_plays long")
    day = dt.date(2017, 3, 5)
    assert rows_of(reports.episode_air_calendar(best)) == {("s", day, 2, 3, 2), ("S", day, 1, None, 1)}


def test_an_overview_has_names_that_only_the_index_knows_if_they_are_listed(spark):
    sums = songs(spark)
    albums = spark.createDataFrame([("Ann", FEB, "x", 1), ("Ann", FEB, "x", 1), ("Ann", FEB, "y", 1)], "artist_name string, dt string, album_name string, isdisplay int")
    social = spark.createDataFrame([("Fan", JAN, 4, 1)], "artist_name string, dt string, fans_counts long, isdisplay int")
    index = spark.createDataFrame([("Fan", MAR, [1, 2]), ("Listed", MAR, [1]), ("Listed", MAR, [1]), ("Other", MAR, [1])],
                                  "artist_title string, event_day string, zhishu_time array<int>")
    names = spark.createDataFrame([("Listed",), ("Listed",), ("Ann",)], "canonical string")
    assert rows_of(reports.artist_overview(sums, albums, sums.limit(0), social, index, names)) == {
        ("Ann", JAN, 128, None, None, None, None), ("Ann", FEB, None, 2, None, None, None), ("Fan", JAN, None, None, None, 4, None),
        ("Fan", MAR, None, None, None, None, 2), ("Listed", MAR, None, None, None, None, 2)}


def test_videos_gained_by_tags(spark):
    videos = spark.createDataFrame([
        ("bilibili", "Ann", "up", 5, 1), ("bilibili", "Ann", "Ann", None, 1), ("bilibili", "Ann", None, 1, 1), ("qq", "Ann", "up", 5, 1), ("acfun", "Bob", "up", 5, 0),
    ], "product string, artist_name string, input_artist_name string, play_counts long, isdisplay int")
    assert rows_of(reports.tag_attributed_videos(videos)) == {("bilibili", "Ann", 3, 2, 6)}
