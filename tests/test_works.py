"""Works, partners and events of artists, and merged film records, against values worked out by hand. Made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from marquee.operators.graph import influence
from marquee.plans import works

INDEX = [("ann", "Ann", None, 1), ("an n", "Other", None, 0), ("a.", "Ann", None, 1), ("bo b", "Bob", None, 2), ("cy", "Cy", None, 3)]


def index_of(spark):
    return spark.createDataFrame(INDEX, "alias string, canonical string, artist_note string, id long")


def table(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))


def empty_tables(spark):
    return {job: table(spark, f"{title} {' '.join(roles)} product dt", []) for job, (title, roles) in works.LISTED_TABLES.items()} | {
        job: table(spark, f"{title} artist_name product dt", []).selectExpr("*", "1 isdisplay") for job, (title, _) in works.NAMED_TABLES.items()}


def test_an_artist_counts_once_per_row_and_role(spark):
    films = table(spark, "movie_name primary_stars director product dt", [
        ("M", "ANN,a.,Bo　b", "x", "p", "20170101"), ("M", "ANN,a.,Bo　b", "x", "p", "20170101"), ("M", "cy, ann", "Ann", "q", "20170301"),
        (None, "Ann", None, "p", "20170101"), ("m", None, "nobody,", "p", "20170101")])
    songs = table(spark, "song_name artist_name product dt", [("S", "Ann", "p", "20170201"), ("S", "Zed", "p", "20170201")]).selectExpr(
        "*", "int(artist_name = 'Ann') isdisplay")
    got = works.artist_works(empty_tables(spark) | {"movies": films, "songs": songs}, index_of(spark)).collect()
    assert {tuple(r) for r in got} == {
        ("Ann", "movies", "primary_stars", "M", 3, 2, "20170101", "20170301"), ("Bob", "movies", "primary_stars", "M", 2, 1, "20170101", "20170101"),
        ("Cy", "movies", "primary_stars", "M", 1, 1, "20170301", "20170301"), ("Ann", "movies", "director", "M", 1, 1, "20170301", "20170301"),
        ("Ann", "songs", "artist_name", "S", 1, 1, "20170201", "20170201")}


def test_links_count_different_works(spark):
    films = table(spark, "movie_name primary_stars product", [("M", "ann,bob", "p"), ("M", "ann,bob", "q"), ("M", "Bob,Ann,a.", "q"), ("N", "ann,cy", "p"),
                                                             (None, "bob,cy", "p"), ("O", "ann", "p")])
    series = table(spark, "tv_name primary_stars", [("M", "bob,ann")])
    got = works.shared_works(empty_tables(spark) | {"movies": films, "tv_series": series}, index_of(spark)).collect()
    assert {tuple(r) for r in got} == {("Ann", "Bob", 2), ("Bob", "Ann", 2), ("Ann", "Cy", 1), ("Cy", "Ann", 1)}


def test_influence_equals_a_direct_solution(spark):
    rng, n = random.Random(3), 30
    w = np.zeros((n, n))
    for a in range(1, n):
        for b in {rng.randrange(a) if a > 8 else a // 2 * 2 + (a + 1) % 2 for _ in range(2)}:
            w[a, b] = w[b, a] = rng.randrange(1, 50)
    rows = [(f"n{a}", f"n{b}", int(w[a, b])) for a in range(n) for b in range(n) if w[a, b]]
    linked = sorted({int(a[1:]) for a, _, _ in rows})
    w = w[np.ix_(linked, linked)]
    want = np.linalg.solve(np.eye(len(linked)) - 0.85 * w / w.sum(axis=0), np.full(len(linked), 0.15 / len(linked)))
    got = {int(r.node[1:]): r for r in influence(spark.createDataFrame(rows, "src string, dst string, weight long")).collect()}
    assert sorted(got) == linked and abs(sum(r.score for r in got.values()) - 1) < 0.001
    for i, node in enumerate(linked):
        assert abs(got[node].score / want[i] - 1) < 0.001
        assert (got[node].partners, got[node].shared) == ((w[i] > 0).sum(), w[i].sum())


def test_lift_skips_missing_days_and_zero_bases(spark):
    day = lambda d: dt.date(2017, 3, d)
    concerts = table(spark, "concert_title performer concert_time", [
        ("T", "ann", "at 2017-02-30 or 2017-03-10"), ("T", "ann", "2017-03-10"), ("U", "a.", "2017-03-10"), (None, "ann", "2017-03-10"),
        ("V", "bob", "2017-03-10"), ("V", "cy", "soon"), ("W", "cy", "2017-03-10")])
    films = table(spark, "movie_name primary_stars publish_time", [("F", "ann", "2017-03-20 (film)"), ("F", "bob", "on 2017-03-10")])
    daily = spark.createDataFrame(
        [("s", "ANN", day(2), 999), ("s", "ANN", day(3), 10), ("s", "a.", day(3), 20), ("s", "ann", day(9), 40), ("s", "ann", day(8), None),
         ("s", "ann", day(10), 60), ("s", "ann", day(16), 30), ("s", "ann", day(17), 999), ("s", "Bo b", day(9), 0), ("s", "bo B", day(10), 5),
         ("s", "cy", day(12), 5)], "site_id string, artist string, day date, total long")
    got = {tuple(r) for r in works.event_index_lift(concerts, films, daily, index_of(spark)).collect()}
    assert got == {("s", "Ann", "concert", day(10), 2, 30.0, 45.0, 0.5), ("s", "Ann", "film", day(20), 1, (30 + 999) / 2, None, None),
                   ("s", "Bob", "concert", day(10), 1, 0.0, 5.0, None), ("s", "Cy", "concert", day(10), 1, None, 5.0, None)}


def test_film_records_merge_value_by_value(spark):
    film = "movie_name string, director string, publish_time string, primary_stars string, product string, play_counts long, score_level double"
    films = spark.createDataFrame([
        ("The Film", "b", "2017年3月5日", "Ann, Bob", "p", 10, 8.0), ("the film", "a", "2017.03.06", "Bob,,Cy", "p", 30, 6.0),
        ("The Film", None, "in 2016", None, "q", 5, None), ("the  film", None, "2017-13-01", None, "q", None, 1.0),
        (None, "x", None, None, "p", 1, 1.0), (" ", "x", None, None, "p", 1, 1.0), ("Lone", None, None, None, "p", None, None)], film)
    filled = spark.createDataFrame([("the film", "a", "20170307x", None, "p", 40, None), ("THE FILM", "b", None, None, "p", None, None)], film)
    sold = spark.createDataFrame([("thefilm", None, "20170304", "ann", "r", 4.5, 7), ("thefilm", None, None, "", "r", None, 9)],
                                 "mv_title string, director string, first_play_time string, masterstar string, product string, score_level double, total_piaofang long")
    got = {r.title_key: tuple(r)[1:] for r in works.film_master_records(works.film_sources(films, filled, sold)).collect()}
    assert got == {"thefilm": ("The Film", "a", dt.date(2017, 3, 4), ["Ann", "Bob", "Cy", "ann"], 3, 45, (7.0 + 1.0 + 4.5) / 3, 9),
                   "lone": ("Lone", None, None, [], 1, None, None, None)}


def test_a_day_is_one_concert_however_often_it_is_listed(spark):
    rows = table(spark, "performer concert_time ship_city concert_price", [
        ("ann,cy", "2017-03-10 or 2017-03-11", "X, Y ,", "180/ 280 ,VIP"), ("A.", "on 2017-03-10", "X", "80,9.5"), ("ann", "2017-03-12", None, None),
        ("ann", "2017-03-13", "", "400"), ("ann", "2017-03-13", "", "400"), ("bob", "soon", "Z", "1"), ("nobody", "2017-03-10", "Z", "1"),
        (None, "2017-03-10", "Z", "1"), ("bo b", "2017-02-30,2017-03-01", " ", "free")])
    got = {tuple(r) for r in works.artist_concert_value(works.concert_days(rows, index_of(spark))).collect()}
    day = lambda d: dt.date(2017, 3, d)
    assert got == {("Ann", 3, 2, 2, day(10), day(13), (80 + 400) / 2, (280 + 400) / 2), ("Cy", 1, 1, 2, day(10), day(10), 180.0, 280.0),
                   ("Bob", 1, 0, 0, day(1), day(1), None, None)}


def changes_one_by_one(rows):
    """The change feed by walking every work through its site's months."""
    strip = lambda text: (text or "").strip(", ") or None
    months, plays = {}, {}
    for job, product, artist, title, month, n in rows:
        months.setdefault((job, product), set()).add(month)
        if strip(title):
            plays.setdefault((job, product, strip(artist), strip(title)), {}).setdefault(month, []).append(n)
    for work, by_month in plays.items():
        seen = there = False
        last = None
        for month in sorted(months[work[:2]]):
            if month in by_month:
                top = max((n for n in by_month[month] if n is not None), default=None)
                gained = None if top is None or last is None else top - last
                yield (*work, month, "kept" if there else "back" if seen else "new", top, gained)
                last, seen, there = last if top is None else top, True, True
            elif there:
                yield (*work, month, "gone", None, None)
                there = False


def test_the_change_feed_equals_a_walk_through_the_months(spark):
    rng = random.Random(5)
    pick = lambda *options: rng.choice(options)
    rows = [(pick("songs", "movies"), pick("p", "q"), None, pick("A", "A, ", " ,b", "c", "d", "e", None, ","), f"2017010{rng.randrange(1, 8)}",
             pick(None, rng.randrange(100))) for _ in range(90)]
    rows = [(job, product, pick("x", "y ,", "", None) if job == "songs" else None, *rest) for job, product, _, *rest in rows]
    tables = {}
    for job, title in works.PLAYED_TABLES.items():
        schema = f"product string, artist_name string, {title} string, dt string, play_counts long"
        tables[job] = spark.createDataFrame([r[1:] for r in rows if r[0] == job], schema)
    got = [tuple(r) for r in works.monthly_work_changes(works.works_by_month(tables)).collect()]
    assert len(got) == len(set(got)) and set(got) == set(changes_one_by_one(rows))
