"""Popularity index analytics checked against plain Python over small built series."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.plans.index_reports import index_anomalies, index_daily_series, index_moving_average, index_peaks


def _series(spark):
    rnd = random.Random(3)
    rows = []
    start = dt.date(2017, 1, 20)
    for artist in ["A", "B"]:
        for d in range(40):
            if rnd.random() < 0.2:
                continue  # gaps in the calendar
            total = rnd.randint(0, 100) if not (artist == "A" and d == 35) else 10_000
            rows.append(("s", artist, start + dt.timedelta(days=d), None, None, None if d == 3 else total))
    return rows, spark.createDataFrame(rows, "site_id string, artist string, day date, pc bigint, mobile bigint, "
                                             "total bigint")


def test_moving_average_over_calendar_days(spark):
    rows, daily = _series(spark)
    got = {(r.artist, r.day): (round(r.avg7, 9), r.days) for r in index_moving_average(daily).collect()}
    known = [(a, d, t) for _, a, d, _, _, t in rows if t is not None]
    want = {}
    for a, d, _ in known:
        window = [t for a2, d2, t in known if a2 == a and 0 <= (d - d2).days <= 6]
        want[(a, d)] = (round(sum(window) / len(window), 9), len(window))
    assert got == want


def test_peaks_earliest_on_ties(spark):
    rows, daily = _series(spark)
    daily = daily.unionByName(daily.where(F.col("total") == 10_000).withColumn("day", F.date_add("day", 1)))
    got = {(r.artist, r.month): (r.day, r.total) for r in index_peaks(daily).collect()}
    assert got[("A", "2017-02")] == (dt.date(2017, 2, 24), 10_000)


def test_jump_is_flagged(spark):
    _, daily = _series(spark)
    got = [(r.artist, r.day) for r in index_anomalies(daily).collect()]
    assert ("A", dt.date(2017, 2, 24)) in got


def test_daily_series_merges_records(spark):
    pts = "array<struct<day:string,pc:string,mobile:string,total:string>>"
    df = spark.createDataFrame(
        [("s", "A", [("20170301", "1", "2", "3"), ("20170302", "x", None, "5")]),
         ("s", "A", [("20170301", "4", "1", "2"), ("2017031", "9", "9", "9")]), ("s", None, [("20170301", "1", "1", "1")])],
        f"site_id string, artist_title string, zhishu_time {pts}",
    )
    got = sorted(tuple(r) for r in index_daily_series(df).collect())
    assert got == [("s", "A", dt.date(2017, 3, 1), 4, 2, 3), ("s", "A", dt.date(2017, 3, 2), None, None, 5)]


def test_forecast_held_out_days(spark):
    from marquee.plans.index_reports import popularity_forecast

    rnd = random.Random(11)
    start = dt.date(2017, 1, 1)
    rows, held = [], {}
    for d in range(70):
        value = 1000 + 25 * d + rnd.randint(-20, 20)
        day = start + dt.timedelta(days=d)
        if d < 56:
            rows.append(("s", "A", day, None, None, value))
        else:
            held[day] = value
    rows.append(("s", "B", start, None, None, 7))  # a one-day series is forecast flat
    daily = spark.createDataFrame(rows, "site_id string, artist string, day date, pc bigint, mobile bigint, "
                                        "total bigint")
    out = popularity_forecast(daily, horizon=14).collect()
    a = {r.day: r.forecast_total for r in out if r.artist == "A"}
    assert sorted(a) == sorted(held)
    errors = [abs(a[d] - held[d]) / held[d] for d in held]
    assert max(errors) < 0.03
    b = [r.forecast_total for r in out if r.artist == "B"]
    assert len(b) == 14 and set(b) == {7.0}
