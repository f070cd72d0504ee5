"""Comma lists (people, picks, schedules) and index series aligned by position."""

from __future__ import annotations

from tests.helpers import column_values
from pyspark.sql import functions as F

from marquee.functions.lists import clean_people, clean_schedule, last_json_entry, pick_entry
from marquee.functions.series import align_series, render_series


def test_clean_people_drops_blanks_and_groups(spark):
    assert column_values(spark, clean_people, [",a:,,艺人团体：,b", "a,a", None, ","]) == ["a,b", "a,a", None, None]


def test_pick_entries(spark):
    assert column_values(spark, lambda c: pick_entry(c, "country"), ["美国,英国,日本", "日本"]) == ["英国", None]
    assert column_values(spark, lambda c: pick_entry(c, "language"), ["汉语,英语,x", "x"]) == ["英语", None]
    assert column_values(spark, lambda c: pick_entry(c, "number"), ["汉语, 40", "汉语"]) == ["40", None]
    assert column_values(spark, lambda c: pick_entry(c, "first"), ["a,b,", ",b"]) == ["a", None]


def test_last_json_entry(spark):
    assert column_values(spark, last_json_entry, ['["累计","1,234.5万"]', "1,234.5万", None]) == [
        "1,234.5万", "1,234.5万", None]


def test_clean_schedule(spark):
    got = column_values(spark, clean_schedule, ["2017-03-1819:30周六,20:00,待定", "2017-03-18(周六)", None])
    assert got == ["2017-03-1819:30,待定", "2017-03-18", None]


def test_align_series_by_position(spark):
    df = spark.createDataFrame(
        [("d1,1,d2,2", "d1,5", "d1,6,d2,2"), ("d1,1,d2", None, None), (None, "d1,1", "d1,1")],
        "pc string, mobile string, total string",
    )
    pts = df.select(align_series(F.col("pc"), F.col("mobile"), F.col("total")).alias("p"))
    rows = [[tuple(x) for x in r.p] for r in pts.collect()]
    assert rows[0] == [("d1", "1", "5", "6"), ("d2", "2", None, "2")]
    assert rows[1] == [("d1", "1", None, None)]
    assert rows[2] == []
    text = df.select(render_series(align_series(F.col("pc"), F.col("mobile"), F.col("total")))).first()[0]
    assert text == "d1|1|5|6,d2|2|null|2"
