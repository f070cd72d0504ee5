"""Dates in crawled text and episode titles split into names and air dates."""

from __future__ import annotations

from tests.helpers import column_values

from marquee.functions.dates import cjk_date, compact_date, epoch_date, previous_month_stamp
from marquee.functions.titles import mangguo_date, prefix_date, prefix_name, youku_name


def test_cjk_dates_are_padded_and_invalid_is_null(spark):
    got = column_values(spark, cjk_date, ["2017年3月5日", "2017年03月", "soon", "2016年1月1日 至 2017年2月30日",
                                          "更新于2017年12月1日", None])
    assert got == ["2017-03-05", "2017-03", None, None, "2017-12-01", None]


def test_compact_dates(spark):
    got = column_values(spark, compact_date, ["2017.01.01", "20170230", "2017010", " 20170105 ", None])
    assert got == ["2017-01-01", None, None, "2017-01-05", None]


def test_epoch_date_in_a_zone(spark):
    assert column_values(spark, lambda c: epoch_date(c, "Asia/Shanghai"), ["1488326400", "x"]) == ["2017-03-01", None]


def test_prefix_titles(spark):
    titles = ["20130916：夜谈", "20130916：", "20130916 夜谈", "夜谈", "：夜谈", "123456789 x"]
    assert column_values(spark, prefix_name, titles) == ["夜谈", None, "夜谈", "夜谈", "夜谈", "123456789 x"]
    assert column_values(spark, prefix_date, titles) == ["2013-09-16", "2013-09-16", "2013-09-16", None, None, None]


def test_mangguo_and_youku_titles(spark):
    assert column_values(spark, mangguo_date, ["夜谈20170304期：林一", "夜谈20170304期", "夜谈：", None]) == [
        "2017-03-04", None, None, None]
    assert column_values(spark, youku_name, ["第3期：决赛", "夜谈20170304下", "夜谈"]) == ["决赛", "夜谈下", "夜谈"]


def test_previous_month_stamp(spark):
    assert column_values(spark, previous_month_stamp, ["20170301", "20170101"]) == ["20170201", "20161201"]
