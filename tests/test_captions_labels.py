"""Caption patterns, label and suffix stripping, fallbacks, site ids and run-period stamps."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.captions import caption
from marquee.functions.counts import count_from_extract
from marquee.functions.dates import stamp_periods
from marquee.functions.labels import after_first_colon, after_last_colon, before_stop, from_first_digit
from marquee.functions.sites import decode_site_ids
from marquee.operators.conform import fill_from_fallback
from tests.helpers import column_values


def test_caption_patterns(spark):
    assert column_values(spark, lambda c: caption(c, "album_total"), ['["共41张专辑"]', '["41张"]', None]) == [
        "41", None, None]
    assert column_values(spark, lambda c: caption(c, "single_digit_run"), ['["(87)"]']) == ["87"]
    assert column_values(spark, lambda c: caption(c, "people_and_comments"), ['["(90人参与，1,024条评论)"]']) == ["1024"]
    assert column_values(spark, lambda c: caption(c, "episodes_total"), ['["更新至12集 / 共40集"]']) == ["40"]
    assert column_values(spark, lambda c: caption(c, "episodes_aired"), ['["更新至12集 / 共40集"]']) == ["12"]
    assert column_values(spark, lambda c: caption(c, "episodes_split_total"), ['["更新至8","/36集 周一更新"]']) == ["36"]
    assert column_values(spark, lambda c: caption(c, "date_and_region"), ['["2017-01-30(中国大陆)"]']) == ["2017-01-30"]
    assert column_values(spark, lambda c: caption(c, "date_and_region", 2), ['["2017-01-30(中国大陆)"]']) == ["中国大陆"]


def test_caption_then_count_reads_a_miss_as_zero(spark):
    def plays(c):
        return count_from_extract(c, caption(c, "total_plays"))

    assert column_values(spark, plays, ['["总播放数：1,200"]', '["1200"]', None, '["总播放数：3.5万"]']) == [
        1200, 0, None, 35000]


def test_label_stripping(spark):
    assert column_values(spark, after_first_colon, ["a：1:2", "abc", None]) == ["1:2", None, None]
    assert column_values(spark, after_last_colon, ["a：1:2", "abc", None]) == ["2", "", None]
    assert column_values(spark, lambda c: after_last_colon(c, True), ["abc"]) == ["abc"]
    assert column_values(spark, from_first_digit, ["粉丝：12万", "无", None]) == ["12万", "", None]


def test_stop_characters(spark):
    assert column_values(spark, lambda c: before_stop(c, "han"), ["2017-03-01期", "期"]) == ["2017-03-01", ""]
    assert column_values(spark, lambda c: before_stop(c, "han_paren"), ["19:30(周六)", "a,b"]) == ["19:30", "a"]
    assert column_values(spark, lambda c: before_stop(c, "digit"), ["阿明2013"]) == ["阿明"]


def test_site_ids_pass_unknown_through(spark):
    assert column_values(spark, decode_site_ids, ["1", "7", "9", " 1", None]) == [
        "爱奇艺", "百度贴吧", "9", " 1", None]


def test_fallback_and_periods(spark):
    df = spark.createDataFrame([(" ", "f"), ("x", "f"), (None, None)], "v string, fb string")
    got = [r[0] for r in df.select(fill_from_fallback(F.col("v"), F.col("fb"))).collect()]
    assert got == ["f", "x", None]
    stamps = stamp_periods(spark.range(1), "2017-03-01").first()
    assert (stamps.this_month, stamps.last_month, stamps.yesterday) == ("20170301", "20170201", "20170228")
