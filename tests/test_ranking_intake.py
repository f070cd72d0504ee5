"""Ranks over large groups, strict line parsing and counts with captions, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import rank_within
from marquee.plans import tables
from marquee.sources.crawl import parse_crawl
from marquee.sources.sinks import read_partitioned, replace_snapshot


@pytest.mark.parametrize("partitions", [3, 8, 40])
def test_ranks_equal_row_number(spark, partitions):
    df = spark.range(60_000).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(999)).alias("v"), "id",
                                    F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    want = F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "id"))
    got = rank_within(df, ["g"], [F.desc("v"), F.asc("id")], partitions=partitions)
    assert got.withColumn("want", want).where("rank <> want").count() == 0
    assert got.count() == 60_000


@pytest.mark.parametrize(("line", "status"), [
    ('{"site_name":"x"}', "ok"), ('{"site_name":"x"}{"b":2}', "bad_json"), ('{"site_name":"x"} y }', "bad_json"),
    ('{"site_name":"x"},"~end~","}', "bad_json"), ('{"a":1}', "no_site"), ('{"site_name":"x"},{"b":2}', "bad_json"),
])
def test_a_line_is_one_object_and_nothing_else(spark, line, status):
    rows = spark.createDataFrame([(line,)], "line string")
    assert parse_crawl(rows, ["a"]).first().status == status


def test_caption_counts_drop_commas(spark):
    line = '{"site_name":"youku_tv","tv_name":["X"],"tv_counts":["","35集全"]}'
    rows = spark.createDataFrame([(1, "tv", "20170301", None, line)], "line_id long, folder string, dt string, fetched_at timestamp, line string")
    assert [r.tv_counts for r in tables.tv_series(rows).collect()] == [35]


def test_a_failed_rewrite_keeps_the_old_month(spark, tmp_path):
    path = str(tmp_path / "t")
    old = spark.createDataFrame([("20170101", "a", 1), ("20170201", "a", 2), ("20170201", "b", 3)], "dt string, product string, v int")
    replace_snapshot(old, path)
    with pytest.raises(Exception, match="broken input"):
        replace_snapshot(old.withColumn("v", F.when(F.col("dt") == "20170201", F.raise_error(F.lit("broken input"))).otherwise(1).cast("int")), path)
    assert read_partitioned(spark, path).count() == 3
    replace_snapshot(old.where("v = 2"), path)
    assert sorted(r.v for r in read_partitioned(spark, path).collect()) == [1, 2]
