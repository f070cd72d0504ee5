"""Reading crawl lines, rerun-safe snapshots, delimited export and catalog publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marquee.session import scratch_path
from marquee.sources import sinks
from marquee.sources.crawl import parse_crawl, quarantine
from marquee.sources.delimited import export_delimited, read_delimited

LINES = "line_id bigint, folder string, dt string, line string"


def test_crawl_status_for_odd_lines(spark):
    # Made-up crawl lines: good, padded, truncated, not an object, no site, escaped text.
    raw = [
        (1, '{"site_name":["qq_music"],"play_counts":["1,234"],"mv_counts":[""]}'),
        (2, ' {"site_name":["qq_music"]}'),
        (3, '{"site_name":["qq_music"],"play_counts":["1'),
        (4, '["qq_music"]'),
        (5, '{"play_counts":["3"]}'),
        (6, '{"site_name":"qq_music","play_counts":[ "\\u4e07" ],"fans_counts":[ "" ]}'),
        (7, '{"site_name":["qq_music"]}\r'),
        (8, ""),
        (9, '{"site_name":[" "]}'),
    ]
    df = spark.createDataFrame([(i, "gequ", "20170301", s) for i, s in raw], LINES)
    out = {r.line_id: r for r in parse_crawl(df, ["play_counts", "mv_counts", "fans_counts"]).collect()}
    assert [out[i].status for i in range(1, 10)] == [
        "ok", "bad_json", "bad_json", "bad_json", "no_site", "ok", "bad_json", "bad_json", "no_site"]
    assert out[1].play_counts == '["1,234"]' and out[1].mv_counts is None and out[1].site == "qq_music"
    assert out[6].play_counts == '["万"]' and out[6].fans_counts is None
    bad = quarantine(parse_crawl(df, [], keep_line=True))
    assert sorted(r.line_id for r in bad.collect()) == [2, 3, 4, 7, 8]


def test_snapshot_rerun_replaces_month_whole(spark):
    path = scratch_path(spark, "rerun")
    rows = [("20170201", "a", 1), ("20170301", "a", 2), ("20170301", "b", 3)]
    df = spark.createDataFrame(rows, "dt string, product string, v int")
    sinks.replace_snapshot(df, path)
    sinks.replace_snapshot(spark.createDataFrame([("20170301", "a", 9)], "dt string, product string, v int"), path)
    back = sorted(tuple(r) for r in sinks.read_partitioned(spark, path).select("dt", "product", "v").collect())
    assert back == [("20170201", "a", 1), ("20170301", "a", 9)]


def test_delimited_round_trip_keeps_blanks_and_nulls(spark):
    path = scratch_path(spark, "text")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("note", StringType())])
    rows = [(1, " padded ", None), (2, "", "x"), (3, "中文", "\\u4e07")]
    df = spark.createDataFrame(rows, schema)
    export_delimited(df, path, sep="\001")
    back = sorted(tuple(r) for r in read_delimited(spark, path, schema, sep="\001").collect())
    assert back == sorted(rows)


def test_delimited_rejects_separator_inside_value(spark):
    path = scratch_path(spark, "bad_text")
    df = spark.createDataFrame([(1, "a\tb")], "id bigint, name string")
    try:
        export_delimited(df, path)
    except Exception as err:
        assert "separator" in str(err)
    else:
        raise AssertionError("a value holding the separator was written")


def test_publish_twice_lists_partitions(spark):
    path = scratch_path(spark, "pub")
    df = spark.createDataFrame([("20170301", "a", 1), ("20170301", "b", 2), ("20170401", "a", 3)],
                               "dt string, product string, v int")
    sinks.replace_snapshot(df, path)
    schema = StructType([StructField("v", IntegerType()),
                         StructField("dt", StringType()), StructField("product", StringType())])
    table = f"pub_{uuid.uuid4().hex[:8]}"
    sinks.publish_table(spark, table, path, schema, ["dt", "product"])
    sinks.publish_table(spark, table, path, schema, ["dt", "product"])
    got = sorted(tuple(r) for r in sinks.listed_partitions(spark, table).collect())
    assert got == [("20170301", "a", 1), ("20170301", "b", 1), ("20170401", "a", 1)]
    assert spark.table(table).where(F.col("dt") == "20170401").count() == 1
