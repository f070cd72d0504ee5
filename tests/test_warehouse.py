"""The warehouse of monthly tables: emptied months, mended lines, failures and repeated loads. Made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import catalog, monthly
from marquee.plans import specs
from marquee.sources import warehouse

SITE = next(iter(specs.SONGS.routes))
SONG = f'{{"site_name":"{SITE}","artist_name":["Aa"],"play_counts":["%d"]}}'
ROWS = StructType().add("v", "integer").add("dt", "string")


def crawl_of(spark, folder, lines):
    """A folder of input tables with the given song lines."""
    rows = [(i, "gequ", month, dt.datetime(2017, 3, 2), text) for i, (month, text) in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, folder string, dt string, fetched_at timestamp_ntz, line string").write.parquet(
        f"{folder}/crawl_lines.parquet")
    aliases = spark.createDataFrame([(1, None, "Aa,b", None)], "id long, platform string, artistname string, remark string")
    for name in ("artist_alias", "forum_alias"):
        aliases.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_rerun_clears_emptied_months_and_mended_lines(spark, tmp_path):
    out = str(tmp_path / "out")
    first = crawl_of(spark, tmp_path / "first", [("20170201", SONG % 1), ("20170301", SONG % 2), ("20170301", "{broken")])
    then = crawl_of(spark, tmp_path / "then", [("20170301", '{"site_name":"elsewhere"}'), ("20170301", '{"site_name":"mended"}')])
    bad = StructType.fromDDL("line string")
    assert monthly.songs(spark, first, out).count() == 2
    assert [r.line for r in warehouse.read_table(spark, out, "songs_quarantine", bad).collect()] == ["{broken"]
    assert [(r.dt, r.play_counts) for r in monthly.songs(spark, then, out).collect()] == [("20170201", 1)]
    assert warehouse.read_table(spark, out, "songs_quarantine", bad).count() == 0


def test_nothing_changes_before_the_switch(spark, tmp_path):
    root = str(tmp_path)
    rows = lambda v: spark.createDataFrame([(v, "20170301")], ROWS)
    values = lambda: [r.v for r in warehouse.read_table(spark, root, "t", ROWS).collect()]
    write = lambda df: warehouse.write_run(df, root, "t", ["20170301"], inner=())
    warehouse.commit(spark, root, write(rows(1)))
    pending = write(rows(2))
    with pytest.raises(Exception, match="made-up failure"):
        write(rows(3).withColumn("v", F.raise_error(F.lit("made-up failure")).cast("int")))
    assert values() == [1]
    (tmp_path / "_commits" / "2").write_text("t\t20170301\tcrawl\tcut off")
    assert values() == [1]
    warehouse.commit(spark, root, pending)
    assert values() == [2]
    warehouse.commit(spark, root, write(rows(1).limit(0)))
    assert values() == []


def test_loading_any_month_again_changes_nothing(spark, small_tables, tmp_path):
    out = str(tmp_path / "warehouse")
    key = lambda df: {(r.table_name, r.dt, r.product): (r.crawl_rows, r.database_rows) for r in df.collect()}
    loaded = key(monthly.warehouse_refresh(spark, small_tables, out))
    assert key(monthly.warehouse_refresh(spark, small_tables, out, months=["20170301", "20161201"])) == loaded
    songs = {(r.dt, r.product): r["count"] for r in catalog.songs(spark, small_tables).groupBy("dt", "product").count().collect()}
    assert {k[1:]: v[0] for k, v in loaded.items() if k[0] == "songs"} == songs
    concerts = catalog.backfill_concerts(spark, small_tables).groupBy("dt", "product").count().collect()
    assert {k[1:]: v[1] for k, v in loaded.items() if k[0] == "concerts" and v[1]} == {(r.dt, r.product): r["count"] for r in concerts}
    episodes = {dt for name, dt, _ in loaded if name == "episodes"}
    assert "20170228" in episodes and "20170301" not in episodes


def test_the_change_feed_replaces_only_its_own_month(spark, tmp_path):
    out = str(tmp_path / "out")
    first = crawl_of(spark, tmp_path / "first", [("20170201", SONG.replace("}", ',"song_name":"s"}') % 1), ("20170301", SONG % 2)])
    then = crawl_of(spark, tmp_path / "then", [(m, SONG.replace("}", f',"song_name":"{s}"}}') % n) for m, s, n in
                                               [("20170201", "other", 1), ("20170301", "s", 5)]])
    feed = lambda df: {(r.dt, r.title, r.change, r.plays) for r in df.collect()}
    assert feed(monthly.monthly_work_changes(spark, first, out)) == {("20170201", "s", "new", 1), ("20170301", "s", "gone", None)}
    assert feed(monthly.monthly_work_changes(spark, then, out, ["20170301"])) == {
        ("20170201", "s", "new", 1), ("20170301", "s", "new", 5), ("20170301", "other", "gone", None)}
