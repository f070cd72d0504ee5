"""Streaming jobs: results equal the batch jobs whatever the batching, and restarts repeat nothing."""

from __future__ import annotations

from contextlib import ExitStack
from unittest.mock import patch

from pyspark.sql import functions as F

from marquee import catalog
from marquee.operators.resolve import build_alias_index
from marquee.plans import tables as jobs
from marquee.plans.audits import crawl_intake
from marquee.session import scratch_path
from marquee.sources.sinks import read_partitioned
from marquee.streaming.episodes import best_episode_query, read_best_episodes
from marquee.streaming.intake import INTAKE_COLUMNS, intake_queries
from marquee.streaming.songs import song_ingest_queries
from marquee.streaming.source import CRAWL_SCHEMA, crawl_stream, run_available

# Made-up crawl lines: songs, episodes with tied and repeated keys, and broken lines.
SONG_LINES = [
    '{"site_name":["qq_music"],"artist_name":["LIN"],"song_name":["Blue"],"play_counts":["1,234"],'
    '"fans_counts":["粉丝：12.5万"]}',
    '{"site_name":["xiami_music"],"artist_name":[" Nobody "],"play_counts":["3万"]}',
    '{"site_name":["xiami_music"],"artist_name":[" Nobody "],"play_counts":["3万"]}',
    '{"site_name":["unknown"],"artist_name":["x"]}',
    ' {"site_name":["qq_music"]}',
    '{"site_name":["qq_music"],"play_counts":["1',
]
EPISODE_LINES = [
    '{"site_name":["letv_sp"],"show_name":["20130916：夜谈"],"host":["阿明2013"],"comment_counts":["7"]}',
    '{"site_name":["letv_sp"],"show_name":["20130916：夜谈"],"host":["阿明2013"],"comment_counts":["9"]}',
    '{"site_name":["letv_sp"],"show_name":["20130916：夜谈"],"host":["阿明2013"],"comment_counts":["8"],'
    '"fav_counts":["1"]}',
    '{"site_name":["tencent_sp"],"show_name":["周末"],"comment_counts":["1"],"sp_plays":["2"]}',
    '{"site_name":["tencent_sp"],"show_name":["周末"],"comment_counts":["1"],"sp_plays":["1"]}',
    '{"site_name":["youku_sp"],"show_name":["第3期：决赛"],"publish_time":["20170304"]}',
]


def _land(spark, folder, batches, first=0):
    """Write each batch of lines as its own Parquet file in the landing folder; line ids count on
    from the ``first`` line."""
    line_id = first
    for n, batch in enumerate(batches):
        rows = []
        for kind, dt, text in batch:
            line_id += 1
            rows.append((line_id, kind, dt, None, text))
        spark.createDataFrame(rows, CRAWL_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{first}-{n}")


def _all_lines(spark, folder):
    return spark.read.schema(CRAWL_SCHEMA).parquet(f"{folder}/*")


def test_intake_stream_survives_restart(spark):
    root = scratch_path(spark, "st-intake")
    lines = [("gequ", "20170301", t) for t in SONG_LINES] + [("media_sp", "20170201", t) for t in EPISODE_LINES]
    _land(spark, f"{root}/in", [lines[:4], lines[4:9]])
    args = (f"{root}/intake", f"{root}/quarantine", f"{root}/ck")
    intake_queries(crawl_stream(spark, f"{root}/in/*", 1), *args)
    # More files arrive while the job is stopped; it is restarted twice.
    _land(spark, f"{root}/in", [lines[9:]], first=9)
    for _ in range(2):
        intake_queries(crawl_stream(spark, f"{root}/in/*", 1), *args)
    got = read_partitioned(spark, f"{root}/intake").select(*INTAKE_COLUMNS)
    want = crawl_intake(_all_lines(spark, f"{root}/in"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bad = spark.read.parquet(f"{root}/quarantine")
    assert sorted(r.line_id for r in bad.collect()) == [5, 6]


def test_song_stream_equals_batch_job(spark):
    root = scratch_path(spark, "st-songs")
    lines = [("gequ", "20170301", t) for t in SONG_LINES]
    _land(spark, f"{root}/in", [lines[:2], lines[2:4], lines[4:]])
    aliases = spark.createDataFrame([(1, "p", "林一,Lin", "solo")], "id bigint, platform string, artistname string, "
                                                                   "remark string")
    for _ in range(2):
        song_ingest_queries(crawl_stream(spark, f"{root}/in/*", 1), aliases, f"{root}/songs", f"{root}/bad",
                            f"{root}/ck")
    got = read_partitioned(spark, f"{root}/songs")
    want = jobs.songs(_all_lines(spark, f"{root}/in"), aliases)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 3
    assert {r.line_id for r in spark.read.parquet(f"{root}/bad").collect()} == {5, 6}


def test_best_episode_stream_any_arrival_order(spark):
    root = scratch_path(spark, "st-best")
    lines = [("media_sp", "20170201", t) for t in EPISODE_LINES]
    _land(spark, f"{root}/in", [lines[3:], lines[1:3], lines[:1]])
    for _ in range(2):
        best_episode_query(crawl_stream(spark, f"{root}/in/*", 1), f"{root}/table", f"{root}/ck")
    want = jobs.best_episodes(_all_lines(spark, f"{root}/in"))
    got = read_best_episodes(spark, f"{root}/table", want.schema)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    letv = got.where(F.col("site_name") == "letv_sp").collect()
    # Scores 7, 9 and 8 + 1 = 9: the tie goes to the row smaller on the other columns (8 comments).
    assert len(letv) == 1 and (letv[0].comment_counts, letv[0].fav_counts) == (8, 1)


def test_backlog_of_small_files_takes_one_batch(spark):
    root = scratch_path(spark, "st-backlog")
    lines = [("media_sp", "20170201", t) for t in EPISODE_LINES] + [("gequ", "20170301", t) for t in SONG_LINES]
    _land(spark, f"{root}/in", [lines])
    _all_lines(spark, f"{root}/in").repartition(6).write.parquet(f"{root}/crawl_lines.parquet")
    aliases = "id bigint, platform string, artistname string, remark string"
    spark.createDataFrame([(1, "p", "林一,Lin", "solo")], aliases).write.parquet(f"{root}/artist_alias.parquet")
    batches = []
    run = lambda writer, checkpoint: batches.append(run_available(writer, checkpoint).lastProgress["batchId"])
    with ExitStack() as stack:
        for module in ("episodes", "intake", "songs"):
            stack.enter_context(patch(f"marquee.streaming.{module}.run_available", run))
        assert catalog.streaming_best_episodes(spark, root, restarts=0).count() == 3
        assert catalog.streaming_crawl_intake(spark, root, restarts=0).count() == len(lines)
        assert catalog.streaming_song_ingest(spark, root, restarts=0).count() == 3
    assert batches == [0] * 5
