"""Every job of the library as a function of ``(spark, tables)``.

``tables`` is a folder holding the input tables as ``<name>.parquet``: ``crawl_lines``,
``artist_alias``, ``forum_alias`` and the ``legacy_*`` database copies. Each function reads what
it needs, runs the job over the whole input and returns the result as a DataFrame. Jobs whose
point is a write (snapshots, exports, reruns, publishing, merges) write into a fresh folder under
the session's shared checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.functions.sites import decode_site_ids
from marquee.functions.text import java_trim
from marquee.operators.graph import component_sizes, connected_components, influence, star_edges
from marquee.operators.resolve import alias_entries, build_alias_index, exact_alias_map, recanonicalize
from marquee.plans import alias_decisions, audits, backfill, index_reports, monitoring, reports, specs, works
from marquee.plans import tables as jobs
from marquee.plans.batch import run_crawl_month, table_rows
from marquee.session import scratch_path
from marquee.sources import keyed, sinks
from marquee.sources.crawl import parse_crawl
from marquee.sources.delimited import export_delimited as write_delimited
from marquee.sources.delimited import read_delimited
from marquee.sources.jdbc import snapshot_rows
from marquee.sources.tables import load_table, spread_for_parallelism

CRAWL_COLUMNS = ["line_id", "folder", "dt", "fetched_at", "line"]
LEGACY_TABLES = ["legacy_series", "legacy_movies", "legacy_shows", "legacy_concerts"]
# Month the database back-fills are stamped with unless a caller names another.
RUN_MONTH = "20170301"


def crawl(spark: SparkSession, tables: str) -> DataFrame:
    return spread_for_parallelism(load_table(spark, tables, "crawl_lines").select(*CRAWL_COLUMNS))


def artist_alias(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "artist_alias")


def forum_alias(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "forum_alias")


# ------------------------------------------------------------------ crawl tables


def songs(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.songs(crawl(spark, tables), artist_alias(spark, tables))


def artist_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.artist_profiles(crawl(spark, tables), artist_alias(spark, tables))


def albums(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.albums(crawl(spark, tables), artist_alias(spark, tables))


def music_videos(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.music_videos(crawl(spark, tables), artist_alias(spark, tables))


def movies(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.movies(crawl(spark, tables))


def tv_series(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.tv_series(crawl(spark, tables))


def variety_shows(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.variety_shows(crawl(spark, tables))


def episodes(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.episodes(crawl(spark, tables))


def best_episodes(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.best_episodes(crawl(spark, tables))


def concerts(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.concerts(crawl(spark, tables))


def box_office(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.box_office(crawl(spark, tables))


def social_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.social_accounts(crawl(spark, tables), forum_alias(spark, tables))


def popularity_index(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.popularity_index(crawl(spark, tables))


# ------------------------------------------------------------------ back-fills


def _legacy(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return load_table(spark, tables, name)


def backfill_tv_series(spark: SparkSession, tables: str, run_month: str = RUN_MONTH) -> DataFrame:
    return backfill.backfill_tv_series(_legacy(spark, tables, "legacy_series"), run_month)


def backfill_movies(spark: SparkSession, tables: str, run_month: str = RUN_MONTH) -> DataFrame:
    return backfill.backfill_movies(_legacy(spark, tables, "legacy_movies"), run_month)


def backfill_variety_shows(spark: SparkSession, tables: str, run_month: str = RUN_MONTH) -> DataFrame:
    return backfill.backfill_variety_shows(_legacy(spark, tables, "legacy_shows"), run_month)


def backfill_concerts(spark: SparkSession, tables: str, run_month: str = RUN_MONTH) -> DataFrame:
    return backfill.backfill_concerts(_legacy(spark, tables, "legacy_concerts"), run_month)


def series_with_backfill(spark: SparkSession, tables: str, run_month: str = RUN_MONTH) -> DataFrame:
    """Crawled series of the run month and the month's database back-fill, counted per source."""
    crawled = jobs.tv_series(crawl(spark, tables)).where(F.col("dt") == run_month)
    both = reports.series_with_backfill(crawled, backfill_tv_series(spark, tables, run_month))
    return reports.rows_per_partition(both, ["dt", "product", "source"])


def site_id_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Every database row's site id decoded to a site label; unknown ids pass through."""
    out = None
    for name in LEGACY_TABLES:
        part = _legacy(spark, tables, name).select(
            F.lit(name).alias("source_table"), "id", "site_id", decode_site_ids(F.col("site_id")).alias("site_label")
        )
        out = part if out is None else out.unionByName(part)
    return out


def table_snapshots(spark: SparkSession, tables: str, day: str = "20170401") -> DataFrame:
    """Snapshot every database copy into its own table under ``event_day=<day>`` and read it back."""
    root = scratch_path(spark, "snapshots")
    out = None
    for name in LEGACY_TABLES:
        src = _legacy(spark, tables, name)
        path = f"{root}/{name}"
        sinks.replace_snapshot(snapshot_rows(src, day), path, level="event_day", inner=())
        table = f"{name}_snapshot_{root.rsplit('-', 1)[-1]}"
        schema = src.schema.add("event_day", StringType())
        sinks.publish_table(spark, table, path, schema, ["event_day"])
        back = spark.table(table).where(F.col("event_day") == day).select(
            F.lit(name).alias("source_table"), "id", "site_id", "event_day"
        )
        out = back if out is None else out.unionByName(back)
    return out


# ------------------------------------------------------------------ aliases


def alias_index(spark: SparkSession, tables: str) -> DataFrame:
    return build_alias_index(artist_alias(spark, tables))


def alias_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.alias_conflicts(artist_alias(spark, tables))


def alias_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Alias entries grouped into clusters that share entries across alias rows."""
    entries = alias_entries(artist_alias(spark, tables)).select("id", F.lower("entry").alias("entry"))
    per_row = entries.groupBy("id").agg(F.collect_set("entry").alias("members"))
    nodes = entries.select(F.col("entry").alias("node")).distinct()
    labels = component_sizes(connected_components(nodes, star_edges(per_row, F.col("members"))))
    return labels.select(F.col("node").alias("entry"), F.col("component").alias("cluster"), "size")


ALIAS_TABLE_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("platform", StringType()),
     StructField("artistname", StringType()), StructField("remark", StringType())]
)


def import_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Both alias tables copied whole as tab-separated text, one folder per kind, and read back."""
    path = scratch_path(spark, "aliases")
    both = artist_alias(spark, tables).select(F.lit("artist").alias("kind"), "id", "platform", "artistname", "remark") \
        .unionByName(forum_alias(spark, tables).select(F.lit("forum").alias("kind"), "id", "platform", "artistname",
                                                       "remark"))
    write_delimited(both.select("id", "platform", "artistname", "remark", "kind"), path, partition_cols=("kind",))
    back = read_delimited(spark, path, ALIAS_TABLE_SCHEMA)
    return back.select("kind", "id", "platform", "artistname", "remark")


# ------------------------------------------------------------------ artist reports


def listed_artist_song_plays(spark: SparkSession, tables: str) -> DataFrame:
    return reports.listed_artist_song_plays(songs(spark, tables))


def artist_cross_site_plays(spark: SparkSession, tables: str) -> DataFrame:
    return reports.artist_cross_site_plays(songs(spark, tables))


def artist_fans_growth(spark: SparkSession, tables: str) -> DataFrame:
    return reports.artist_fans_growth(artist_profiles(spark, tables))


def top_songs_per_artist(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_songs_per_artist(songs(spark, tables))


def _shared_index(spark: SparkSession, tables: str) -> DataFrame:
    """The artist alias index built once and kept for the several tables one report resolves."""
    return jobs.alias_index(artist_alias(spark, tables)).persist()


def _artist_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    lines, aliases = crawl(spark, tables), _shared_index(spark, tables)
    return [jobs.songs(lines, aliases), jobs.artist_profiles(lines, aliases), jobs.albums(lines, aliases),
            jobs.music_videos(lines, aliases)]


def unmatched_artist_names(spark: SparkSession, tables: str) -> DataFrame:
    return reports.unmatched_artist_names(*_artist_tables(spark, tables))


def artist_overview(spark: SparkSession, tables: str) -> DataFrame:
    lines, aliases = crawl(spark, tables), _shared_index(spark, tables)
    return reports.artist_overview(
        jobs.songs(lines, aliases), jobs.albums(lines, aliases), jobs.music_videos(lines, aliases),
        jobs.social_accounts(lines, forum_alias(spark, tables)), jobs.popularity_index(lines),
        aliases,
    )


def social_fan_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return reports.social_fan_ranking(social_accounts(spark, tables))


def tag_attributed_videos(spark: SparkSession, tables: str) -> DataFrame:
    videos = jobs.music_videos(crawl(spark, tables), artist_alias(spark, tables), keep_input=True)
    return reports.tag_attributed_videos(videos)


def recanonicalize_report(spark: SparkSession, tables: str) -> DataFrame:
    """The songs table, written and read back as a report, renamed case-sensitively and routed."""
    root = scratch_path(spark, "report")
    sinks.replace_snapshot(songs(spark, tables), f"{root}/songs")
    report = spark.read.parquet(f"{root}/songs")
    renamed = recanonicalize(report, exact_alias_map(artist_alias(spark, tables)))
    routed = jobs.route_report(renamed)
    sinks.replace_partitions(routed, f"{root}/recanonicalized", ("product",))
    return spark.read.parquet(f"{root}/recanonicalized").select("line_id", "site_name", "artist_name", "product")


# ------------------------------------------------------------------ film, series, shows, concerts


def film_site_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return reports.film_site_coverage(movies(spark, tables))


def series_episode_progress(spark: SparkSession, tables: str) -> DataFrame:
    return reports.series_episode_progress(tv_series(spark, tables))


def box_office_leaders(spark: SparkSession, tables: str) -> DataFrame:
    return reports.box_office_leaders(box_office(spark, tables))


def box_office_daily_growth(spark: SparkSession, tables: str) -> DataFrame:
    return reports.box_office_daily_growth(box_office(spark, tables))


def concert_calendar(spark: SparkSession, tables: str) -> DataFrame:
    return reports.concert_calendar(concerts(spark, tables))


def episode_air_calendar(spark: SparkSession, tables: str) -> DataFrame:
    return reports.episode_air_calendar(best_episodes(spark, tables))


def coperformer_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Performers and film stars linked by sharing a concert bill or a film cast."""
    lines = crawl(spark, tables)
    bills = jobs.concerts(lines).select(F.col("performer").alias("people"))
    casts = jobs.movies(lines).select(F.col("primary_stars").alias("people"))
    names = F.filter(
        F.transform(F.split(F.col("people"), ","), lambda x: F.lower(java_trim(x))), lambda x: x != ""
    )
    rows = bills.unionByName(casts).where(F.col("people").isNotNull()).select(F.array_distinct(names).alias("m"))
    appearances = rows.select(F.explode("m").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("rows"))
    labels = component_sizes(connected_components(appearances.select("node"), star_edges(rows, F.col("m"))))
    return labels.join(appearances, "node").select(
        F.col("node").alias("name_key"), F.col("component").alias("group_id"), "size", "rows"
    )


def concert_listing_upsert(spark: SparkSession, tables: str, order_seed: int = 7) -> DataFrame:
    """Each month's merged listings upserted into a keyed table, months taken in shuffled order."""
    listings = concerts(spark, tables).where(F.col("performer").isNotNull() & F.col("concert_time").isNotNull()) \
        .select("performer", "concert_time", "dt", "site_name", "concert_title", "concert_place", "concert_price",
                "product")
    return _merge_by_month(spark, listings, "dt", ["performer", "concert_time"],
                           F.struct("dt", "site_name", "product", "concert_title", "concert_place", "concert_price"),
                           "concert_listings", order_seed)


def _merge_by_month(spark: SparkSession, rows: DataFrame, month_col: str, keys: list[str], order,
                    name: str, order_seed: int) -> DataFrame:
    root = scratch_path(spark, name)
    # The months are cleaned and stored once; each merge then reads its own.
    rows.write.partitionBy(month_col).parquet(f"{root}/months")
    months = sinks.partition_values(spark, f"{root}/months", month_col)
    random.Random(order_seed).shuffle(months)
    stored = spark.read.schema(rows.schema).parquet(f"{root}/months").select(rows.columns)
    for m in months:
        keyed.merge(stored.where(F.col(month_col) == m), root, name, keys, keyed.latest(order))
    return keyed.read(spark, root, name, rows.schema)


# ------------------------------------------------------------------ popularity index


def _daily(spark: SparkSession, tables: str) -> DataFrame:
    return index_reports.index_daily_series(popularity_index(spark, tables))


def index_daily_series(spark: SparkSession, tables: str) -> DataFrame:
    return _daily(spark, tables)


def index_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return index_reports.index_moving_average(_daily(spark, tables))


def index_peaks(spark: SparkSession, tables: str) -> DataFrame:
    return index_reports.index_peaks(_daily(spark, tables))


def index_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return index_reports.index_anomalies(_daily(spark, tables))


def listed_artist_index_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return index_reports.listed_artist_index_ranking(
        _daily(spark, tables), jobs.alias_index(artist_alias(spark, tables))
    )


def index_latest_upsert(spark: SparkSession, tables: str, order_seed: int = 7) -> DataFrame:
    """Current index record per site and artist, merged month by month in shuffled order."""
    rows = jobs.popularity_index(crawl(spark, tables), with_fetch=True).where(F.col("artist_title").isNotNull())
    cur = rows.select(
        "site_id", "artist_title", "line_id", "fetched_at", "event_day",
        F.size("zhishu_time").cast("int").alias("points"),
        F.try_element_at(F.col("zhishu_time"), F.lit(-1)).getField("day").alias("last_day"),
    )
    order = index_reports.latest_order(F.col("fetched_at"), F.col("line_id"))
    merged = _merge_by_month(spark, cur, "event_day", ["site_id", "artist_title"], order, "index_latest", order_seed)
    return merged.select("site_id", "artist_title", "line_id", "fetched_at", "points", "last_day")


# ------------------------------------------------------------------ monitoring and audits


def approx_distinct_names_per_site(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.approx_distinct_names(*_artist_tables(spark, tables))


def approx_play_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.approx_play_quantiles(music_videos(spark, tables))


def heavy_hitter_names(spark: SparkSession, tables: str) -> DataFrame:
    keys = monitoring.PERSON_KEYS + monitoring.PERSON_LIST_KEYS
    parsed = parse_crawl(crawl(spark, tables), keys).where(F.col("status") == "ok")
    return monitoring.heavy_hitters(monitoring.person_values(parsed))


def crawl_intake(spark: SparkSession, tables: str) -> DataFrame:
    return audits.crawl_intake(crawl(spark, tables))


def count_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    return audits.count_parse_audit(crawl(spark, tables))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Crawled keys and value types that the cleaning rules do not know or no longer find."""
    path = scratch_path(spark, "crawled_keys")
    audits.crawled_keys(crawl(spark, tables)).write.parquet(path)
    return audits.schema_drift_report(spark.read.parquet(path))


def duplicate_line_audit(spark: SparkSession, tables: str) -> DataFrame:
    return audits.duplicate_line_audit(crawl(spark, tables))


def late_line_audit(spark: SparkSession, tables: str) -> DataFrame:
    return audits.late_line_audit(crawl(spark, tables))


def site_volume_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return audits.site_volume_by_month(crawl(spark, tables))


# ------------------------------------------------------------------ writing and publishing


EXPORT_COLUMNS = ["line_id", "site_name", "artist_name", "song_name", "play_counts", "isdisplay"]


def export_delimited(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """The songs table exported as unquoted delimited text, one folder per month and site, read back."""
    path = scratch_path(spark, "songs_text")
    rows = songs(spark, tables).select(*EXPORT_COLUMNS, "dt", "product")
    write_delimited(rows, path, sep=sep, partition_cols=("dt", "product"))
    schema = StructType([f for f in rows.schema.fields if f.name in EXPORT_COLUMNS])
    return read_delimited(spark, path, schema, sep=sep).select(*EXPORT_COLUMNS)


def partition_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Write the songs table, register it by name twice, and list its partitions with row counts."""
    root = scratch_path(spark, "songs_published")
    data = songs(spark, tables)
    sinks.replace_snapshot(data, root)
    table = f"songs_{root.rsplit('-', 1)[-1]}"
    cols = [f for f in data.schema.fields if f.name not in ("dt", "product")]
    schema = StructType(cols + [StructField("dt", StringType()), StructField("product", StringType())])
    sinks.publish_table(spark, table, root, schema, ["dt", "product"])
    sinks.publish_table(spark, table, root, schema, ["dt", "product"])
    return sinks.listed_partitions(spark, table)


def snapshot_rerun(spark: SparkSession, tables: str, month: str = "20170301",
                   sites: tuple[str, ...] = ("qq_music", "xiami_music")) -> DataFrame:
    """Songs for all months, then the same month rerun twice on a subset of its sites; row counts."""
    root = scratch_path(spark, "songs_rerun")
    lines, aliases = crawl(spark, tables), artist_alias(spark, tables)
    sinks.replace_snapshot(jobs.songs(lines, aliases), root)
    for _ in range(2):
        rerun = jobs.songs(lines.where(F.col("dt") == month), aliases).where(F.col("site_name").isin(list(sites)))
        sinks.replace_snapshot(rerun, root)
    back = sinks.read_partitioned(spark, root)
    return reports.rows_per_partition(back, ["dt", "product"])


def crawl_month_run(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """All thirteen monthly tables from one shared parse, with the rows written per partition.

    ``out`` is the folder of the monthly tables, whose months are replaced; a trial run without it
    writes to a fresh folder."""
    out = out or scratch_path(spark, "month_run")
    return run_crawl_month(crawl(spark, tables), artist_alias(spark, tables), forum_alias(spark, tables), out)


# ------------------------------------------------------------------ works and partners of artists


def _monthly_rows(spark: SparkSession, tables: str, names: list[str]) -> dict[str, DataFrame]:
    """The rows of several monthly tables from one parse."""
    return table_rows(crawl(spark, tables), artist_alias(spark, tables), forum_alias(spark, tables), names)


def artist_works(spark: SparkSession, tables: str) -> DataFrame:
    rows = _monthly_rows(spark, tables, [*works.NAMED_TABLES, *works.LISTED_TABLES])
    return works.artist_works(rows, _shared_index(spark, tables))


def collaboration_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Listed artists scored by their influence among those they share films, series and concerts with."""
    links = works.shared_works(_monthly_rows(spark, tables, list(works.SHARED_TABLES)), _shared_index(spark, tables))
    return influence(links).withColumnRenamed("node", "artist_name")


def event_index_lift(spark: SparkSession, tables: str) -> DataFrame:
    rows = _monthly_rows(spark, tables, ["concerts", "movies", "popularity_index"])
    daily = index_reports.index_daily_series(rows["popularity_index"])
    return works.event_index_lift(rows["concerts"], rows["movies"], daily, _shared_index(spark, tables))


def artist_concert_value(spark: SparkSession, tables: str) -> DataFrame:
    """Concert days, cities and ticket prices per listed artist, from crawled and database listings."""
    crawled, copied = _monthly_rows(spark, tables, ["concerts"])["concerts"], backfill_concerts(spark, tables)
    columns = ["performer", "concert_time", "ship_city", "concert_price"]
    path = scratch_path(spark, "concert_days")
    works.concert_days(crawled.select(columns).unionByName(copied.select(columns)), _shared_index(spark, tables)).write.parquet(path)
    return works.artist_concert_value(spark.read.parquet(path))


def works_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Every site's songs, videos, films, series and shows with their plays in each month."""
    path = scratch_path(spark, "works")
    works.works_by_month(_monthly_rows(spark, tables, list(works.PLAYED_TABLES))).write.parquet(path)
    return spark.read.parquet(path)


def film_master_records(spark: SparkSession, tables: str) -> DataFrame:
    """One record per film from video sites, database copies and box office."""
    rows = _monthly_rows(spark, tables, ["movies", "box_office"])
    path = scratch_path(spark, "films")
    works.film_sources(rows["movies"], backfill_movies(spark, tables), rows["box_office"]).write.parquet(path)
    return works.film_master_records(spark.read.parquet(path))


# ------------------------------------------------------------------ forecasts


def popularity_forecast(spark: SparkSession, tables: str, horizon: int = 14) -> DataFrame:
    return index_reports.popularity_forecast(_daily(spark, tables), horizon)


# ------------------------------------------------------------------ streams


def _crawl_files(tables: str) -> str:
    return f"{tables.rstrip('/')}/crawl_lines*.parquet"


def streaming_crawl_intake(spark: SparkSession, tables: str, restarts: int = 1) -> DataFrame:
    """Crawl intake run as a stream, restarted ``restarts`` times, read back from its sink."""
    from marquee.streaming.intake import INTAKE_COLUMNS, intake_queries
    from marquee.streaming.source import crawl_stream

    root = scratch_path(spark, "stream_intake")
    for _ in range(1 + restarts):
        intake_queries(crawl_stream(spark, _crawl_files(tables)), f"{root}/intake", f"{root}/quarantine",
                       f"{root}/checkpoints")
    return sinks.read_partitioned(spark, f"{root}/intake").select(*INTAKE_COLUMNS)


def streaming_song_ingest(spark: SparkSession, tables: str, restarts: int = 1) -> DataFrame:
    """The songs table fed by a stream of gequ lines, restarted ``restarts`` times, read back."""
    from marquee.streaming.songs import song_ingest_queries
    from marquee.streaming.source import crawl_stream

    root = scratch_path(spark, "stream_songs")
    aliases = artist_alias(spark, tables)
    for _ in range(1 + restarts):
        lines = crawl_stream(spark, _crawl_files(tables)).where(F.col("folder") == "gequ")
        song_ingest_queries(lines, aliases, f"{root}/songs", f"{root}/quarantine", f"{root}/checkpoints")
    return sinks.read_partitioned(spark, f"{root}/songs").select(
        "line_id", "site_name", "artist_name", "play_counts", "isdisplay", "product", "dt"
    )


def streaming_best_episodes(spark: SparkSession, tables: str, restarts: int = 1) -> DataFrame:
    """Best episode per key kept by a stateful stream of media_sp lines, restarted, read back."""
    from marquee.streaming.episodes import best_episode_query, read_best_episodes
    from marquee.streaming.source import crawl_stream

    root = scratch_path(spark, "stream_episodes")
    for _ in range(1 + restarts):
        lines = crawl_stream(spark, _crawl_files(tables)).where(F.col("folder") == "media_sp")
        best_episode_query(lines, f"{root}/table", f"{root}/checkpoint")
    schema = jobs.best_episodes(crawl(spark, tables).limit(0)).schema
    return read_best_episodes(spark, f"{root}/table", schema).select(
        "site_name", "show_name", "host", "guest", "sp_plays", "comment_counts", "fav_counts", "step_counts",
        "product", "dt",
    )


# ------------------------------------------------------------------ curation


def unmatched_name_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Unmatched crawled artist names with the listed artist each most likely means."""
    from marquee.plans.curation import unmatched_name_suggestions as suggest

    index = _shared_index(spark, tables)
    lines = crawl(spark, tables)
    artist_tables = [jobs.songs(lines, index), jobs.artist_profiles(lines, index), jobs.albums(lines, index),
                     jobs.music_videos(lines, index)]
    unmatched = reports.unmatched_artist_names(*artist_tables).select("name_key", "rows")
    return suggest(unmatched, index)


def alias_curation_apply(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge accepted name decisions into the alias table, written to the new folder ``out``, and return
    the rows of the artist tables that they newly resolve."""
    aliases, index = artist_alias(spark, tables), _shared_index(spark, tables)
    path = out or scratch_path(spark, "extended_aliases")
    accepted = alias_decisions.accepted_aliases(load_table(spark, tables, "alias_decisions"), index).persist()
    alias_decisions.extended_aliases(aliases, accepted).write.parquet(path)
    names = ["songs", "artist_profiles", "albums", "music_videos"]
    rows = _monthly_rows(spark, tables, names)
    return alias_decisions.newly_resolved({name: rows[name] for name in names}, accepted)


def style_tag_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Listed artists clustered by the dominant style tag of their songs and videos."""
    from marquee.plans.curation import style_tag_clusters as clusters

    index = _shared_index(spark, tables)
    lines = crawl(spark, tables)
    return clusters(jobs.songs(lines, index), jobs.music_videos(lines, index))
