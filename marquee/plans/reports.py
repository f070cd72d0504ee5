"""Reports over the published crawl tables: artists, songs, films, series, concerts, box office.

Every report aggregates before it shuffles (partial aggregation runs in each task), so a hot
artist holding a large share of rows costs one combined row per task, not a skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import scrub_sql
from marquee.operators.ranking import rank_within, top_k_within
from marquee.operators.resolve import alias_entries


def displayed(df: DataFrame) -> DataFrame:
    return df.where(F.col("isdisplay") == 1)


def artist_cross_site_plays(songs: DataFrame) -> DataFrame:
    """Per listed artist, month and music site: summed plays, largest fan count and row count."""
    return displayed(songs).groupBy("artist_name", "dt", "product").agg(
        F.sum("play_counts").alias("plays"), F.max("fans_counts").alias("fans"), F.count(F.lit(1)).alias("rows")
    )


def listed_artist_song_plays(songs: DataFrame) -> DataFrame:
    """Total song plays per canonical listed artist across sites and months."""
    return displayed(songs).groupBy("artist_name").agg(
        F.sum("play_counts").alias("total_plays"), F.count(F.lit(1)).alias("rows")
    )


def artist_fans_growth(profiles: DataFrame) -> DataFrame:
    """Month-over-month change of each listed artist's largest fan count per site."""
    fans = (displayed(profiles).groupBy("artist_name", "product", "dt").agg(F.max("fans_counts").alias("fans"))
            .where(F.col("fans").isNotNull()))
    w = Window.partitionBy("artist_name", "product").orderBy("dt")
    return fans.select(
        "artist_name", "product", "dt", "fans",
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag("fans").over(w).alias("prev_fans"),
    ).withColumn("change", F.col("fans") - F.col("prev_fans"))


def top_songs_per_artist(songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played songs of each listed artist per month across sites."""
    rows = displayed(songs).where(F.col("song_name").isNotNull())
    per_site = rows.groupBy("dt", "artist_name", "song_name", "product").agg(F.max("play_counts").alias("p"))
    plays = per_site.groupBy("dt", "artist_name", "song_name").agg(
        F.sum(F.coalesce(F.col("p"), F.lit(0))).alias("plays")
    )
    ranked = top_k_within(plays, ["dt", "artist_name"], [F.desc("plays"), F.asc("song_name")], k)
    return ranked.select("dt", "artist_name", F.col("rank").cast("int"), "song_name", "plays")


def unmatched_artist_names(*tables: DataFrame) -> DataFrame:
    """Crawled names matching no listed alias, with how often and where they occur."""
    rows = None
    for t in tables:
        part = t.where((F.col("isdisplay") == 0) & F.col("artist_name").isNotNull()).select(
            F.lower("artist_name").alias("name_key"), "product", "dt"
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("product").alias("sites"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Aliases claimed by several canonical names, with the highest-id row that wins them."""
    entries = alias_entries(aliases)
    first = entries.groupBy("id").agg(F.min_by("entry", "raw_pos").alias("canonical"))
    keyed = entries.join(first, "id").select(F.lower("entry").alias("alias"), "canonical", "id")
    return (
        keyed.groupBy("alias")
        .agg(
            F.countDistinct("canonical").alias("claimants"),
            F.max_by("canonical", "id").alias("winner"),
            F.max("id").alias("winner_id"),
        )
        .where(F.col("claimants") >= 2)
    )


def artist_overview(songs: DataFrame, albums: DataFrame, videos: DataFrame, social: DataFrame,
                    index_rows: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """One row per listed artist and month with song plays, albums, video plays, social fans and
    popularity points. Each source is aggregated on its own, then the five are merged."""
    key = ["artist_name", "dt"]
    measures = ["song_plays", "albums", "video_plays", "social_fans", "index_points"]
    none = F.lit(None).cast("bigint")

    def shaped(df: DataFrame, measure: str, shown: Column) -> DataFrame:
        return df.select(*key, *[(F.col("v") if m == measure else none).alias(m) for m in measures], shown.alias("_shown"))

    yes = F.lit(True)
    parts = [
        shaped(displayed(songs).groupBy(*key).agg(F.sum("play_counts").alias("v")), "song_plays", yes),
        shaped(displayed(albums).groupBy(*key).agg(F.countDistinct("album_name").alias("v")), "albums", yes),
        shaped(displayed(videos).groupBy(*key).agg(F.sum("play_counts").alias("v")), "video_plays", yes),
        shaped(displayed(social).groupBy(*key).agg(F.max("fans_counts").alias("v")), "social_fans", yes),
    ]
    listed = canonical_names.select(F.col("canonical").alias("artist_name")).distinct().withColumn("_listed", yes)
    points = index_rows.groupBy(F.col("artist_title").alias("artist_name"), F.col("event_day").alias("dt")).agg(
        F.sum(F.size("zhishu_time")).alias("v"))
    parts.append(shaped(points.join(listed, "artist_name", "left"), "index_points", F.coalesce("_listed", F.lit(False))))
    merged = reduce(DataFrame.unionByName, parts).groupBy(*key).agg(*[F.max(m).alias(m) for m in [*measures, "_shown"]])
    # Points also belong to names that are not canonical but shown by another source, in any month.
    anywhere = F.max("_shown").over(Window.partitionBy("artist_name"))
    return merged.withColumn("_shown", anywhere).where("_shown").drop("_shown")


def film_site_coverage(movies: DataFrame) -> DataFrame:
    """The same film across sites (title lower-cased, white space removed) per month."""
    rows = movies.where(F.col("movie_name").isNotNull()).withColumn(
        "title_key", F.lower(F.regexp_replace("movie_name", r"(?U)\s+", ""))
    )
    per_site = rows.groupBy("dt", "title_key", "product").agg(
        F.max("play_counts").alias("p"), F.max("score_level").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return per_site.groupBy("dt", "title_key").agg(
        F.count(F.lit(1)).alias("sites"),
        F.max("s").alias("best_score"),
        F.sum("p").alias("plays"),
        F.sum("n").alias("rows"),
    )


def series_episode_progress(series: DataFrame) -> DataFrame:
    """Latest total and aired episode counts per series and site."""
    per_month = series.where(F.col("tv_name").isNotNull()).groupBy("product", "tv_name", "dt").agg(
        F.max("tv_counts").alias("total"), F.max("update_counts").alias("aired")
    )
    latest = per_month.groupBy("product", "tv_name").agg(F.max_by(F.struct("dt", "total", "aired"), "dt").alias("l"))
    out = latest.select("product", "tv_name", "l.dt", "l.total", "l.aired")
    return out.withColumn(
        "complete",
        F.when(F.col("total").isNull() | F.col("aired").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("aired") >= F.col("total")),
    )


def box_office_takings(box: DataFrame) -> DataFrame:
    rows = box.where(F.col("mv_title").isNotNull() & F.col("total_piaofang").isNotNull())
    return rows.groupBy("dt", "mv_title").agg(
        F.max("total_piaofang").alias("takings"), F.max("today_piaofang").alias("today")
    )


def box_office_leaders(box: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` films with the largest total takings each month."""
    ranked = top_k_within(box_office_takings(box), ["dt"], [F.desc("takings"), F.asc("mv_title")], k)
    return ranked.select("dt", F.col("rank").cast("int"), "mv_title", "takings", "today")


def box_office_daily_growth(box: DataFrame) -> DataFrame:
    """Change in each film's total takings between consecutive crawl months."""
    t = box_office_takings(box).select("mv_title", "dt", "takings")
    w = Window.partitionBy("mv_title").orderBy("dt")
    return t.select(
        "mv_title", "dt", "takings", F.lag("dt").over(w).alias("prev_dt"), F.lag("takings").over(w).alias("prev_takings")
    ).withColumn("growth", F.col("takings") - F.col("prev_takings"))


def concert_calendar(concerts: DataFrame) -> DataFrame:
    """Concert counts per city and month, with listings both vendors carried."""
    month = F.nullif(F.regexp_extract("concert_time", r"([0-9]{4}-[0-9]{2})", 1), F.lit(""))
    return concerts.withColumn("month", month).groupBy("ship_city", "month").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count(F.when(F.col("product") == "yongledamai", 1)).alias("both"),
        F.countDistinct("performer").alias("performers"),
    )


def series_with_backfill(series: DataFrame, backfill: DataFrame) -> DataFrame:
    """Crawled and database series together under one schema, tagged by source."""
    return series.drop("line_id").withColumn("source", F.lit("crawl")).unionByName(
        backfill.withColumn("source", F.lit("database"))
    )


def rows_per_partition(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def social_fan_ranking(social: DataFrame) -> DataFrame:
    """Listed artists ranked each month by microblog plus forum fans."""
    per = displayed(social).groupBy("dt", "artist_name", "product").agg(F.max("fans_counts").alias("fans"))
    wide = per.groupBy("dt", "artist_name").agg(
        F.max(F.when(F.col("product") == "weibo", F.col("fans"))).alias("weibo_fans"),
        F.max(F.when(F.col("product") == "tieba", F.col("fans"))).alias("tieba_fans"),
    ).where(F.col("weibo_fans").isNotNull() | F.col("tieba_fans").isNotNull())
    wide = wide.withColumn(
        "combined", F.coalesce(F.col("weibo_fans"), F.lit(0)) + F.coalesce(F.col("tieba_fans"), F.lit(0))
    )
    ranked = rank_within(wide, ["dt"], [F.desc("combined"), F.asc("artist_name")])
    return ranked.select("dt", "rank", "artist_name", "weibo_fans", "tieba_fans", "combined")


def episode_air_calendar(best: DataFrame) -> DataFrame:
    """Episodes aired per show and day, from recovered air dates."""
    day = F.when(F.col("publish_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                 F.try_to_date(F.substring("publish_time", 1, 10), "yyyy-MM-dd"))
    rows = best.where(F.col("show_name").isNotNull()).withColumn("air_day", day).where(F.col("air_day").isNotNull())
    return rows.groupBy("show_name", "air_day").agg(
        F.countDistinct("product").alias("sites"),
        F.sum("sp_plays").alias("plays"),
        F.count(F.lit(1)).alias("episodes"),
    )


def tag_attributed_videos(videos_with_input: DataFrame) -> DataFrame:
    """Per site and listed artist: bilibili and acfun videos, how many were renamed by tags, plays."""
    rows = videos_with_input.where(F.col("product").isin("bilibili", "acfun") & (F.col("isdisplay") == 1))
    renamed = ~F.col("artist_name").eqNullSafe(F.col("input_artist_name"))
    return rows.groupBy("product", "artist_name").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count(F.when(renamed, 1)).alias("renamed"),
        F.sum("play_counts").alias("plays"),
    )


# DuckDB statement of the flagship summary, written from the cleaning rules rather than from the
# column expressions above: a line counts when it is exactly one JSON object whose scrubbed
# site_name is a music site; the artist name is scrubbed by the name rule and matched whole and
# case-insensitively against the alias index; play counts lose brackets, quotes, escapes, spaces and
# both kinds of comma, expand 万 and 亿, and round half up (present but blank is 0).
LISTED_ARTIST_SONG_PLAYS_SQL = f"""
WITH raw AS (
    SELECT id, remark, unnest(string_split(artistname, ',')) AS entry_raw,
           generate_subscripts(string_split(artistname, ','), 1) AS pos
    FROM artist_alias WHERE artistname IS NOT NULL
), usable AS (
    SELECT id, remark, pos, trim(entry_raw) AS entry FROM raw
    WHERE trim(entry_raw) <> '' AND lower(trim(entry_raw)) <> 'null'
), canon AS (
    SELECT id, arg_min(entry, pos) AS canonical FROM usable GROUP BY id
), alias_index AS (
    SELECT alias, arg_max(canonical, id) AS canonical
    FROM (SELECT lower(u.entry) AS alias, c.canonical, u.id FROM usable u JOIN canon c USING (id))
    GROUP BY alias
), objects AS (
    SELECT line FROM crawl_lines
    WHERE folder = 'gequ' AND line LIKE '{{%}}' AND json_valid(line) AND json_type(line) = 'OBJECT'
), fields AS (
    SELECT nullif(json_extract_string(line, '$.site_name'), '[""]') AS site_raw,
           nullif(json_extract_string(line, '$.artist_name'), '[""]') AS name_raw,
           nullif(json_extract_string(line, '$.play_counts'), '[""]') AS plays_raw
    FROM objects
), scrubbed AS (
    SELECT nullif({scrub_sql("site_raw", " \\t\\x{00A0}", "")}, '') AS site,
           nullif({scrub_sql("name_raw", "\\t\\x{00A0}", ",")}, '') AS name,
           {scrub_sql("plays_raw", " \\t,，\\x{00A0}", "")} AS plays
    FROM fields
), songs AS (
    SELECT a.canonical,
           CASE WHEN s.plays = '' THEN 0
                WHEN regexp_full_match(s.plays, '[0-9.]+(万|亿)?') THEN
                    CAST(round(TRY_CAST(regexp_extract(s.plays, '^([0-9.]+)', 1) AS DECIMAL(38, 8))
                         * CASE WHEN s.plays LIKE '%万' THEN 10000 WHEN s.plays LIKE '%亿' THEN 100000000 ELSE 1 END)
                         AS BIGINT)
           END AS play_counts
    FROM scrubbed s JOIN alias_index a ON lower(s.name) = a.alias
    WHERE s.site IN ('xiami_music', 'douban_music', 'qq_music', 'wangyiyun_music')
)
SELECT canonical AS artist_name, CAST(sum(play_counts) AS BIGINT) AS total_plays, count(*) AS rows
FROM songs GROUP BY canonical
"""
