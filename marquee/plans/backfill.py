"""Back-filling crawl tables from database copies.

Each back-fill keeps the rows of the sites that have a crawl route, renames columns into the
crawl table's schema and applies only the type rule: ``''`` and the text ``null`` become null,
counts are parsed (``,``, 万 and 亿 expanded) into BIGINT and scores into DOUBLE. The rows are
stamped with the run month and the crawl table's product, so they union by name with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.counts import parse_count_text
from marquee.functions.text import java_trim
from marquee.plans import specs


def typed_text(c: Column) -> Column:
    """'' and the text 'null' are missing."""
    return F.when(~c.isin("", "null"), c)


def typed_count(c: Column) -> Column:
    t = typed_text(c)
    return F.when(t.isNotNull(), parse_count_text(java_trim(F.translate(t, ",， ", ""))))


def typed_score(c: Column) -> Column:
    return java_trim(typed_text(c)).try_cast("double")


def _reshape(
    legacy: DataFrame,
    spec,
    sites: dict[str, str],
    mapping: dict[str, Column],
    run_month: str,
) -> DataFrame:
    """Keep mapped site ids, then build every target column from ``mapping`` (missing -> null)."""
    routes = spec.routes
    site_lookup = F.create_map(*[F.lit(x) for kv in sites.items() for x in kv])
    product_lookup = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    kept = legacy.where(F.col("site_id").isin(list(sites))).withColumn(
        "_site", F.try_element_at(site_lookup, F.col("site_id"))
    )
    cols = []
    for name, typ, _ in spec.columns:
        if name == "site_name":
            expr = F.col("_site")
        elif name in mapping:
            src = mapping[name]
            expr = typed_count(src) if typ == "bigint" else typed_score(src) if typ == "double" else typed_text(src)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(typ).alias(name))
    return kept.select(
        *cols,
        F.try_element_at(product_lookup, F.col("_site")).alias("product"),
        F.lit(run_month).alias("dt"),
    )


def backfill_tv_series(legacy: DataFrame, run_month: str) -> DataFrame:
    """Database series of sites 1 and 2 in the series table's schema; genre falls back to tag."""
    c = F.col
    genre = F.when(c("tv_type").isNull() | (F.trim(c("tv_type")) == "") | (c("tv_type") == "null"), c("tv_tag")) \
        .otherwise(c("tv_type"))
    mapping = {
        "tv_name": c("tv_title"), "tv_counts": c("tv_series"), "firstplay_time": c("first_play_time"),
        "score_level": c("score"), "primary_stars": c("masterstar"), "area": c("region"),
        "play_counts": c("play_amount"), "director": c("director"), "introduce": c("introduce"),
        "screenwriter": c("screenwriter"), "language": c("language"), "style_classify": genre,
    }
    return _reshape(legacy, specs.TV_SERIES, {"1": "aiqiyi_tv", "2": "tencent_tv"}, mapping, run_month)


def backfill_movies(legacy: DataFrame, run_month: str) -> DataFrame:
    """Database films of site 1 in the movie table's schema."""
    c = F.col
    mapping = {
        "movie_name": c("mv_title"), "publish_time": c("first_play_time"), "primary_stars": c("masterstar"),
        "style_classify": c("mv_tag"), "play_counts": c("play_amount"), "score_level": c("score"),
        "director": c("director"), "language": c("language"), "introduce": c("introduce"),
    }
    return _reshape(legacy, specs.MOVIES, {"1": "aiqiyi_movie"}, mapping, run_month)


def backfill_variety_shows(legacy: DataFrame, run_month: str) -> DataFrame:
    """Database shows of site 1 in the variety show table's schema."""
    c = F.col
    mapping = {
        "update_time": c("periods"), "first_show": c("periods"), "play_counts": c("play_amount"),
        "fans_counts": c("follow_acount"), "show_introduce": c("introduce"), "show_name": c("vv_title"),
        "style_classify": c("vv_tag"), "host": c("emcee"), "score_level": c("score"),
    }
    return _reshape(legacy, specs.VARIETY_SHOWS, {"1": "aiqiyi_show"}, mapping, run_month)


def backfill_concerts(legacy: DataFrame, run_month: str) -> DataFrame:
    """Database concerts of sites 4 and 5 in the concert table's schema, unmerged."""
    c = F.col
    mapping = {k: c(k) for k in ["concert_price", "performer", "ship_city", "concert_place", "concert_title",
                                 "concert_time"]}
    return _reshape(legacy, specs.CONCERTS, {"4": "yongle_concert", "5": "damai_concert"}, mapping, run_month)
