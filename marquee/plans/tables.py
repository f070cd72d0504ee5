"""The monthly crawl table jobs as DataFrame functions.

Each job filters the crawl to its folder (pushed into the Parquet scan), parses each line once,
routes sites, conforms every site's layout with one ``select`` and, where the table names
artists, resolves them against the broadcast alias index. Crawl rows are never shuffled except
by the three deduplicating jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import previous_month_stamp
from marquee.functions.series import align_series
from marquee.functions.text import scrub_name, scrub_text
from marquee.operators.conform import TableSpec, conform_sites, route_sites
from marquee.operators.dedupe import distinct_records, keep_most_complete, merge_vendor_listings
from marquee.operators.resolve import (
    attribute_by_tags,
    build_alias_index,
    resolve_artists,
)
from marquee.plans import specs
from marquee.sources.crawl import BAD_JSON, OK, any_present, parse_crawl, quarantine


def folder_lines(crawl: DataFrame, folder: str) -> DataFrame:
    return crawl.where(F.col("folder") == folder)


def is_parsed(crawl: DataFrame) -> bool:
    """True for the output of ``parse_crawl`` (shared by several jobs), false for raw lines."""
    return "status" in crawl.columns


def parse_for(crawl: DataFrame, spec: TableSpec, keep_line: bool = False) -> DataFrame:
    """Parse a table's folder, keeping only the keys its rules read. An already parsed crawl (one
    parse shared by every job of a run) is only narrowed to the folder."""
    if is_parsed(crawl):
        return folder_lines(crawl, spec.folder)
    return parse_crawl(folder_lines(crawl, spec.folder), spec.keys, keep_line=keep_line)


def kept_records(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Well-formed records the table takes: a routed site, or for site-less tables any object
    with at least one wanted key."""
    if spec.routes is None:
        keys = ["site_name", *[k for k in spec.keys if k != "site_name"]]
        return parsed.where((F.col("status") != BAD_JSON) & any_present(keys))
    return parsed.where(F.col("status") == OK)


def conformed(crawl: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of one crawl table before artist resolution: ``line_id``, the columns, product, dt."""
    p = parse_for(crawl, spec)
    routed = route_sites(kept_records(p, spec), spec.routes, spec.fixed_product)
    return conform_sites(routed, spec, extra=["line_id"])


def table_quarantine(crawl: DataFrame, spec: TableSpec) -> DataFrame:
    """The folder's lines that are not one well-formed JSON object, with their text."""
    return quarantine(parse_crawl(folder_lines(crawl, spec.folder), [], keep_line=True))


def alias_index(aliases: DataFrame, include_canonical: bool = True) -> DataFrame:
    """The broadcast-checked alias index of an alias table, or ``aliases`` itself when it already is
    one (a run that resolves several tables builds the index once and passes it to each job)."""
    if is_alias_index(aliases):
        return aliases
    return build_alias_index(aliases, include_canonical)


def is_alias_index(df: DataFrame) -> bool:
    return {"alias", "canonical", "artist_note"} <= set(df.columns)


def _resolved(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    out = resolve_artists(rows, alias_index(aliases))
    return out


def _order(df: DataFrame, spec: TableSpec, with_line: bool = True, resolved: bool = False,
           extra: tuple[str, ...] = ()) -> DataFrame:
    cols = (["line_id"] if with_line else []) + [c for c, _, _ in spec.columns]
    if resolved:
        cols += ["isdisplay", "artist_note"]
    return df.select(*cols, "product", "dt", *extra)


def songs(crawl: DataFrame, aliases: DataFrame) -> DataFrame:
    """Song statistics of four music sites with artists resolved to canonical listed names."""
    return _order(_resolved(conformed(crawl, specs.SONGS), aliases), specs.SONGS, resolved=True)


def artist_profiles(crawl: DataFrame, aliases: DataFrame) -> DataFrame:
    """Artist profile counts of the three artist sites, resolved to canonical names."""
    return _order(_resolved(conformed(crawl, specs.ARTISTS), aliases), specs.ARTISTS, resolved=True)


def albums(crawl: DataFrame, aliases: DataFrame) -> DataFrame:
    """Albums of two music sites with caption counts and resolved artists."""
    return _order(_resolved(conformed(crawl, specs.ALBUMS), aliases), specs.ALBUMS, resolved=True)


TAG_PRODUCTS = ["bilibili", "acfun"]


def music_videos(crawl: DataFrame, aliases: DataFrame, keep_input: bool = False) -> DataFrame:
    """Music videos of eight sites; bilibili and acfun rows are attributed by their tags.

    ``keep_input`` adds ``input_artist_name``, the cleaned name as crawled, before resolution.
    """
    rows = conformed(crawl, specs.MUSIC_VIDEOS).withColumn("input_artist_name", F.col("artist_name"))
    by_tags = F.col("product").isin(TAG_PRODUCTS)
    out = attribute_by_tags(rows, alias_index(aliases), F.col("style_classify"), by_tags, spread_by=["line_id"])
    return _order(out, specs.MUSIC_VIDEOS, resolved=True, extra=("input_artist_name",) if keep_input else ())


def movies(crawl: DataFrame) -> DataFrame:
    """Films of eight video and review sites in one schema."""
    return _order(conformed(crawl, specs.MOVIES), specs.MOVIES)


def tv_series(crawl: DataFrame) -> DataFrame:
    """Series of eight sites with total and aired episode counts."""
    return _order(conformed(crawl, specs.TV_SERIES), specs.TV_SERIES)


def variety_shows(crawl: DataFrame) -> DataFrame:
    """Variety shows of seven sites, labels stripped from counts."""
    return _order(conformed(crawl, specs.VARIETY_SHOWS), specs.VARIETY_SHOWS)


def episodes(crawl: DataFrame, run_date: str | None = None) -> DataFrame:
    """Every episode record of five sites with names and air dates recovered from titles.

    The table is stamped with the day before the run date. Without a run date each month's lines
    are taken to run on the day after the month began, so the stamp is the month's own ``dt``.
    """
    rows = conformed(crawl, specs.EPISODES)
    if run_date is not None:
        rows = rows.withColumn("dt", F.date_format(F.date_sub(F.to_date(F.lit(run_date)), 1), "yyyyMMdd"))
    return _order(rows, specs.EPISODES)


EPISODE_KEYS = ["dt", "site_name", "show_name", "host", "guest"]


def best_episodes(crawl: DataFrame, run_date: str | None = None) -> DataFrame:
    """The most complete episode record per (dt, site, show name, host, guest)."""
    return best_episodes_of(episodes(crawl, run_date))


def best_episodes_of(episode_rows: DataFrame) -> DataFrame:
    """Reduce episode rows to the highest-scoring one per key (score: comments + favourites +
    down-votes, null as 0); ties go to the smallest row on the other columns."""
    rows = episode_rows.drop("line_id")
    # The site name settles the product. As a key it spares readers of keys alone the choice of a row.
    best = keep_most_complete(rows, [*EPISODE_KEYS, "product"], ["comment_counts", "fav_counts", "step_counts"])
    return _order(best, specs.EPISODES, with_line=False)


def concerts(crawl: DataFrame) -> DataFrame:
    """Listings of two ticket vendors, one per (dt, performer, time); damai wins a shared listing."""
    rows = conformed(crawl, specs.CONCERTS).drop("line_id")
    merged = merge_vendor_listings(rows, ["dt", "performer", "concert_time"], preferred="damai_concert")
    return _order(merged, specs.CONCERTS, with_line=False)


def box_office(crawl: DataFrame) -> DataFrame:
    """Distinct box-office records with daily and total takings as integers."""
    rows = conformed(crawl, specs.BOX_OFFICE).drop("line_id")
    return _order(distinct_records(rows), specs.BOX_OFFICE, with_line=False)


def social_accounts(crawl: DataFrame, forum_aliases: DataFrame) -> DataFrame:
    """Microblog and forum counts; forum names resolve through the forum alias table, microblog
    rows are always displayed."""
    rows = conformed(crawl, specs.SOCIAL)
    forum = F.col("product") == "tieba"
    resolved = resolve_artists(rows, alias_index(forum_aliases, include_canonical=False), asked=forum)
    return _order(resolved.withColumn("isdisplay", F.when(forum, F.col("isdisplay")).otherwise(1)), specs.SOCIAL,
                  resolved=True)


def popularity_index(crawl: DataFrame, with_fetch: bool = False) -> DataFrame:
    """One index series per record: points aligned by position, stamped with the previous month.

    ``with_fetch`` adds the line's ``fetched_at``, which the current-record merge orders by.
    """
    parsed = folder_lines(crawl, "index_mark")
    if not is_parsed(crawl):
        parsed = parse_crawl(parsed, specs.INDEX_KEYS)
    kept = parsed.where((F.col("status") != BAD_JSON) & any_present(specs.INDEX_KEYS))
    pc = scrub_text(F.col("pc_zhishu"))
    mobile = scrub_text(F.col("mobile_zhishu"))
    total = scrub_text(F.col("total_zhihu"))
    none = F.lit(None).cast("string")
    return kept.select(
        "line_id",
        none.alias("id"),
        none.alias("artist_id"),
        scrub_text(F.col("site_name")).alias("site_id"),
        F.coalesce(scrub_name(F.col("artist_title")), scrub_name(F.col("find_name"))).alias("artist_title"),
        none.alias("artist_url"),
        none.alias("artist_img"),
        align_series(pc, mobile, total).alias("zhishu_time"),
        total.alias("total_zhishu"),
        pc.alias("pc_zhishu"),
        mobile.alias("mobile_zhishu"),
        none.alias("ctime"),
        previous_month_stamp(F.col("dt")).alias("utime"),
        F.col("dt").alias("event_day"),
        *(["fetched_at"] if with_fetch else []),
    )


def index_points(index_rows: DataFrame) -> DataFrame:
    """One row per point of each index record: ``line_id, site_id, artist, day, pc, mobile, total``."""
    return index_rows.select(
        "line_id", "site_id", F.col("artist_title").alias("artist"), "event_day",
        F.inline("zhishu_time"),
    )


# Site names of a per-site music report and the product folder each is routed to.
REPORT_ROUTES = {"qq_music": "qq", "wangyiyun_music": "wangyi", "douban_music": "douban", "xiami_music": "xiami"}


def route_report(report: DataFrame) -> DataFrame:
    """Keep report rows of the four music sites and set ``product`` from the site name."""
    rows = report.drop("product") if "product" in report.columns else report
    lookup = F.create_map(*[F.lit(x) for kv in REPORT_ROUTES.items() for x in kv])
    return rows.where(F.col("site_name").isin(list(REPORT_ROUTES))).withColumn(
        "product", F.try_element_at(lookup, F.col("site_name"))
    )
