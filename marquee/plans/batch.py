"""The scheduled monthly run: every crawl table from one shared parse of the crawl.

The crawl is parsed once, with the union of the keys all jobs read, and written as a table of the
run. That table cuts the lineage: each job reads it instead of re-parsing the JSON, and an
executor lost later recomputes from it, not from the raw lines. Bad lines go to a quarantine table
with their text. All tables of a run become current together, when the last of them is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.dates import day_before
from marquee.plans import specs
from marquee.plans import tables as jobs
from marquee.session import scratch_path
from marquee.sources import warehouse
from marquee.sources.crawl import BAD_JSON, key_columns, parse_texts

# The monthly tables and the crawl folder each is made from.
FOLDERS = {
    "songs": "gequ", "artist_profiles": "artist", "albums": "album", "music_videos": "mv", "movies": "movie",
    "tv_series": "tv", "variety_shows": "media_show", "episodes": "media_sp", "best_episodes": "media_sp",
    "concerts": "concert", "box_office": "piaofang", "social_accounts": "weibotieba", "popularity_index": "index_mark",
}
MONTHLY_JOBS = list(FOLDERS)
# Each table's partition columns; the first one holds the month or, for episodes, the stamp of the run.
LEVELS = {name: ["event_day"] if name == "popularity_index" else ["dt", "product"] for name in MONTHLY_JOBS}
# Jobs of a run that are written at the same time: many of a month's tables are too small to fill a cluster.
AT_ONCE = 4


def keys_of(folders: list[str]) -> list[str]:
    """Every key that the jobs of the given folders read."""
    keys = [k for spec in specs.CRAWL_SPECS.values() if spec.folder in folders for k in spec.keys]
    if "index_mark" in folders:
        keys += specs.INDEX_KEYS
    return list(dict.fromkeys(k for k in keys if k != "site_name"))


def shared_parse(crawl: DataFrame, folders: list[str], path: str, by: tuple[str, ...] = ("folder",)) -> DataFrame:
    """Parse every line once and store it by folder, so each job reads its own part; the raw text is
    kept only for bad lines. With ``dt`` in ``by``, months can be read one by one too."""
    parsed = parse_texts(crawl, keys_of(folders), keep_line=True)
    parsed = parsed.withColumn("line", F.when(F.col("status") == BAD_JSON, F.col("line")))
    parsed.write.partitionBy(*by).parquet(path)
    return key_columns(parsed.sparkSession.read.schema(parsed.schema).parquet(path))


def months_of(crawl: DataFrame) -> list[str]:
    return sorted(r[0] for r in crawl.select("dt").distinct().collect())


def table_rows(crawl: DataFrame, aliases: DataFrame, forum_aliases: DataFrame, names: list[str],
               run_dates: dict[str, str] | None = None, by: tuple[str, ...] = ("folder",)) -> dict[str, DataFrame]:
    """The rows of the named monthly tables from one parse of the crawl, and its bad lines as
    ``quarantine``. ``run_dates`` (``yyyy-MM-dd``) stamp episode tables with the day before. ``by`` are
    the columns that the parsed lines are stored by."""
    folders, dates = sorted({FOLDERS[name] for name in names}), run_dates or {}
    parsed = shared_parse(crawl.where(F.col("folder").isin(folders)), folders, scratch_path(crawl.sparkSession, "parsed"), by)
    rows = parsed.drop("line")
    # The alias indexes are small dimensions; each is built once for the run and shared by every
    # job that resolves names.
    aliases = jobs.alias_index(aliases).persist()
    forum_aliases = jobs.alias_index(forum_aliases, include_canonical=False).persist()
    jobs_of = {
        "songs": lambda: jobs.songs(rows, aliases),
        "artist_profiles": lambda: jobs.artist_profiles(rows, aliases),
        "albums": lambda: jobs.albums(rows, aliases),
        "music_videos": lambda: jobs.music_videos(rows, aliases),
        "movies": lambda: jobs.movies(rows),
        "tv_series": lambda: jobs.tv_series(rows),
        "variety_shows": lambda: jobs.variety_shows(rows),
        "episodes": lambda: jobs.episodes(rows, dates.get("episodes")),
        "best_episodes": lambda: jobs.best_episodes(rows, dates.get("best_episodes")),
        "concerts": lambda: jobs.concerts(rows),
        "box_office": lambda: jobs.box_office(rows),
        "social_accounts": lambda: jobs.social_accounts(rows, forum_aliases),
        "popularity_index": lambda: jobs.popularity_index(rows),
    }
    with ThreadPoolExecutor(AT_ONCE) as pool:
        out = dict(zip(names, pool.map(lambda name: jobs_of[name](), names)))
    out["quarantine"] = parsed.where(F.col("status") == BAD_JSON).select(
        "line_id", "folder", "dt", "fetched_at", F.col("status").alias("reason"), "line")
    return out


def write_tables(rows: dict[str, DataFrame], out: str, stamps: dict[str, list[str]],
                 database: dict[str, DataFrame] | None = None) -> warehouse.Entries:
    """Write tables under ``out`` and make all of them current in one step.

    ``stamps`` are the months that each table's rows stand for: they are replaced whole, also where no
    row is left. ``database`` has back-fill rows by table, which become current in the same step.
    """
    def written(name: str) -> warehouse.Entries:
        level, *inner = LEVELS.get(name, ["dt"])
        return warehouse.write_run(rows[name], out, name, stamps[name], level=level, inner=tuple(inner))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        parts = [*pool.map(written, rows), *pool.map(lambda f: filled_run(f[1], out, f[0]), (database or {}).items())]
    entries = reduce(lambda a, b: a | b, parts)
    warehouse.commit(next(iter(rows.values())).sparkSession, out, entries)
    return entries


def filled_run(rows: DataFrame, out: str, name: str) -> warehouse.Entries:
    """Write database rows of a table beside its crawled ones."""
    return warehouse.write_run(rows, out, name, months_of(rows), source="database")


def run_crawl_month(crawl: DataFrame, aliases: DataFrame, forum_aliases: DataFrame, out: str) -> DataFrame:
    """Write the thirteen monthly tables and the quarantine under ``out``; return the rows written
    per (job, dt, product)."""
    rows = table_rows(crawl, aliases, forum_aliases, MONTHLY_JOBS)
    write_tables(rows, out, dict.fromkeys(rows, months_of(crawl)))
    spark = crawl.sparkSession

    def stored(name: str) -> DataFrame:
        # Naming only partition columns counts rows from the files' row counts.
        names = StructType.fromDDL(", ".join(f"{c} string" for c in LEVELS[name]))
        return warehouse.read_table(spark, out, name, names, source="crawl", level=LEVELS[name][0])

    return stamped(stored).groupBy(F.col("table_name").alias("job"), "dt", "product").agg(F.count(F.lit(1)).alias("rows"))


def stamped(table: Callable[[str], DataFrame]) -> DataFrame:
    """``table_name, dt, product`` of every row of the monthly tables, with ``source`` where they have it."""
    out = []
    for name in MONTHLY_JOBS:
        rows = table(name)
        product = F.col("product") if "product" in LEVELS[name] else F.lit(None).cast("string").alias("product")
        out.append(rows.select(F.lit(name).alias("table_name"), F.col(LEVELS[name][0]).alias("dt"), product,
                               *[c for c in rows.columns if c == "source"]))
    return reduce(DataFrame.unionByName, out)


def published_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Crawled and database rows per published table, dt and product."""
    of = lambda source: F.count(F.when(F.col("source") == source, 1))
    return stamped(lambda name: spark.table(f"{catalog}.{name}")).groupBy("table_name", "dt", "product").agg(
        of("crawl").alias("crawl_rows"), of("database").alias("database_rows"))


def load_months(crawl: DataFrame, aliases: DataFrame, forum_aliases: DataFrame, out: str, months: list[str], catalog: str,
                database: dict[str, DataFrame] | None = None, run_date: str | None = None) -> None:
    """Load months of the crawl into the warehouse ``out``, one after the other, and publish its tables
    in the database ``catalog``.

    Loading a month again replaces it and nothing else. ``database`` has back-fill rows by table, which
    are loaded with the month that they are stamped with; those of earlier loads stay. ``run_date`` stamps
    the episodes with the day before it and is by default each month's first day.
    """
    rows = table_rows(crawl.where(F.col("dt").isin(months)), aliases, forum_aliases, MONTHLY_JOBS, by=("folder", "dt"))
    schemas = {name: rows[name].schema for name in MONTHLY_JOBS}
    for month in months:
        stamp = day_before(run_date or f"{month[:4]}-{month[4:6]}-{month[6:]}")
        part = {name: df.where(F.col(LEVELS.get(name, ["dt"])[0]) == month) for name, df in rows.items()}
        part["episodes"] = part["episodes"].withColumn("dt", F.lit(stamp))
        filled = {name: df.where(F.col("dt") == month) for name, df in (database or {}).items()}
        entries = write_tables(part, out, dict.fromkeys(part, [month]) | {"episodes": [stamp]}, filled)
        warehouse.publish(crawl.sparkSession, out, catalog, schemas, entries, LEVELS)
