"""The monthly tables as written tables: each job replaces its months and returns the table.

``tables`` is the folder of the input tables. ``out`` is the warehouse, the folder that holds the
monthly tables; without it a trial run writes to a fresh one. A crawl job replaces each month of its
lines whole and puts the lines it could not parse into ``<table>_quarantine``. Database rows stand
beside the crawled ones and are replaced apart from them, so crawl jobs and back-fills can run in any
order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import catalog
from marquee.functions.dates import day_before
from marquee.plans import audits, batch, reports, works
from marquee.session import scratch_path
from marquee.sources import warehouse


def _written(spark: SparkSession, tables: str, out: str | None, name: str, run_date: str | None = None) -> DataFrame:
    out, crawl = out or scratch_path(spark, name), catalog.crawl(spark, tables)
    rows = batch.table_rows(crawl, catalog.artist_alias(spark, tables), catalog.forum_alias(spark, tables), [name],
                            {name: run_date} if run_date else None)
    months = batch.months_of(crawl)
    batch.write_tables({name: rows[name], f"{name}_quarantine": rows["quarantine"]}, out,
                       {name: [day_before(run_date)] if run_date else months, f"{name}_quarantine": months})
    return warehouse.read_table(spark, out, name, rows[name].schema, source="crawl", level=batch.LEVELS[name][0])


def songs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "songs")


def artist_profiles(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "artist_profiles")


def albums(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "albums")


def music_videos(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "music_videos")


def movies(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "movies")


def tv_series(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "tv_series")


def variety_shows(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "variety_shows")


def episodes(spark: SparkSession, tables: str, out: str | None = None, run_date: str | None = None) -> DataFrame:
    """``run_date`` (``yyyy-MM-dd``) stamps the rows with the day before it."""
    return _written(spark, tables, out, "episodes", run_date)


def best_episodes(spark: SparkSession, tables: str, out: str | None = None, run_date: str | None = None) -> DataFrame:
    """``run_date`` (``yyyy-MM-dd``) stamps the rows with the day before it."""
    return _written(spark, tables, out, "best_episodes", run_date)


def concerts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "concerts")


def box_office(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "box_office")


def social_accounts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "social_accounts")


def popularity_index(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _written(spark, tables, out, "popularity_index")


def _filled(rows: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write database rows into the table ``name`` and return those of the table."""
    spark, out = rows.sparkSession, out or scratch_path(rows.sparkSession, "backfill")
    warehouse.commit(spark, out, batch.filled_run(rows, out, name))
    return warehouse.read_table(spark, out, name, rows.schema, source="database")


def backfill_tv_series(spark: SparkSession, tables: str, out: str | None = None,
                       run_month: str = catalog.RUN_MONTH) -> DataFrame:
    return _filled(catalog.backfill_tv_series(spark, tables, run_month), "tv_series", out)


def backfill_movies(spark: SparkSession, tables: str, out: str | None = None,
                    run_month: str = catalog.RUN_MONTH) -> DataFrame:
    return _filled(catalog.backfill_movies(spark, tables, run_month), "movies", out)


def backfill_variety_shows(spark: SparkSession, tables: str, out: str | None = None,
                           run_month: str = catalog.RUN_MONTH) -> DataFrame:
    return _filled(catalog.backfill_variety_shows(spark, tables, run_month), "variety_shows", out)


def backfill_concerts(spark: SparkSession, tables: str, out: str | None = None,
                      run_month: str = catalog.RUN_MONTH) -> DataFrame:
    return _filled(catalog.backfill_concerts(spark, tables, run_month), "concerts", out)


def series_with_backfill(spark: SparkSession, tables: str, out: str | None = None,
                         run_month: str = catalog.RUN_MONTH) -> DataFrame:
    """The run month's crawled and database series in one written table, counted per source."""
    out = out or scratch_path(spark, "series")
    tv_series(spark, tables, out)
    backfill_tv_series(spark, tables, out, run_month)
    both = warehouse.read_table(spark, out, "tv_series", StructType.fromDDL("dt string, product string, source string"))
    return reports.rows_per_partition(both.where(F.col("dt") == run_month), ["dt", "product", "source"])


def crawl_intake(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every line's status, with the lines that are no JSON object written to ``quarantine``."""
    out = out or scratch_path(spark, "intake")
    lines = audits.crawl_intake(catalog.crawl(spark, tables), keep_line=True)
    kept = lines.withColumn("line", F.when(F.col("status") == "bad_json", F.col("line")))
    months = batch.months_of(catalog.crawl(spark, tables))
    intake = warehouse.write_run(kept, out, "intake", months, inner=())
    warehouse.commit(spark, out, intake)
    stored = warehouse.read_table(spark, out, "intake", kept.schema)
    bad = stored.where(F.col("status") == "bad_json").select("line_id", "folder", "dt", "fetched_at",
                                                             F.col("status").alias("reason"), "line")
    warehouse.commit(spark, out, warehouse.write_run(bad, out, "quarantine", months, inner=()))
    return stored.drop("fetched_at", "line")


def monthly_work_changes(spark: SparkSession, tables: str, out: str | None = None, months: list[str] | None = None) -> DataFrame:
    """The change feed of works as the written table ``work_changes``: what is new, gone or back on each site.

    ``months`` writes only some of the crawl's months, again or for the first time; others stay as they are.
    """
    out = out or scratch_path(spark, "changes")
    feed = works.monthly_work_changes(catalog.works_by_month(spark, tables))
    months = months or batch.months_of(catalog.crawl(spark, tables))
    warehouse.commit(spark, out, warehouse.write_run(feed.where(F.col("dt").isin(months)), out, "work_changes", months, inner=()))
    return warehouse.read_table(spark, out, "work_changes", feed.schema).select(
        "job", "product", "artist_name", "title", "dt", "change", "plays", "gained")


def warehouse_refresh(spark: SparkSession, tables: str, out: str | None = None, months: list[str] | None = None,
                      run_date: str | None = None) -> DataFrame:
    """The scheduled load: the crawl's months, oldest first, and the database copies with the newest one.

    Each month is one run of its own over the warehouse ``out``, where it finds what earlier runs left.
    ``months`` loads only some of the crawl's months, again or for the first time; ``run_date``
    (``yyyy-MM-dd``) is by default each month's first day. Returns crawled and database rows per table,
    dt and product, read from the published tables, which stand in a catalog database named after ``out``.
    """
    out = out or scratch_path(spark, "warehouse")
    crawl = catalog.crawl(spark, tables)
    known = batch.months_of(crawl)
    newest = known[-1] if known else catalog.RUN_MONTH
    database = {
        "tv_series": catalog.backfill_tv_series(spark, tables, newest), "movies": catalog.backfill_movies(spark, tables, newest),
        "variety_shows": catalog.backfill_variety_shows(spark, tables, newest),
        "concerts": catalog.backfill_concerts(spark, tables, newest),
    }
    name = warehouse.catalog_name(out)
    batch.load_months(crawl, catalog.artist_alias(spark, tables), catalog.forum_alias(spark, tables), out, months or known, name,
                      database, run_date)
    return batch.published_counts(spark, name)
