"""Queries whose result SQL can state, compared with that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from marquee import catalog
from marquee.functions.sites import SITE_ID_LABELS_SQL
from marquee.operators.resolve import ALIAS_CONFLICTS_SQL, ALIAS_INDEX_SQL
from marquee.plans.audits import CRAWL_INTAKE_SQL, DUPLICATE_LINES_SQL, LATE_LINES_SQL, SITE_VOLUME_SQL
from marquee.plans.reports import LISTED_ARTIST_SONG_PLAYS_SQL

TABLES = ["crawl_lines", "artist_alias", "forum_alias", "legacy_series", "legacy_movies", "legacy_shows",
          "legacy_concerts"]

CASES = [
    (catalog.site_volume_by_month, SITE_VOLUME_SQL),
    (catalog.crawl_intake, CRAWL_INTAKE_SQL),
    (catalog.listed_artist_song_plays, LISTED_ARTIST_SONG_PLAYS_SQL),
    (catalog.duplicate_line_audit, DUPLICATE_LINES_SQL),
    (catalog.late_line_audit, LATE_LINES_SQL),
    (catalog.alias_index, ALIAS_INDEX_SQL),
    (catalog.alias_conflicts, ALIAS_CONFLICTS_SQL),
    (catalog.site_id_labels, SITE_ID_LABELS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def run_sql(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, data_dir, folder_name, query, sql):
    folder = os.path.join(data_dir, folder_name)
    got = query(spark, folder)
    want = run_sql(folder, sql, got.columns)
    assert _rows(got.collect()) == _rows(want)
