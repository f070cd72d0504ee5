"""Jobs that write text and read it back return exactly what they wrote."""

from __future__ import annotations

from marquee import catalog


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_songs_export_round_trip(spark, odd_tables):
    back = catalog.export_delimited(spark, odd_tables, sep="\001")
    want = catalog.songs(spark, odd_tables).select(*catalog.EXPORT_COLUMNS)
    assert _rows(back) == _rows(want)


def test_alias_import_round_trip(spark, odd_tables):
    back = catalog.import_aliases(spark, odd_tables)
    cols = ["id", "platform", "artistname", "remark"]
    artist = catalog.artist_alias(spark, odd_tables).select(*cols)
    forum = catalog.forum_alias(spark, odd_tables).select(*cols)
    assert _rows(back.where("kind = 'artist'").select(*cols)) == _rows(artist)
    assert _rows(back.where("kind = 'forum'").select(*cols)) == _rows(forum)
