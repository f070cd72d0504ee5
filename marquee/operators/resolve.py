"""Resolving crawled artist names to canonical listed names.

The alias table lists ``canonical,alias,alias,…`` per row. It is expanded once into an index of
lower-cased aliases; crawled names then match it whole and case-insensitively with a left join, so
no crawled row is ever dropped. Adaptive execution broadcasts the index while its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import java_trim


def alias_entries(aliases: DataFrame) -> DataFrame:
    """One row per usable entry: ``id``, ``pos`` among usable entries, trimmed ``entry``, ``remark``.

    Entries are trimmed; empty ones and the text ``null`` in any case are skipped.
    """
    exploded = aliases.select(
        "id", "remark", F.posexplode(F.split(F.col("artistname"), ",")).alias("raw_pos", "raw")
    ).select("id", "remark", "raw_pos", java_trim(F.col("raw")).alias("entry"))
    usable = exploded.where((F.col("entry") != "") & (F.lower(F.col("entry")) != "null"))
    return usable


def build_alias_index(aliases: DataFrame, include_canonical: bool = True) -> DataFrame:
    """Expand the alias table to ``alias, canonical, artist_note, id``, one row per alias.

    The canonical name is a row's first usable entry. With ``include_canonical`` it is an alias of
    itself; without (forum tables) only later entries are keys. When rows share an alias the
    highest ``id`` wins.
    """
    entries = alias_entries(aliases)
    first = entries.groupBy("id").agg(F.min("raw_pos").alias("first_pos"))
    canon = (
        entries.join(first, "id")
        .where(F.col("raw_pos") == F.col("first_pos"))
        .select("id", F.col("entry").alias("canonical"))
    )
    keyed = entries.join(first, "id")
    if not include_canonical:
        keyed = keyed.where(F.col("raw_pos") > F.col("first_pos"))
    keyed = keyed.join(canon, "id").select(
        F.lower(F.col("entry")).alias("alias"), "canonical", F.col("remark").alias("artist_note"), "id"
    )
    winner = F.max_by(F.struct("canonical", "artist_note", "id"), F.col("id"))
    return keyed.groupBy("alias").agg(winner.alias("w")).select("alias", "w.canonical", "w.artist_note", "w.id")


def resolve_artists(df: DataFrame, index: DataFrame, col: str = "artist_name", asked: Column | None = None) -> DataFrame:
    """Left join on the whole lower-cased name. Hit: canonical name, ``isdisplay`` 1 and the note.
    Miss: the name kept, ``isdisplay`` 0 and a null note. Row count is unchanged. Rows for which
    ``asked`` is given and false are not looked up and count as misses."""
    idx = index.select(
        F.col("alias").alias("_alias"), F.col("canonical").alias("_canon"), F.col("artist_note").alias("_note")
    )
    name = F.lower(F.col(col)) if asked is None else F.when(asked, F.lower(F.col(col)))
    joined = df.join(idx, name == F.col("_alias"), "left")
    hit = F.col("_alias").isNotNull()
    return joined.withColumns(
        {
            col: F.when(hit, F.col("_canon")).otherwise(F.col(col)),
            "isdisplay": F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int"),
            "artist_note": F.when(hit, F.col("_note")),
        }
    ).drop("_alias", "_canon", "_note")


def contained_alias_winners(tags: DataFrame, index: DataFrame, col: str = "tags") -> DataFrame:
    """For each distinct tag string, the canonical name of the longest alias it contains (ties go
    to the smallest alias). Candidates come from an equi-join on two-character prefixes instead of
    testing every alias against every string; ``contains`` then confirms each candidate."""
    distinct_tags = tags.select(F.col(col).alias("_tags")).where(F.col("_tags").isNotNull()).distinct()
    grams = distinct_tags.select(
        "_tags",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length("_tags"), F.lit(1))),
                lambda i: F.array(F.substring("_tags", i, 1), F.substring("_tags", i, 2)),
            )
        ).alias("_pair"),
    ).select("_tags", F.explode("_pair").alias("_gram")).distinct()
    keyed = index.select(
        "alias", "canonical", F.substring("alias", 1, 2).alias("_gram"), F.length("alias").alias("_len")
    )
    cand = grams.join(keyed, "_gram").where(F.col("_tags").contains(F.col("alias")))
    best = F.min_by(F.struct("canonical", "alias"), F.struct((-F.col("_len")).alias("neg_len"), F.col("alias")))
    return cand.groupBy("_tags").agg(best.alias("w")).select(
        F.col("_tags").alias(col), F.col("w.canonical").alias("tag_artist")
    )


def attribute_by_tags(df: DataFrame, index: DataFrame, tags: Column, by_tags: Column,
                      col: str = "artist_name", spread_by: list[str] | None = None) -> DataFrame:
    """Resolve artists; rows where ``by_tags`` holds are attributed by the aliases in ``tags``.

    Such a row takes the canonical name of the longest alias its lower-cased tags contain (or keeps
    its name when none is contained or the tags are null) and gets flag and note from an exact
    lookup of that name, with no further rename. Other rows resolve as in ``resolve_artists``.
    One row out per row in. ``spread_by`` names columns that tell rows apart, by default all of them;
    rows without tags are spread over the tasks by these.
    """
    tagged = df.withColumns({"_tags": F.when(by_tags, F.lower(tags)), "_by_tags": by_tags})
    winners = contained_alias_winners(tagged, index, "_tags")
    # Rows without tags to look up get a key of their own that no tag string equals: a null key would
    # send all of them to one partition.
    spread = F.coalesce("_tags", F.concat(F.lit("\0"), F.xxhash64(*(spread_by or df.columns)).cast("string")))
    out = tagged.withColumn("_tags", spread).join(winners, "_tags", "left")
    name = F.coalesce(F.col("tag_artist"), F.col(col))
    idx = index.select(
        F.col("alias").alias("_alias"), F.col("canonical").alias("_canon"), F.col("artist_note").alias("_note")
    )
    out = out.withColumn("_name", name).join(idx, F.lower(F.col("_name")) == F.col("_alias"), "left")
    hit = F.col("_alias").isNotNull()
    return out.withColumns(
        {
            col: F.when(F.col("_by_tags") | ~hit, F.col("_name")).otherwise(F.col("_canon")),
            "isdisplay": F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int"),
            "artist_note": F.when(hit, F.col("_note")),
        }
    ).drop("_alias", "_canon", "_note", "_tags", "_by_tags", "tag_artist", "_name")


def exact_alias_map(aliases: DataFrame) -> DataFrame:
    """Case-sensitive alias map ``entry -> canonical`` (trimmed entries, highest id wins)."""
    entries = alias_entries(aliases)
    first = entries.groupBy("id").agg(F.min("raw_pos").alias("first_pos"))
    canon = entries.join(first, "id").where(F.col("raw_pos") == F.col("first_pos")).select(
        "id", F.col("entry").alias("canonical")
    )
    keyed = entries.join(canon, "id").select("entry", "canonical", "id")
    w = F.max_by(F.col("canonical"), F.col("id"))
    return keyed.groupBy("entry").agg(w.alias("canonical"))


def recanonicalize(df: DataFrame, exact_map: DataFrame, col: str = "artist_name") -> DataFrame:
    """Replace a name by its canonical form when it equals an alias exactly; no flag is set."""
    m = exact_map.select(F.col("entry").alias("_entry"), F.col("canonical").alias("_canon"))
    return (
        df.join(m, F.col(col) == F.col("_entry"), "left")
        .withColumn(col, F.coalesce(F.col("_canon"), F.col(col)))
        .drop("_entry", "_canon")
    )


# DuckDB statement of the alias expansion shared by the alias index and the conflict report:
# trimmed, non-blank, non-'null' entries, the first one canonical, aliases lower-cased.
_ALIAS_ENTRIES_SQL = """
WITH raw AS (
    SELECT id, remark, unnest(string_split(artistname, ',')) AS entry_raw,
           generate_subscripts(string_split(artistname, ','), 1) AS pos
    FROM artist_alias
    WHERE artistname IS NOT NULL
), usable AS (
    SELECT id, remark, pos, trim(entry_raw) AS entry FROM raw
    WHERE trim(entry_raw) <> '' AND lower(trim(entry_raw)) <> 'null'
), canon AS (
    SELECT id, arg_min(entry, pos) AS canonical FROM usable GROUP BY id
), keyed AS (
    SELECT lower(u.entry) AS alias, c.canonical, u.remark, u.id FROM usable u JOIN canon c USING (id)
)
"""

# DuckDB statement of what the alias index returns: one row per alias, the highest id wins.
ALIAS_INDEX_SQL = _ALIAS_ENTRIES_SQL + """
SELECT alias, w.canonical AS canonical, w.remark AS artist_note, w.id AS id
FROM (SELECT alias, arg_max({'canonical': canonical, 'remark': remark, 'id': id}, id) AS w
      FROM keyed GROUP BY alias)
"""

# DuckDB statement of what the alias conflict report returns.
ALIAS_CONFLICTS_SQL = _ALIAS_ENTRIES_SQL + """
SELECT alias, count(DISTINCT canonical) AS claimants, arg_max(canonical, id) AS winner, max(id) AS winner_id
FROM keyed
GROUP BY alias
HAVING count(DISTINCT canonical) >= 2
"""
