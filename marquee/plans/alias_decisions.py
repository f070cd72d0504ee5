"""Merging curators' decisions on crawled names into the artist alias table.

Only new aliases can change how a crawled row resolves, and only rows that no alias matched before.
So those rows alone are looked up again, against the new aliases alone; the result equals resolving
every row under both tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import java_trim, scrub_name
from marquee.operators.resolve import attribute_by_tags
from marquee.plans.tables import TAG_PRODUCTS


def accepted_aliases(decisions: DataFrame, index: DataFrame) -> DataFrame:
    """The names that decisions add to the alias index, in its columns, with the decision's id negated.

    A name's latest decision counts (unknown times are oldest, the highest id settles ties). It adds the
    name when it accepts it for a listed artist and no alias has that name yet.
    """
    name = F.lower(java_trim(scrub_name(F.col("name"))))
    named = decisions.select(name.alias("alias"), "decision_id", "decided_at", F.lower(java_trim("decision")).alias("decision"),
                             F.lower(java_trim("artist")).alias("_artist"))
    usable = named.where((F.col("alias") != "") & (F.col("alias") != "null") & ~F.col("alias").contains(","))
    recency = F.struct(F.col("decided_at").isNotNull(), "decided_at", "decision_id")
    last = usable.groupBy("alias").agg(F.max_by(F.struct("decision_id", "decision", "_artist"), recency).alias("_d")).select("alias", "_d.*")
    artists = index.select(F.col("alias").alias("_artist"), "canonical", "artist_note")
    new = last.where("decision = 'accept'").join(index.select("alias"), "alias", "left_anti")
    return new.join(artists, "_artist").select("alias", "canonical", "artist_note", (-F.col("decision_id")).alias("id"))


def extended_aliases(aliases: DataFrame, accepted: DataFrame) -> DataFrame:
    """The alias table with a row for each accepted name. These rows' ids are below all others, so an
    existing alias keeps its artist and note."""
    rows = accepted.select("id", F.lit("curation").alias("platform"), F.concat_ws(",", "canonical", "alias").alias("artistname"),
                           F.col("artist_note").alias("remark"))
    return aliases.select(rows.columns).unionByName(rows)


def newly_resolved(tables: dict[str, DataFrame], accepted: DataFrame) -> DataFrame:
    """Rows that only the accepted aliases resolve: ``line_id, job, product, dt, old_name, new_name``.

    ``tables`` are artist tables resolved without them. ``music_videos`` needs its tags, by which some
    sites' rows are attributed.
    """
    # A row attributed by its tags is looked up once more under its new artist's name.
    names = accepted.select(F.lower("canonical").alias("alias"), "canonical", "artist_note", "id")
    index = accepted.unionByName(names).groupBy("alias").agg(F.max_by(F.struct("canonical", "artist_note", "id"), "id").alias("_w")).select(
        "alias", "_w.*").persist()
    out = []
    for job, rows in tables.items():
        tags = F.col("style_classify") if job == "music_videos" else F.lit(None).cast("string")
        missed = rows.where("isdisplay = 0").select("line_id", "product", "dt", "artist_name", F.col("artist_name").alias("old_name"), tags.alias("_tag_text"))
        found = attribute_by_tags(missed, index, F.col("_tag_text"), F.lit(job == "music_videos") & F.col("product").isin(TAG_PRODUCTS))
        out.append(found.where("isdisplay = 1").select("line_id", F.lit(job).alias("job"), "product", "dt", "old_name",
                                                       F.col("artist_name").alias("new_name")))
    return reduce(DataFrame.unionByName, out)
