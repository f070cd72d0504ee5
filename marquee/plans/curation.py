"""Alias curation and genre grouping: suggestions for unmatched names and style-tag clusters.

Unmatched crawled names are compared with the listed aliases through an index on each name's rarest
character bigrams, built so that no pair of the wanted similarity is missed. Pairs that meet there are
scored by the Dice coefficient of their bigram sets, ties by edit distance; the best one wins.

Artists are grouped into genre clusters by the style tags of their songs and videos: tag counts per
artist are partial aggregates (a hot artist is combined inside each task), and each artist joins the
cluster of its dominant tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Smallest Dice coefficient of shared bigrams for a suggestion.
MIN_SIMILARITY = 0.5


def name_form(c: Column) -> Column:
    """Lower case without white space or punctuation: the form names are compared in."""
    return F.regexp_replace(F.lower(c), r"[\s\p{P}\p{S}]+", "")


def bigrams(form: Column) -> Column:
    """Distinct character bigrams of ``^form$`` (the markers give one-letter names two bigrams)."""
    framed = F.concat(F.lit("^"), form, F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length(framed) - 1), lambda i: F.substring(framed, i, 2))
    return F.array_distinct(grams)


def ranked_bigrams(forms: DataFrame, common: DataFrame) -> DataFrame:
    """``form, size, gram, rest``: each form's bigrams, rarest first by ``common`` (``gram, aliases``), with
    the number of its bigrams from that one on."""
    grams = forms.select("form", F.size(bigrams(F.col("form"))).alias("size"), F.explode(bigrams(F.col("form"))).alias("gram"))
    order = Window.partitionBy("form").orderBy(F.coalesce("aliases", F.lit(0)), "gram")
    return grams.join(common, "gram", "left").select(
        "form", "size", "gram", (F.col("size") - F.row_number().over(order) + 1).alias("rest"))


def similar_forms(names: DataFrame, aliases: DataFrame, min_similarity: float) -> DataFrame:
    """``form, a_form, similarity`` of all pairs whose Dice coefficient of bigrams reaches the minimum.

    Of a pair's shared bigrams the rarest decides: all others come after it in both forms, so they cannot
    be more than what is left of either. Pairs for which that is too few are never compared, and bigrams
    too far back in their form for any partner are not in the index at all.
    """
    common = aliases.select(F.explode(bigrams(F.col("form"))).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("aliases"))
    # A partner shares at most `rest` bigrams and has at least as many itself.
    useful = 2.0 * F.col("rest") / (F.col("size") + F.col("rest")) >= min_similarity
    left = ranked_bigrams(names, common).where(useful)
    right = ranked_bigrams(aliases, common).where(useful).select(
        F.col("form").alias("a_form"), F.col("size").alias("a_size"), "gram", F.col("rest").alias("a_rest"))
    total = F.col("size") + F.col("a_size")
    met = left.join(right, "gram").where(2.0 * F.least("rest", "a_rest") / total >= min_similarity)
    shared = F.size(F.array_intersect(bigrams(F.col("form")), bigrams(F.col("a_form"))))
    return met.select("form", "a_form", total.alias("total")).distinct().select(
        "form", "a_form", (2.0 * shared / F.col("total")).alias("similarity")).where(F.col("similarity") >= min_similarity)


def unmatched_name_suggestions(unmatched: DataFrame, index: DataFrame,
                               min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """For every distinct unmatched name (``name_key``, ``rows``), the listed artist it most likely
    means: ``suggested``, the ``alias`` that matched, the bigram ``similarity`` and ``edits``.

    Names with no alias at ``min_similarity`` or above get no suggestion and are not listed.
    """
    names = unmatched.select("name_key", "rows", name_form(F.col("name_key")).alias("form")).where(F.col("form") != "")
    aliases = index.select("alias", "canonical", name_form(F.col("alias")).alias("form")).where(F.col("form") != "")
    close = similar_forms(names.select("form").distinct(), aliases.select("form").distinct(), min_similarity)
    order = F.struct((-F.col("similarity")).alias("s"), F.col("edits").alias("e"), F.col("canonical").alias("c"),
                     F.col("alias").alias("a"))
    best = close.join(aliases.withColumnRenamed("form", "a_form"), "a_form").withColumn(
        "edits", F.levenshtein("form", "a_form")).groupBy("form").agg(
        F.min_by(F.struct("canonical", "alias", "similarity", "edits"), order).alias("w"))
    return names.join(best, "form").select(
        "name_key", "rows", F.col("w.canonical").alias("suggested"), F.col("w.alias").alias("alias"),
        F.col("w.similarity").alias("similarity"), F.col("w.edits").alias("edits"),
    )


def style_tags(c: Column) -> Column:
    """The distinct, lower-cased, trimmed tags of a style list (separated by , / 、 | or ，)."""
    parts = F.split(F.lower(c), r"[,/、|，]")
    return F.array_distinct(F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != ""))


def style_tag_clusters(*tables: DataFrame) -> DataFrame:
    """Listed artists grouped by their dominant style tag.

    Per artist: ``tagged_rows`` (rows with at least one tag), the dominant ``cluster`` tag (most
    rows, ties to the smallest tag), its ``share`` of the tagged rows, the ``runner_up`` tag, and
    ``cluster_size``, the number of artists sharing the cluster.
    """
    rows = None
    for t in tables:
        part = t.where((F.col("isdisplay") == 1) & F.col("artist_name").isNotNull()).select(
            "artist_name", style_tags(F.col("style_classify")).alias("tags")
        ).where(F.size("tags") > 0)
        rows = part if rows is None else rows.unionByName(part)
    # One entry without a tag stands for the row itself, so one count over one scan gives both numbers.
    counted = rows.select("artist_name", F.explode(F.concat(F.array(F.lit(None)), F.col("tags"))).alias("tag")).groupBy(
        "artist_name", "tag").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("artist_name").orderBy(F.col("tag").isNotNull(), F.desc("n"), "tag")
    place = F.col("place")
    picked = counted.withColumn("place", F.row_number().over(order)).where(place <= 3).groupBy("artist_name").agg(
        F.max(F.when(place == 1, F.col("n"))).alias("tagged_rows"), F.max(F.when(place == 2, F.col("tag"))).alias("cluster"),
        F.max(F.when(place == 2, F.col("n"))).alias("n"), F.max(F.when(place == 3, F.col("tag"))).alias("runner_up"))
    # One row per listed artist is left, so a cluster's artists fit one task.
    return picked.select(
        "artist_name", "cluster", (F.col("n") / F.col("tagged_rows")).alias("share"), "runner_up", "tagged_rows",
        F.count(F.lit(1)).over(Window.partitionBy("cluster")).alias("cluster_size"))
