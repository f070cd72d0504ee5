"""Mixing sources to target weights by raking (iterative proportional fitting).

Documents fall into cells by source, language and topic, weighted by their tokens. Raking scales
the cells in turn until the token shares of every source, every language and every topic meet their
targets together. The size of the mix is a stated share of all tokens, whatever the scarcest cell
holds: each document comes as often as its cell's weight times that share says, in whole copies and
one more drawn with the rest as probability. The draw is a hash of the row, so a retried task draws
the same again.

The table of cells and the factors of each axis stay in Spark, so every source has a target of its
own, however many there are.

Defined cases: null is a value of its own on every axis; documents without tokens follow their cell, but are never repeated; repeated rows share one draw; an empty
table gives an empty result. Targets for absent values are left out and the rest is scaled up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.lookup import look_up
from marquee.llm.near_dedup import stored
from marquee.llm.text import bind, words_of

AXES = ("source", "lang", "topic")

#: Words that mark a topic, in English, German, French and Spanish.
TOPIC_WORDS = {
    "music": "song songs album singer concert musik lied lieder sänger chanson musique chanteur canción música cantante",
    "film": "film films movie cinema actor director kino schauspieler cinéma acteur película cine",
    "television": "television series episode season fernsehen serie folge télévision série épisode televisión temporada",
    "sport": "football match team league player fußball spiel mannschaft équipe joueur fútbol partido equipo",
    "politics": "government election minister parliament regierung wahl gouvernement élection gobierno elección",
    "science": "research science theory experiment forschung wissenschaft recherche théorie investigación ciencia teoría",
    "technology": "software computer data internet network rechner daten logiciel ordinateur données datos red",
    "business": "company market price bank unternehmen preis entreprise marché prix empresa mercado precio",
}


def topic_of(words: Column, topics: Mapping[str, str] = TOPIC_WORDS) -> Column:
    """The topic most of whose words occur in the text (ties: first by name), or null."""
    lists = {name: sorted(set(listed.split())) for name, listed in topics.items()}
    known = sorted({w for listed in lists.values() for w in listed})
    hits = F.filter(words, lambda w: w.isin(known))

    def score(found: Column, place: int, name: str) -> Column:
        count = F.size(F.filter(found, lambda w: w.isin(lists[name])))
        return F.struct(count.alias("n"), F.lit(-place).alias("i"), F.lit(name).alias("topic"))

    scores = bind(hits, lambda found: F.array_max(F.array(*[score(found, i, name) for i, name in enumerate(sorted(lists))])))
    return F.when(scores.n > 0, scores.topic)


def target_shares(cells: DataFrame, axis: str, wanted: Mapping | None, temper: float) -> DataFrame:
    """``value, share`` for the values of an axis: the wanted shares, or else the present ones flattened by
    the power ``temper``."""
    values = cells.groupBy(F.col(axis).alias("value")).agg(F.sum("tokens").alias("_n")).where("_n > 0")
    if wanted is None:
        raw = values.select("value", F.pow(F.col("_n").cast("double"), F.lit(temper)).alias("raw"))
    else:
        named = cells.sparkSession.createDataFrame(
            [(None if v is None else str(v), float(share)) for v, share in wanted.items()], "_v string, _share double")
        raw = values.join(named, F.col("value").eqNullSafe(F.col("_v")), "left").select("value", F.coalesce("_share", F.lit(0.0)).alias("raw"))
    total = raw.agg(F.sum("raw")).first()[0]
    if wanted is not None and total == 0:
        raise ValueError("no target names a value that is present")
    return stored(raw.select("value", (F.col("raw") / F.lit(total or 1.0)).alias("share")), "shares")


def rake(cells: DataFrame, shares: Mapping[str, DataFrame], rounds: int = 100, tolerance: float = 1e-7) -> DataFrame:
    """``cells`` with the ``weight`` by which their tokens meet the target share of every value on every axis.

    A round scales each axis in turn by grouped sums, so any number of values keeps its own targets.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    names, state = cells.columns, cells.withColumn("weight", F.lit(1.0))
    for _ in range(rounds if total else 0):
        state = state.select(*names, "weight", F.lit(0.0).alias("off"))
        for axis, share in shares.items():
            now = state.groupBy(F.col(axis).alias("_v")).agg((F.sum(F.col("weight") * F.col("tokens")) / total).alias("_now"))
            factor = now.join(share, F.col("_v").eqNullSafe(F.col("value"))).select(
                "_v", F.when(F.col("_now") > 0, F.col("share") / F.col("_now")).otherwise(1.0).alias("_by"),
                F.abs(F.col("share") - F.col("_now")).alias("_off"))
            state = state.join(factor, F.col(axis).eqNullSafe(F.col("_v")), "left").select(
                *names, (F.col("weight") * F.coalesce("_by", F.lit(1.0))).alias("weight"),
                F.greatest("off", F.coalesce("_off", F.lit(0.0))).alias("off"))
        state = stored(state, "raked-cells")
        if state.agg(F.max("off")).first()[0] < tolerance:
            break
    return state.select(*names, "weight")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                  lang: str = "lang", targets: Mapping[str, Mapping] | None = None, temper: float = 0.5,
                  topics: Mapping[str, str] = TOPIC_WORDS, share: float = 1.0, keep_rows: bool = False) -> DataFrame:
    """Every document's cell, weight, probability of being kept, and number of copies in the mix.

    ``targets`` maps an axis (``source``, ``lang``, ``topic``) to wanted shares per value, with ``None``
    naming the documents without one; an axis without targets is flattened by the power ``temper``.
    ``share`` is the size of the mix in tokens, as a share of those in ``docs``.
    Returns ``doc_id, source, lang, topic, n_tokens, weight, probability, kept, copies``, and with
    ``keep_rows`` also the whole input row as the struct ``row``.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source).alias("source"), F.col(lang).alias("lang"),
        F.xxhash64(F.lit("mix"), id_col, text).alias("_draw"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if keep_rows else []),
        F.inline(F.array(bind(words_of(F.lower(F.col(text))), lambda w: F.struct(
            topic_of(w, topics).alias("topic"), F.size(w).cast("long").alias("n_tokens"))))),
    )
    # Texts are read once to count the cells and once more to draw from them; nothing else is stored.
    cells = stored(rows.groupBy(*[F.col(axis).cast("string").alias(axis) for axis in AXES]).agg(
        F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")), "cells")
    shares = {axis: target_shares(cells, axis, (targets or {}).get(axis), temper) for axis in AXES}
    cell = F.to_json(F.array(*[F.col(axis).cast("string") for axis in AXES]))
    groups = rake(cells, shares).select(cell.alias("key"), "rows", "weight")
    met = look_up(rows, cell, groups, "rows", F.col("_draw").cast("string"))
    drawn = F.shiftrightunsigned(F.col("_draw"), 11) / F.lit(float(1 << 53))
    wanted = F.col("found.weight") * F.lit(float(share))
    copies = F.floor(wanted) + (drawn < wanted - F.floor(wanted)).cast("long")
    return met.withColumn("copies", F.when(F.col("n_tokens") > 0, copies).otherwise(F.least(copies, F.lit(1)))).select(
        "doc_id", "source", "lang", "topic", "n_tokens", F.col("found.weight").alias("weight"), F.least(wanted, F.lit(1.0)).alias("probability"),
        (F.col("copies") > 0).alias("kept"), "copies", *(["row"] if keep_rows else []),
    )


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it was drawn, with the columns of ``docs``."""
    drawn = mix_documents(docs, keep_rows=True, **options)
    # A scarce value's documents may all stand in one file, so their further copies are dealt anew.
    more = drawn.where("copies > 1").select("row", F.explode(F.sequence(F.lit(2).cast("long"), "copies"))).hint("rebalance")
    return drawn.where("kept").select("row.*").unionAll(more.select("row.*"))
