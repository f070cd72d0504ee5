"""What listed artists take part in: their works, their partners, and how events move their index.

Films, series, shows and concerts name persons in comma lists. Each entry is matched whole with the
alias index, ignoring case and white space. Equal rows are counted before their lists are split, so
recurring lines cost one row from there on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import java_trim
from marquee.plans.reports import displayed

# Per table: the title of a work, and the columns that name its persons.
NAMED_TABLES = {
    "songs": ("song_name", ["artist_name"]), "albums": ("album_name", ["artist_name"]), "music_videos": ("mv_name", ["artist_name"]),
}
LISTED_TABLES = {
    "movies": ("movie_name", ["primary_stars", "director"]), "tv_series": ("tv_name", ["primary_stars", "director", "screenwriter"]),
    "variety_shows": ("show_name", ["host"]), "best_episodes": ("show_name", ["host", "guest"]),
    "concerts": ("concert_title", ["performer"]), "box_office": ("mv_title", ["masterstar", "director"]),
}
PLAYED_TABLES = {
    "songs": "song_name", "music_videos": "mv_name", "movies": "movie_name", "tv_series": "tv_name", "variety_shows": "show_name",
}
SHARED_TABLES = {"movies": "primary_stars", "tv_series": "primary_stars", "concerts": "performer"}


def without_spaces(c: Column) -> Column:
    """Lower case without any white space, that of other scripts included."""
    return F.regexp_replace(F.lower(c), r"(?U)\s+", "")


def listed_persons(rows: DataFrame, roles: list[str], keep: list[str], index: DataFrame) -> DataFrame:
    """The listed artists in the person lists of ``rows``: ``keep``, ``role``, ``people`` (the list as it
    stands), ``artist`` and ``rows``, how many equal rows have that list. An artist named twice in a list
    counts once."""
    lists = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("people")) for r in roles])).alias("_l")
    counted = rows.select(*keep, lists).select(*keep, "_l.role", "_l.people").where("people is not null").groupBy(
        *keep, "role", "people").agg(F.count(F.lit(1)).alias("rows"))
    entries = F.array_distinct(F.transform(F.split("people", ","), without_spaces))
    persons = index.groupBy(without_spaces(F.col("alias")).alias("_person")).agg(F.max_by("canonical", "id").alias("artist"))
    return counted.withColumn("_person", F.explode(entries)).join(persons, "_person").groupBy(
        *keep, "role", "people", "artist").agg(F.max("rows").alias("rows"))


def artist_works(tables: dict[str, DataFrame], index: DataFrame) -> DataFrame:
    """Every work a listed artist takes part in, with the role, its rows, sites and months."""
    parts = []
    for job, (title, roles) in (NAMED_TABLES | LISTED_TABLES).items():
        rows = tables[job].where(F.col(title).isNotNull()).withColumn("title", F.col(title))
        if job in NAMED_TABLES:
            found = displayed(rows).groupBy(F.col("artist_name").alias("artist"), "title", "product", "dt").agg(
                F.count(F.lit(1)).alias("rows")).withColumn("role", F.lit("artist_name"))
        else:
            found = listed_persons(rows, roles, ["title", "product", "dt"], index)
        parts.append(found.select(F.col("artist").alias("artist_name"), F.lit(job).alias("job"), "role", "title", "product", "dt", "rows"))
    return reduce(DataFrame.unionByName, parts).groupBy("artist_name", "job", "role", "title").agg(
        F.sum("rows").alias("rows"), F.countDistinct("product").alias("sites"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def shared_works(tables: dict[str, DataFrame], index: DataFrame) -> DataFrame:
    """Links ``src, dst, weight`` in both directions between artists named in one row; the weight is the
    number of different works they share."""
    parts = []
    for job, role in SHARED_TABLES.items():
        title = LISTED_TABLES[job][0]
        rows = tables[job].where(F.col(title).isNotNull()).select(F.col(title).alias("title"), role)
        casts = listed_persons(rows, [role], ["title"], index).groupBy("title", "people").agg(F.collect_set("artist").alias("cast"))
        parts.append(casts.where(F.size("cast") > 1).select(F.lit(job).alias("job"), "title", "cast"))
    works = reduce(DataFrame.unionByName, parts).select("job", "title", F.explode("cast").alias("src"), "cast")
    pairs = works.select("job", "title", "src", F.explode("cast").alias("dst")).where("src != dst").distinct()
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def first_date(text: Column, pattern: str = r"[0-9]{4}-[0-9]{2}-[0-9]{2}") -> Column:
    """The first valid ``yyyy-MM-dd`` that the pattern finds in the text."""
    found = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})")), lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    return F.get(F.filter(found, lambda d: d.isNotNull()), F.lit(0))


def event_index_lift(concerts: DataFrame, movies: DataFrame, daily: DataFrame, index: DataFrame, days: int = 7) -> DataFrame:
    """How the mean popularity index of an artist changes from the ``days`` before a concert or film
    release to the ``days`` from it on.

    An event meets the index through one key per day of its windows, so the join is an equality.
    """
    begins = F.regexp_extract("publish_time", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    sources = [
        ("concert", concerts.select(F.col("concert_title").alias("title"), "performer", first_date(F.col("concert_time")).alias("day")), "performer"),
        ("film", movies.select(F.col("movie_name").alias("title"), "primary_stars", F.try_to_date(begins, "yyyy-MM-dd").alias("day")), "primary_stars"),
    ]
    events = reduce(DataFrame.unionByName, [
        listed_persons(rows.where("day is not null"), [role], ["title", "day"], index).select(F.lit(kind).alias("kind"), "artist", "title", "day")
        for kind, rows, role in sources]).groupBy("kind", "artist", "day").agg(F.countDistinct("title").alias("titles"))
    aliases = index.select("alias", F.col("canonical").alias("artist"))
    values = daily.where("total is not null").withColumnRenamed("artist", "_name").join(
        aliases, F.lower("_name") == F.col("alias")).groupBy("site_id", "artist", F.col("day").alias("_at")).agg(F.max("total").alias("total"))
    near = events.withColumn("_off", F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))).withColumn("_at", F.date_add("day", F.col("_off")))
    lift = near.join(values, ["artist", "_at"]).groupBy("site_id", F.col("artist").alias("artist_name"), "kind", "day", "titles").agg(
        F.avg(F.when(F.col("_off") < 0, F.col("total"))).alias("before_avg"), F.avg(F.when(F.col("_off") >= 0, F.col("total"))).alias("after_avg"))
    change = F.when(F.col("before_avg") != 0, F.col("after_avg") / F.col("before_avg") - 1)
    return lift.select("site_id", "artist_name", "kind", "day", "titles", "before_avg", "after_avg", change.alias("lift"))


def concert_days(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``artist, day, cities, prices`` of each listed artist's concert listings."""
    dated = rows.select("performer", first_date(F.col("concert_time")).alias("day"), "ship_city", "concert_price")
    listed = listed_persons(dated.where("day is not null"), ["performer"], ["day", "ship_city", "concert_price"], index)
    entries = lambda c, marks: F.transform(F.split(c, marks), lambda e: java_trim(e))
    whole = F.filter(entries("concert_price", "[/,]"), lambda e: e.rlike("^[0-9]+$"))
    return listed.select("artist", "day", F.filter(entries("ship_city", ","), lambda e: e != "").alias("cities"),
                         F.transform(whole, lambda e: e.cast("double")).alias("prices"))


def artist_concert_value(days: DataFrame) -> DataFrame:
    """What each artist's concerts are worth, from ``concert_days``.

    An artist's day is one concert, however many listings it has, so prices are settled per day first.
    """
    concerts = days.groupBy("artist", "day").agg(F.min(F.array_min("prices")).alias("low"), F.max(F.array_max("prices")).alias("high"))
    cities = days.select("artist", F.explode("cities").alias("city")).groupBy("artist").agg(F.countDistinct("city").alias("cities"))
    return concerts.groupBy("artist").agg(
        F.count(F.lit(1)).alias("concerts"), F.count("low").alias("priced"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.avg("low").alias("low_price"), F.avg("high").alias("high_price"),
    ).join(cities, "artist", "left").select(
        F.col("artist").alias("artist_name"), "concerts", "priced", F.coalesce("cities", F.lit(0)).alias("cities"), "first_day", "last_day",
        "low_price", "high_price")


def works_by_month(tables: dict[str, DataFrame]) -> DataFrame:
    """``job, product, artist_name, title, dt, plays``: the works of ``PLAYED_TABLES`` in each month, with
    their highest plays. Rows without a title stay as one, since they too show that a month was crawled."""
    bare = lambda c: F.nullif(F.btrim(c, F.lit(", ")), F.lit(""))
    parts = []
    for job, title in PLAYED_TABLES.items():
        artist = bare(F.col("artist_name")) if job in NAMED_TABLES else F.lit(None).cast("string")
        parts.append(tables[job].select(F.lit(job).alias("job"), "product", artist.alias("artist_name"), bare(F.col(title)).alias("title"),
                                        "dt", "play_counts"))
    return reduce(DataFrame.unionByName, parts).groupBy("job", "product", "artist_name", "title", "dt").agg(
        F.max("play_counts").alias("plays"))


def monthly_work_changes(monthly: DataFrame) -> DataFrame:
    """What is new, kept, gone or back in each month of a site, and the plays gained, from ``works_by_month``.

    A month's rows depend on that month and earlier ones alone.
    """
    site, work = Window.partitionBy("job", "product").orderBy("dt"), Window.partitionBy("job", "product", "artist_name", "title").orderBy("month")
    months = monthly.select("job", "product", "dt").distinct().select(
        "job", "product", "dt", F.row_number().over(site).alias("month"), F.lead("dt").over(site).alias("next_dt"))
    before, after = F.lag("month").over(work), F.lead("month").over(work)
    change = F.when(before.isNull(), "new").when(before == F.col("month") - 1, "kept").otherwise("back")
    plays_before = F.last("plays", True).over(work.rowsBetween(Window.unboundedPreceding, -1))
    works = monthly.where("title is not null").join(months, ["job", "product", "dt"]).select(
        "*", change.alias("change"), (F.col("plays") - plays_before).alias("gained"),
        (F.col("next_dt").isNotNull() & (F.coalesce(after, F.lit(0)) != F.col("month") + 1)).alias("_leaves"))
    none = F.lit(None).cast("bigint")
    here = F.struct("dt", "change", "plays", "gained")
    gone = F.struct(F.col("next_dt").alias("dt"), F.lit("gone").alias("change"), none.alias("plays"), none.alias("gained"))
    rows = F.when(F.col("_leaves"), F.array(here, gone)).otherwise(F.array(here))
    return works.select("job", "product", "artist_name", "title", F.inline(rows))


def release_date(text: Column) -> Column:
    """The valid date that a text begins with, as ``2017-03-05``, ``2017.03.05``, ``20170305`` or ``2017年3月5日``."""
    digits = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}\.[0-9]{2}\.[0-9]{2}|[0-9]{8})", 1)
    written = [F.regexp_extract(text, r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日", i) for i in (1, 2, 3)]
    padded = F.concat(written[0], F.lpad(written[1], 2, "0"), F.lpad(written[2], 2, "0"))
    return F.try_to_date(F.coalesce(F.nullif(F.regexp_replace(digits, r"[-.]", ""), F.lit("")), padded), "yyyyMMdd")


def film_sources(movies: DataFrame, filled: DataFrame, takings: DataFrame) -> DataFrame:
    """Rows of the film tables in the columns that master records are merged from."""
    none = F.lit(None)
    film = lambda df: df.select(
        F.col("movie_name").alias("title"), "director", release_date(F.col("publish_time")).alias("day"), F.col("primary_stars").alias("people"),
        "product", F.col("play_counts").alias("plays"), F.col("score_level").alias("score"), none.cast("bigint").alias("takings"))
    sold = takings.select(
        F.col("mv_title").alias("title"), "director", release_date(F.col("first_play_time")).alias("day"), F.col("masterstar").alias("people"),
        "product", none.cast("bigint").alias("plays"), F.col("score_level").alias("score"), F.col("total_piaofang").alias("takings"))
    rows = film(movies).unionByName(film(filled)).unionByName(sold).withColumn("title_key", without_spaces(F.col("title")))
    return rows.where("title_key != ''")


def film_master_records(rows: DataFrame) -> DataFrame:
    """One record per film, merged value by value from ``film_sources``.

    Title and director are the most frequent values (the smallest one on ties), the day is the earliest.
    Plays and scores are first settled per site, so a site with many rows weighs no more than others.
    """
    names = F.filter(F.transform(F.split("people", ","), lambda n: java_trim(n)), lambda n: n != "")
    sites = rows.groupBy("title_key", "product").agg(F.max("plays").alias("plays"), F.avg("score").alias("score"))
    per_site = sites.groupBy("title_key").agg(F.countDistinct("product").alias("sites"), F.sum("plays").alias("plays"), F.avg("score").alias("score"))
    merged = rows.groupBy("title_key").agg(
        F.mode("title", True).alias("title"), F.mode("director", True).alias("director"), F.min("day").alias("release_day"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(names)))).alias("stars"), F.max("takings").alias("takings"))
    return merged.join(per_site, "title_key").select("title_key", "title", "director", "release_day", "stars", "sites", "plays", "score", "takings")
