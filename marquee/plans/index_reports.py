"""Reports over the popularity index: daily values, trailing averages, peaks, jumps, rankings
and the current record per artist.

A (site, artist) series holds one row per calendar day, so windows partitioned by site and artist
stay as small as the calendar however many index records a hot artist has: the records are
reduced to one value per day by an aggregate (combined in each task) before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import dt_to_date


def _digits(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def index_daily_series(index_rows: DataFrame) -> DataFrame:
    """One value per (site, artist, day): the largest PC, mobile and total over all records.

    Points with no day, an impossible ``yyyyMMdd`` day or no artist are dropped; values that are
    not plain digits are null.
    """
    pts = index_rows.where(F.col("artist_title").isNotNull()).select(
        "site_id", F.col("artist_title").alias("artist"), F.inline("zhishu_time")
    )
    day = F.when(F.col("day").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("day"), "yyyyMMdd"))
    typed = pts.select(
        "site_id", "artist", day.alias("day"),
        _digits(F.col("pc")).alias("pc"), _digits(F.col("mobile")).alias("mobile"),
        _digits(F.col("total")).alias("total"),
    ).where(F.col("day").isNotNull())
    return typed.groupBy("site_id", "artist", "day").agg(
        F.max("pc").alias("pc"), F.max("mobile").alias("mobile"), F.max("total").alias("total")
    )


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def _series_window(lower: int, upper: int):
    return (Window.partitionBy("site_id", "artist").orderBy(_day_number(F.col("day")))
            .rangeBetween(lower, upper))


def index_moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the known totals over the trailing ``days`` calendar days, with how many entered."""
    known = daily.where(F.col("total").isNotNull())
    w = _series_window(-(days - 1), 0)
    return known.select(
        "site_id", "artist", "day",
        F.avg("total").over(w).alias("avg7"),
        F.count("total").over(w).cast("int").alias("days"),
    )


def index_peaks(daily: DataFrame) -> DataFrame:
    """Each artist's highest-total day per month; ties go to the earliest day."""
    known = daily.where(F.col("total").isNotNull()).withColumn("month", F.date_format("day", "yyyy-MM"))
    best = F.min_by(F.struct("day", "total"), F.struct((-F.col("total")).alias("neg"), F.col("day")))
    return known.groupBy("site_id", "artist", "month").agg(best.alias("w")).select(
        "site_id", "artist", "month", "w.day", "w.total"
    )


def index_anomalies(daily: DataFrame, lookback: int = 28, min_values: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose total lies ``threshold`` population standard deviations or more from the mean of
    the artist's known totals on the ``lookback`` days before it (with enough of them)."""
    known = daily.where(F.col("total").isNotNull())
    w = _series_window(-lookback, -1)
    stats = known.select(
        "site_id", "artist", "day", "total",
        F.count("total").over(w).alias("n"),
        F.avg("total").over(w).alias("mean"),
        F.stddev_pop("total").over(w).alias("sd"),
    )
    z = (F.col("total") - F.col("mean")) / F.col("sd")
    flagged = stats.where((F.col("n") >= min_values) & (F.col("sd") > 0)).withColumn("z", z)
    return flagged.where(F.abs(F.col("z")) >= threshold).select("site_id", "artist", "day", "total", "mean", "z")


def listed_artist_index_ranking(daily: DataFrame, index: DataFrame) -> DataFrame:
    """Listed artists ranked per site and month by the mean of their daily total index.

    Names resolve whole and case-insensitively through the alias index; unlisted names drop out.
    A canonical artist crawled under several names takes the largest total of each day.
    """
    idx = index.select(F.col("alias"), F.col("canonical"))
    listed = daily.join(idx, F.lower(F.col("artist")) == F.col("alias"), "inner")
    per_day = listed.groupBy("site_id", "canonical", "day").agg(F.max("total").alias("total"))
    per_month = per_day.withColumn("month", F.date_format("day", "yyyy-MM")).groupBy(
        "site_id", "canonical", "month"
    ).agg(F.avg("total").alias("avg_total"))
    # One row per listed artist in each (site, month): the window is bounded by the alias table.
    w = Window.partitionBy("site_id", "month").orderBy(F.desc_nulls_last("avg_total"), F.asc("canonical"))
    return per_month.select(
        "site_id", "month", F.row_number().over(w).cast("int").alias("rank"), "canonical", "avg_total"
    )


def latest_order(fetched_at: Column, line_id: Column) -> Column:
    """Recency of an index record: later fetch first (unknown fetch time oldest), then higher line."""
    return F.struct(fetched_at.isNotNull().alias("known"), fetched_at.alias("at"), line_id.alias("line"))


def popularity_forecast(daily: DataFrame, horizon: int = 14, history: int = 56) -> DataFrame:
    """Forecast each (site, artist) total index for ``horizon`` days after its last known day.

    A least-squares line is fitted to the known totals of the last ``history`` days of each
    series with the built-in regression aggregates, which combine partially in every task. A
    series with one known day is forecast flat at that value.
    """
    known = daily.where(F.col("total").isNotNull()).withColumn("x", _day_number(F.col("day")))
    last = known.groupBy("site_id", "artist").agg(F.max("x").alias("last_x"))
    recent = known.join(last, ["site_id", "artist"]).where(F.col("x") > F.col("last_x") - history)
    fit = recent.groupBy("site_id", "artist", "last_x").agg(
        F.regr_slope("total", "x").alias("slope"),
        F.regr_intercept("total", "x").alias("intercept"),
        F.avg("total").alias("mean"),
        F.count(F.lit(1)).alias("history_days"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    x = F.col("last_x") + F.col("ahead")
    value = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("mean"))
    return steps.select(
        "site_id", "artist", F.date_from_unix_date(x.cast("int")).alias("day"), "ahead",
        F.greatest(value, F.lit(0.0)).alias("forecast_total"), "history_days",
    )
