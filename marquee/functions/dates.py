"""Dates in crawled text and the period stamps a run writes under."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import let

_CJK = r"([0-9]+)年([0-9]*)月([0-9]*)"


def _from_match(last: Column) -> Column:
    y = F.regexp_extract(last, _CJK, 1)
    m = F.regexp_extract(last, _CJK, 2)
    d = F.regexp_extract(last, _CJK, 3)
    ym = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"))
    full = F.concat_ws("-", ym, F.lpad(d, 2, "0"))
    valid_full = F.try_to_date(full, "yyyy-MM-dd").isNotNull()
    valid_month = F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd").isNotNull()
    return F.when((d != "") & valid_full, full).when((d == "") & (m != "") & valid_month, ym)


def cjk_date(c: Column) -> Column:
    """The last ``Y年M月[D日]`` in the text as zero-padded ``yyyy-MM[-dd]``; invalid or absent is null."""
    last = F.try_element_at(F.regexp_extract_all(c, F.lit(_CJK), 0), F.lit(-1))
    return let(last, _from_match)


def compact_date(c: Column) -> Column:
    """``yyyyMMdd`` (dots ignored) as ``yyyy-MM-dd``; anything else, or an impossible date, is null."""
    s = F.replace(c, F.lit("."), F.lit(""))
    s = F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    parsed = F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
    return F.date_format(parsed, "yyyy-MM-dd")


def epoch_date(c: Column, zone: str = "UTC") -> Column:
    """Whole seconds since 1970 as a ``yyyy-MM-dd`` date in the given zone; other text is null."""
    secs = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))
    return F.date_format(F.from_utc_timestamp(F.timestamp_seconds(secs), zone), "yyyy-MM-dd")


def month_start(day: Column) -> Column:
    """``yyyyMMdd`` of the first day of the month holding ``day`` (a date column)."""
    return F.date_format(F.trunc(day, "month"), "yyyyMMdd")


def stamp_periods(df, run_date: Column | str):
    """Add ``this_month``, ``last_month`` and ``yesterday`` stamps (``yyyyMMdd``) for a run date.

    The run date is a parameter rather than the clock, so a rerun writes the same partitions.
    """
    day = F.to_date(F.lit(run_date)) if isinstance(run_date, str) else run_date
    return df.withColumns(
        {
            "this_month": month_start(day),
            "last_month": month_start(F.add_months(day, -1)),
            "yesterday": F.date_format(F.date_sub(day, 1), "yyyyMMdd"),
        }
    )


def dt_to_date(dt: Column) -> Column:
    return F.to_date(dt, "yyyyMMdd")


def previous_month_stamp(dt: Column) -> Column:
    """``yyyyMMdd`` of the first day of the month before a ``yyyyMMdd`` stamp."""
    return month_start(F.add_months(dt_to_date(dt), -1))


def day_before(date: str) -> str:
    """``yyyyMMdd`` of the day before a ``yyyy-MM-dd`` date."""
    return (datetime.date.fromisoformat(date) - datetime.timedelta(days=1)).strftime("%Y%m%d")
