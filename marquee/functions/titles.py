"""Episode titles split into a show name and an air date, per site style.

``prefix`` (``20130916：夜谈``): a leading run of exactly eight digits is the date; it and an
optional colon, or a bare leading colon, are stripped and the rest trimmed.
``mangguo`` (``夜谈20170304期：林一``): the name is the whole title; the date is the first eight
digits before the first colon, and a title without a colon has no date.
``youku`` (``第3期：决赛``, ``夜谈20170304下``): a leading ``第…：`` is dropped, else the first
eight-digit run is cut out and both sides kept; the date is the first eight-digit run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.dates import compact_date
from marquee.functions.text import empty_to_null, java_trim

_PREFIX_DATE = r"^([0-9]{8})(?![0-9])[:：]?(.*)$"
_PREFIX_COLON = r"^[:：](.*)$"


def prefix_name(title: Column) -> Column:
    rest = (
        F.when(title.rlike(_PREFIX_DATE), F.regexp_extract(title, _PREFIX_DATE, 2))
        .when(title.rlike(_PREFIX_COLON), F.regexp_extract(title, _PREFIX_COLON, 1))
        .otherwise(title)
    )
    return empty_to_null(java_trim(rest))


def prefix_date(title: Column) -> Column:
    return compact_date(F.when(title.rlike(_PREFIX_DATE), F.regexp_extract(title, _PREFIX_DATE, 1)))


def mangguo_date(title: Column) -> Column:
    head = F.regexp_extract(title, r"^([^:：]*)[:：]", 1)
    digits = F.regexp_extract(head, r"([0-9]{8})", 1)
    return F.when(title.rlike("[:：]") & (digits != ""), compact_date(digits))


_ISSUE = r"^第[^:：]*[:：]"


def youku_name(title: Column) -> Column:
    """The title without its leading issue number, or else without its first eight-digit run."""
    undated = F.regexp_replace(title, r"^(.*?)[0-9]{8}", "$1")
    return empty_to_null(java_trim(F.when(title.rlike(_ISSUE), F.regexp_replace(title, _ISSUE, "")).otherwise(undated)))


def first_eight_digit_date(c: Column) -> Column:
    digits = F.regexp_extract(c, r"([0-9]{8})", 1)
    return F.when(digits != "", compact_date(digits))
