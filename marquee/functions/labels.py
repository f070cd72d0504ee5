"""Dropping labels and suffixes around values (``类型：科幻`` -> ``科幻``, ``2017-03-01期`` -> ``2017-03-01``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def after_first_colon(c: Column) -> Column:
    """Text after the first ``:`` or ``：``; null when there is no colon."""
    return F.when(c.rlike("[:：]"), F.nullif(F.regexp_extract(c, r"^[^:：]*[:：](.*)$", 1), F.lit("")))


def after_last_colon(c: Column, keep_when_missing: bool = False) -> Column:
    """Text after the last colon. Without a colon: the whole text when ``keep_when_missing``,
    else the empty string (a count rule then reads it as 0)."""
    tail = F.regexp_extract(c, r"[:：]([^:：]*)$", 1)
    other = c if keep_when_missing else F.lit("")
    return F.when(c.isNull(), F.lit(None)).when(c.rlike("[:：]"), tail).otherwise(other)


def from_first_digit(c: Column) -> Column:
    """Everything from the first digit on; the empty string when there is no digit."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.regexp_extract(c, r"([0-9].*)$", 1))


_STOPS = {
    "han": "一-龥",
    "han_paren": "一-龥,()（）",
    "digit": "0-9",
}


def before_stop(c: Column, stop: str) -> Column:
    """Text before the first stop character: ``han`` (U+4E00-9FA5), ``han_paren`` (also commas
    and either kind of parenthesis) or ``digit``."""
    return F.regexp_extract(c, "^[^" + _STOPS[stop] + "]*", 0)
