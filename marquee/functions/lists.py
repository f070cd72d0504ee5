"""Comma lists inside scraped fields: people, schedules and mixed tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.labels import before_stop
from marquee.functions.text import empty_to_null


def split_list(c: Column) -> Column:
    """Split on commas the way Java does: trailing empty entries are dropped."""
    return F.split(F.regexp_replace(c, ",+$", ""), ",")


def clean_people(c: Column, exclude: str | None = "艺人团体") -> Column:
    """Delete colons, drop blank entries and entries containing ``exclude``, rejoin with commas."""
    parts = split_list(F.translate(c, ":：", ""))
    if exclude:
        keep = F.filter(parts, lambda x: (F.trim(x) != "") & ~x.contains(exclude))
    else:
        keep = F.filter(parts, lambda x: F.trim(x) != "")
    return F.when(c.isNotNull(), empty_to_null(F.array_join(keep, ",")))


def pick_entry(c: Column, rule: str) -> Column:
    """One entry of a comma list: ``first``, ``last``, or the last entry containing 语 or 国, or
    the last that is a number once trimmed. No match is null."""
    parts = split_list(c)
    if rule == "first":
        chosen = F.try_element_at(parts, F.lit(1))
    elif rule == "last":
        chosen = F.try_element_at(parts, F.lit(-1))
    elif rule == "language":
        chosen = F.try_element_at(F.filter(parts, lambda x: x.contains("语")), F.lit(-1))
    elif rule == "country":
        chosen = F.try_element_at(F.filter(parts, lambda x: x.contains("国")), F.lit(-1))
    elif rule == "number":
        chosen = F.try_element_at(
            F.transform(F.filter(parts, lambda x: F.trim(x).rlike("^[0-9]+$")), lambda x: F.trim(x)), F.lit(-1)
        )
    else:
        raise ValueError(f"unknown list rule {rule!r}")
    return empty_to_null(chosen)


def last_json_entry(raw: Column) -> Column:
    """The last entry of a JSON array of strings, or the whole value when it is not an array."""
    arr = F.from_json(raw, "array<string>")
    return F.when(raw.startswith("["), F.try_element_at(arr, F.lit(-1))).otherwise(raw)


def clean_schedule(c: Column) -> Column:
    """Concert times: in a comma list, blanks go, an entry with a colon and a hyphen is cut before
    its first Han character, comma or parenthesis, one with a colon but no hyphen goes, and the
    rest stay. A value without a comma is always cut."""
    parts = F.split(c, ",")
    kept = F.filter(
        parts,
        lambda x: (F.trim(x) != "") & ~(x.rlike("[:：]") & ~x.contains("-")),
    )
    cut = F.transform(
        kept, lambda x: F.when(x.rlike("[:：]") & x.contains("-"), before_stop(x, "han_paren")).otherwise(x)
    )
    listed = F.array_join(cut, ",")
    single = before_stop(c, "han_paren")
    return empty_to_null(F.when(c.contains(","), listed).otherwise(single))
