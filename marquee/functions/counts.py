"""Count parsing: ``1,234`` -> 1234, ``12.5万`` -> 125000, ``3亿`` -> 300000000.

A present but blank value is 0, a missing one stays null, and text that is not a plain number
with an optional 万 or 亿 is null. Fractions round half up after the unit is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import let, scrub_count_text

_NUMBER = r"^([0-9.]+)(万|亿)?$"


def _parse(s: Column) -> Column:
    digits = F.regexp_extract(s, _NUMBER, 1)
    unit = F.regexp_extract(s, _NUMBER, 2)
    number = F.when(digits != "", digits.try_cast("decimal(30,8)"))
    scale = F.when(unit == "万", F.lit(10000)).when(unit == "亿", F.lit(100000000)).otherwise(F.lit(1))
    value = F.round(number * scale, 0).try_cast("bigint")
    return F.when(s == "", F.lit(0).cast("bigint")).otherwise(value)


def parse_count_text(s: Column) -> Column:
    """Parse already scrubbed count text (commas removed). '' -> 0; unparseable -> null."""
    return let(s, _parse)


def clean_count(raw: Column) -> Column:
    """Rule ``c`` on a raw field (after the blank check)."""
    return parse_count_text(scrub_count_text(raw))


def count_from_extract(raw: Column, extracted: Column) -> Column:
    """``caption -> c``: a caption miss on a present field counts as 0, a missing field stays null."""
    text = F.coalesce(extracted, F.lit(""))
    return F.when(raw.isNull(), F.lit(None).cast("bigint")).otherwise(clean_count(text))


def to_double(s: Column) -> Column:
    return s.try_cast("double")
