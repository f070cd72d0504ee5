"""Blank checks and text scrubbing for scraped fields (the ``t``, ``n`` and ``n2`` rules).

A scraped field arrives as compact JSON text such as ``["a b","c"]`` or as a bare string. The
scrubbing rules delete JSON punctuation, escape texts and some separators in a fixed order, so
``["a b","c"]`` becomes ``ab,c``. Order matters: deleting ``"`` can expose an escape text that a
later step removes, so the steps run in sequence; only runs of single-character deletions, whose
order cannot matter, are merged into one ``translate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_ARRAY = '[""]'
NBSP = "\u00a0"

# Escape texts of tab, line feed and carriage return, deleted after the raw characters.
_ESCAPES = ["\\t", "\\n", "\\r"]


def _head(c: Column) -> Column:
    """Delete JSON quotes and brackets, raw line breaks, then the escape texts."""
    c = F.translate(c, '"[]\n\r', "")
    for e in _ESCAPES:
        c = F.replace(c, F.lit(e), F.lit(""))
    return c


def _tail(c: Column, spaces: str, backslash: str) -> Column:
    """Delete ``//`` and `` / ``, then the single characters in ``spaces``, the escape text of a
    no-break space, and finally replace each backslash."""
    c = F.replace(c, F.lit("//"), F.lit(""))
    c = F.replace(c, F.lit(" / "), F.lit(""))
    c = F.translate(c, spaces, "")
    c = F.replace(c, F.lit("\\u00A0"), F.lit(""))
    return F.replace(c, F.lit("\\"), F.lit(backslash))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may use it several times.

    Building the same large expression into several places makes Spark generate (and run) it
    once per use; binding it through a one-element array keeps a single copy.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def java_trim(c: Column) -> Column:
    """Trim every character up to U+0020 at both ends, as Java's ``String.trim`` does."""
    return F.btrim(c, F.lit("".join(map(chr, range(33)))))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def missing(raw: Column) -> Column:
    """The blank check: an absent key, JSON null or exactly ``[""]`` is missing (null)."""
    return F.nullif(raw, F.lit(BLANK_ARRAY))


def _scrub(raw: Column, drop: str, backslash: str) -> Column:
    """All deletions in order, then the trim.

    Only slashes and backslashes make the order matter. A text without any, as most are, loses its
    single characters in one pass."""
    plain = F.regexp_replace(raw, '["\\[\\]\n\r' + drop + "]+", "")
    return java_trim(F.when(raw.rlike(r"[/\\]"), let(raw, lambda c: _tail(_head(c), drop, backslash))).otherwise(plain))


def scrub_text(raw: Column, keep_empty: bool = False) -> Column:
    """Rule ``t``: delete quotes, brackets, breaks, escapes, ``//``, `` / ``, spaces, tabs,
    no-break spaces and backslashes, then trim. ``["a b","c"]`` -> ``ab,c``."""
    out = _scrub(raw, " \t" + NBSP, "")
    return out if keep_empty else empty_to_null(out)


def scrub_name(raw: Column, style: str = "n", keep_empty: bool = False) -> Column:
    """Rules ``n`` and ``n2``: like ``t`` but spaces stay.

    ``n`` turns a backslash into a comma, ``n2`` into a space. Both delete tabs and no-break
    spaces, raw or escaped.
    """
    backslash = "," if style == "n" else " "
    out = _scrub(raw, "\t" + NBSP, backslash)
    return out if keep_empty else empty_to_null(out)


def scrub_count_text(raw: Column) -> Column:
    """The scrub applied before a count is parsed: rule ``t`` plus both kinds of comma."""
    return _scrub(raw, " \t,，" + NBSP, "")


def drop_chars(c: Column, chars: str) -> Column:
    """Delete every listed character; the result's empty string becomes null."""
    return empty_to_null(F.translate(c, chars, ""))


def scrub_sql(expr: str, drop: str, backslash: str) -> str:
    """DuckDB text of a scrubbing rule: delete quotes, brackets and raw breaks, the escape texts of
    tab, line feed and carriage return, ``//``, `` / ``, the characters of ``drop``, the escape text
    of a no-break space, turn backslashes into ``backslash`` and trim control characters."""
    head = f"""regexp_replace({expr}, '["\\[\\]\\n\\r]', '', 'g')"""
    for esc in ("\\t", "\\n", "\\r"):
        head = f"replace({head}, '{esc}', '')"
    tail = f"replace(replace({head}, '//', ''), ' / ', '')"
    tail = f"regexp_replace({tail}, '[{drop}]', '', 'g')"
    tail = f"replace(replace({tail}, '\\u00A0', ''), '\\', '{backslash}')"
    return f"regexp_replace({tail}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
