"""Reading crawl lines: one JSON object per line, each wanted key returned as JSON text.

A line is well formed when the whole untrimmed text is one JSON object: it must start with ``{``,
end with ``}`` and parse. Each line is parsed once into a semi-structured value, and every wanted
key is read from it as compact JSON text (``["1,234"]``), a bare string (``1,234``) or null.
Arrays come back normalized, so ``[ "" ]`` reads as ``[""]`` and ``"\\u4e07"`` as ``万``. Of a key that
an object repeats, the last value counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import let, missing, scrub_text

OK, NO_SITE, BAD_JSON = "ok", "no_site", "bad_json"
META = ["line_id", "folder", "dt", "fetched_at"]


def parsed_object(line: Column, kind: str = "variant") -> Column:
    """The parsed object read as ``kind``, or null when the line is not exactly one JSON object."""
    framed = line.startswith("{") & line.endswith("}")
    # The parser stops after the first value; a marker behind it shows that nothing else follows.
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"~end~"]')))
    alone = lambda v: (F.try_variant_get(v, "$[1]", "string") == "~end~") & F.try_variant_get(v, "$[2]", "string").isNull()
    return F.when(framed, let(listed, lambda v: F.when(alone(v), F.try_variant_get(v, "$[0]", kind))))


def texts_of(keys: list[str]) -> str:
    """The type that reads the keys' values as texts in one struct: arrays and objects as compact JSON,
    strings bare, null as null.

    They leave the object in one pass over its entries, however many keys are asked for."""
    return "struct<" + ", ".join(f"`{k}` string" for k in keys) + ">"


def parse_texts(lines: DataFrame, keys: Iterable[str], keep_line: bool = False,
                keep_document: bool = False) -> DataFrame:
    """Parse lines once; return metadata, ``status``, ``site`` and the keys' texts as one struct ``texts``.

    ``key_columns`` makes columns of the struct. Until then a line is one value, however many keys are
    asked for, and a stored one is read back only as far as its keys are used.
    """
    # Spark takes objects with repeated keys for broken ones unless the session says otherwise.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keys = list(dict.fromkeys(["site_name", *keys]))
    meta = [c for c in META if c in lines.columns]
    if keep_document:
        doc = lines.select(*meta, "line", parsed_object(F.col("line")).alias("_doc"))
        doc = doc.select("*", F.try_variant_get("_doc", "$", texts_of(keys)).alias("_texts"))
    else:
        doc = lines.select(*meta, "line", parsed_object(F.col("line"), texts_of(keys)).alias("_texts"))
    site = scrub_text(missing(F.col("_texts.site_name")))
    status = (
        F.when(F.col("_texts").isNull(), F.lit(BAD_JSON))
        .when(site.isNull(), F.lit(NO_SITE))
        .otherwise(F.lit(OK))
    )
    # The parsed values leave through a one-row generator. Filters on them (status, site, any key)
    # then stay above it instead of being pushed down as copies of the parse, so each line is parsed
    # exactly once, after the scan's rows have been spread over the task slots.
    parsed = F.struct(status.alias("status"), site.alias("site"), F.col("_texts").alias("texts"),
                      *([F.col("_doc").alias("document")] if keep_document else []))
    return doc.select(*meta, *(["line"] if keep_line else []), F.inline(F.array(parsed)))


def key_columns(parsed: DataFrame) -> DataFrame:
    """The rows of ``parse_texts`` with one raw text column per key in place of the struct.

    The blank check is applied, so ``[""]`` and JSON null are null."""
    texts = [missing(F.col("texts")[k]).alias(k) for k in parsed.schema["texts"].dataType.fieldNames()]
    rest = [c for c in parsed.columns if c not in ("texts", "document")]
    return parsed.select(*rest, *texts, *[c for c in parsed.columns if c == "document"])


def parse_crawl(lines: DataFrame, keys: Iterable[str], keep_line: bool = False,
                keep_document: bool = False) -> DataFrame:
    """Parse lines once; return metadata, ``status``, ``site`` and one raw text column per key.

    ``status`` is ``ok`` for an object with a non-blank ``site_name``, ``no_site`` for an object
    without one and ``bad_json`` for everything else. Raw columns already have the blank check
    applied, so ``[""]`` and JSON null are null. ``keep_document`` adds the parsed object as ``document``.
    """
    return key_columns(parse_texts(lines, keys, keep_line, keep_document))


def any_present(keys: Iterable[str]) -> Column:
    """True when at least one of the keys has a non-null value."""
    cols = [F.col(k).isNotNull() for k in keys]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not well-formed objects, with the reason and the original text."""
    return parsed.where(F.col("status") == BAD_JSON).select(
        *[c for c in META if c in parsed.columns], F.col("status").alias("reason"), "line"
    )
