"""Projecting many site layouts onto one table schema.

A table is declared as a ``TableSpec``: its output columns in order with a default cleaning rule,
the sites it takes and the product folder each goes to, and per-product rule overrides. A rule is
a function of a field accessor and returns a ``Column``; the accessor gives a key's raw text after
the blank check. Conforming is one ``select`` of ``when(product == …)`` chains, so a new site is a
new entry in the spec, not new code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.captions import caption
from marquee.functions.counts import clean_count, count_from_extract, to_double
from marquee.functions.text import scrub_name, scrub_text

Fields = Callable[[str], Column]
Rule = Callable[[Fields, str], Column]


@dataclass
class TableSpec:
    name: str
    folder: str
    keys: list[str]  # source keys the rules read
    columns: list[tuple[str, str, Rule]]  # (name, type, default rule), in output order
    routes: dict[str, str] | None  # site name -> product; None keeps every site
    overrides: dict[str, dict[str, Rule]] = field(default_factory=dict)
    fixed_product: str | None = None


# Rule builders. ``key`` defaults to the output column's own name.
def T(key: str | None = None) -> Rule:
    return lambda f, col: scrub_text(f(key or col))


def N(key: str | None = None, style: str = "n") -> Rule:
    return lambda f, col: scrub_name(f(key or col), style)


def C(key: str | None = None) -> Rule:
    return lambda f, col: clean_count(f(key or col))


def D(key: str | None = None) -> Rule:
    """A score: scrubbed by rule ``t`` and read as a double, unrounded."""
    return lambda f, col: to_double(scrub_text(f(key or col)))


def CAP(name: str, key: str | None = None, to_count: bool | None = None, zero_on_miss: bool = False) -> Rule:
    """A caption pattern; ``to_count`` parses the capture as a count. ``zero_on_miss`` reads a miss
    on a present field as 0, for captions whose count rule follows the pattern."""

    def rule(f: Fields, col: str) -> Column:
        raw = f(key or col)
        got = caption(raw, name)
        if zero_on_miss:
            return count_from_extract(raw, got)
        if to_count:
            return clean_count(got)
        return got

    return rule


NULL: Rule = lambda f, col: F.lit(None)


def then(first: Rule, fn: Callable[[Column], Column]) -> Rule:
    return lambda f, col: fn(first(f, col))


def route_sites(df: DataFrame, routes: dict[str, str] | None, fixed: str | None = None) -> DataFrame:
    """Keep rows whose scrubbed site name is a route and add ``product``; exact matches only."""
    if routes is None:
        return df.withColumn("product", F.lit(fixed))
    lookup = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return df.where(F.col("site").isin(list(routes))).withColumn("product", F.try_element_at(lookup, F.col("site")))


def conform_sites(df: DataFrame, spec: TableSpec, extra: list[str] | None = None) -> DataFrame:
    """One ``select`` that applies each column's default rule or its product's override."""
    f: Fields = lambda k: F.col(f"`{k}`") if k in df.columns else F.lit(None).cast("string")
    out = []
    for name, typ, default in spec.columns:
        expr = None
        for product, rules in spec.overrides.items():
            if name in rules:
                branch = rules[name](f, name)
                expr = (F.when(F.col("product") == product, branch) if expr is None
                        else expr.when(F.col("product") == product, branch))
        base = default(f, name)
        expr = base if expr is None else expr.otherwise(base)
        out.append(expr.cast(typ).alias(name))
    keep = extra or []
    return df.select(*keep, *out, "product", "dt")


def keys_read(spec: TableSpec) -> dict[str | None, list[str]]:
    """The source keys that each product's rules read, found by applying every rule once."""
    def of(rule: Rule, name: str) -> set[str]:
        keys = set()

        def read(key: str) -> Column:
            keys.add(key)
            return F.col(key)

        rule(read, name)
        return keys

    default = {name: of(rule, name) for name, _, rule in spec.columns}
    products = set(spec.routes.values()) if spec.routes else {spec.fixed_product}
    own = {product: {name: of(rule, name) for name, rule in spec.overrides.get(product, {}).items()} for product in products}
    return {product: sorted({"site_name"}.union(*(default | rules).values())) for product, rules in own.items()}


def fill_from_fallback(value: Column, fallback: Column) -> Column:
    """Use ``fallback`` when ``value`` is null or blank."""
    return F.coalesce(F.nullif(F.trim(value), F.lit("")), fallback)
