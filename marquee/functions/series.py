"""Popularity index lists aligned into daily points.

A record carries three flat lists, ``date,value,date,value,…`` for PC, mobile and the total. Point
``i`` takes its day and PC value from the PC list (slots ``2i`` and ``2i+1``) and the mobile and
total values from slot ``2i+1`` of their lists; a short list gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.functions.text import let

POINT_TYPE = "array<struct<day:string,pc:string,mobile:string,total:string>>"


def _slot(arr: Column, i: Column) -> Column:
    return F.nullif(F.get(arr, i), F.lit(""))


def align_series(pc: Column, mobile: Column, total: Column) -> Column:
    """Build the ``(day, pc, mobile, total)`` points; no PC list gives an empty array.

    The three lists are split once and bound with ``let``, so each point reads its slots from
    the split arrays instead of re-scrubbing and re-splitting the lists per point.
    """
    empty = F.array().cast("array<string>")
    lists = F.struct(
        F.coalesce(split_list(pc), empty).alias("p"),
        F.coalesce(split_list(mobile), empty).alias("m"),
        F.coalesce(split_list(total), empty).alias("t"),
    )

    def build(s: Column) -> Column:
        pcs, mob, tot = s["p"], s["m"], s["t"]
        # Even slots 0, 2, 4, … below the last full pair hold the days.
        starts = F.filter(F.transform(pcs, lambda _, i: i), lambda i: (i % 2 == 0) & (i + 1 < F.size(pcs)))
        return F.transform(
            starts,
            lambda i: F.struct(
                _slot(pcs, i).alias("day"),
                _slot(pcs, i + 1).alias("pc"),
                _slot(mob, i + 1).alias("mobile"),
                _slot(tot, i + 1).alias("total"),
            ),
        )

    return let(lists, build).cast(POINT_TYPE)


def render_series(points: Column) -> Column:
    """The stored text form ``day|pc|mobile|total,…`` of a point array."""
    return F.array_join(
        F.transform(
            points,
            lambda p: F.concat_ws("|", *[F.coalesce(p[f], F.lit("null")) for f in ("day", "pc", "mobile", "total")]),
        ),
        ",",
    )
