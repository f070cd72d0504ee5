"""Keyed tables: merges in any order end alike, and rewrite only the buckets they touch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.sources import keyed, warehouse

KEYS = ["site", "name"]
ROWS = [("a", f"n{i}", i % 3, f"v{i}") for i in range(40)] + [
    ("a", "n1", 9, "newer"), ("a", "n2", None, "oldest"), ("a", None, 1, "no name"), ("a", None, 2, "no name, newer"),
    (None, "n3", 1, "no site"), ("a", "n5", 2, "v5"), ("a", "n5", 2, "v5")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "site string, name string, at int, value string")


def _expected(rows):
    best = {}
    for row in rows:
        rank = (-1 if row[2] is None else row[2], row[3])
        if row[:2] not in best or rank > best[row[:2]][0]:
            best[row[:2]] = (rank, row)
    return sorted((row for _, row in best.values()), key=repr)


def test_merges_in_any_order_end_alike(spark):
    keep = keyed.latest(F.struct("at", "value"))
    for parts in ([ROWS[::2], ROWS[1::2]], [ROWS[30:], [], ROWS[:10], ROWS[5:35], ROWS[30:]]):
        root = scratch_path(spark, "keyed")
        for part in parts:
            keyed.merge(_frame(spark, part), root, "t", KEYS, keep, buckets=5)
        got = keyed.read(spark, root, "t", _frame(spark, []).schema)
        assert sorted(map(tuple, got.collect()), key=repr) == _expected(ROWS)


def test_merge_rewrites_only_touched_buckets(spark):
    root, keep = scratch_path(spark, "keyed"), keyed.latest(F.col("at"))
    keyed.merge(_frame(spark, ROWS[:40]), root, "t", KEYS, keep, buckets=8)
    before = warehouse.committed(spark, root)
    touched = keyed.merge(_frame(spark, [("a", "n7", 50, "new")]), root, "t", KEYS, keep, buckets=8)
    after = warehouse.committed(spark, root)
    assert len(before) == 8 and len(touched) == 1
    assert {bucket for (_, bucket, _), run in after.items() if run not in before.values()} == set(touched)
    assert keyed.read(spark, root, "t", _frame(spark, []).schema).where("value = 'new'").count() == 1
    with pytest.raises(ValueError):
        keyed.merge(_frame(spark, ROWS), root, "t", KEYS, keep, buckets=9)


def test_failed_merge_changes_nothing(spark):
    root, keep = scratch_path(spark, "keyed"), keyed.latest(F.col("at"))
    keyed.merge(_frame(spark, ROWS[:5]), root, "t", KEYS, keep)
    broken = _frame(spark, ROWS[5:9]).withColumn("value", F.raise_error(F.lit("made up for this test")).cast("string"))
    with pytest.raises(Exception, match="made up for this test"):
        keyed.merge(broken, root, "t", KEYS, keep)
    got = keyed.read(spark, root, "t", _frame(spark, []).schema)
    assert sorted(map(tuple, got.collect())) == sorted(ROWS[:5])
