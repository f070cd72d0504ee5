"""The tree of conversation prefixes, with subtree totals by parallel tree contraction.

Every distinct sequence of first turns is a node below the textless root. A prefix is known by 128
bits: the hashes of its turns, each seeded with its place, combined by exclusive or. Its parent's
bits follow from its own and its last turn's, so no row looks at another to find its parent.

Totals over subtrees are summed by contracting the tree. Raking removes all leaves at once and adds
their totals to their parents. Compressing removes nodes with a single child from chains, none of
them neighbours, and notes on the child's edge what the removed node would have passed up. Both
alternate until nothing is left, which takes a number of rounds that grows with the logarithm of the
tree's size however long its chains are. Then the removed chain nodes are put back, last ones first,
each with its child's total and its own share.

Defined cases: null roles and texts count as empty; turns without a number come first, and turns of
equal number are ordered by a hash of their content; rows without an id form one conversation, which
counts as a member but never names a node; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.near_dedup import stored
from marquee.llm.text import whole
from marquee.operators.ranking import rank_within

STRETCH = 4096
IDS_PER_ROW = 512
ROOT = "0.0"


def _bits(a: Column, b: Column) -> Column:
    return F.concat(F.hex(a), F.lit("."), F.hex(b))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth``, the ``node`` of the prefix it ends, its ``parent`` node
    and the turn's UTF-8 ``bytes``."""
    role, text = whole(F.col("role")), whole(F.col("text"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
                        F.xxhash64(F.lit("second"), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    ranked = rank_within(said, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "depth")
    placed = ranked.select("conv_id", "depth", "bytes", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"),
                           F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"))
    # A very long conversation is combined in stretches, each of which starts from those before it.
    whole_stretch = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = whole_stretch.select(F.col("conv_id").alias("_conv"), F.col("stretch").alias("_stretch"),
                                  F.bit_xor("a").over(earlier).alias("a0"), F.bit_xor("b").over(earlier).alias("b0")).where("_stretch > 0")
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    runs = placed.withColumns({"xa": F.bit_xor("a").over(so_far), "xb": F.bit_xor("b").over(so_far)}).join(
        starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch")), "left")
    xa = F.col("xa").bitwiseXOR(F.coalesce("a0", F.lit(0)))
    xb = F.col("xb").bitwiseXOR(F.coalesce("b0", F.lit(0)))
    return runs.select("conv_id", F.col("depth").cast("long").alias("depth"), _bits(xa, xb).alias("node"),
                       _bits(xa.bitwiseXOR(F.col("a")), xb.bitwiseXOR(F.col("b"))).alias("parent"), "bytes")


def _rake(alive: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Remove all leaves: their totals, and the other nodes with what the leaves passed up."""
    above = alive.where("parent is not null").select(F.col("parent").alias("node"), F.lit(True).alias("_inner")).distinct()
    marked = stored(alive.join(above, "node", "left"), "raked")
    leaves = marked.where("_inner is null")
    passed = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        *[F.sum(F.col(v) + F.col(f"{v}_up")).alias(f"{v}_in") for v in values])
    rest = marked.where("_inner").join(passed, "node", "left")
    return leaves.select("node", *values), rest.select("node", "parent", *[
        (F.col(v) + F.coalesce(f"{v}_in", F.lit(0))).alias(v) for v in values], *[f"{v}_up" for v in values])


def _compress(alive: DataFrame, values: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """Remove nodes with one child, no two of them neighbours: the removed nodes with their child and
    what they add to its total, and the other nodes with their edges led past the removed ones."""
    child = F.struct("node", *[f"{v}_up" for v in values])
    below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(child).alias("_child"))
    drawn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    offered = alive.where(F.col("parent").isNotNull() & drawn).join(below.where("_n = 1"), "node")
    taken = offered.join(offered.select(F.col("node").alias("_next")), F.col("_child.node") == F.col("_next"), "left_anti")
    taken = stored(taken.select("node", "parent", F.col("_child.node").alias("child"),
                                *[(F.col(v) + F.col(f"_child.{v}_up")).alias(v) for v in values],
                                *[(F.col(v) + F.col(f"{v}_up")).alias(f"{v}_edge") for v in values]), "compressed")
    led = taken.select(F.col("child").alias("node"), F.col("parent").alias("_parent"), *[f"{v}_edge" for v in values])
    rest = alive.join(taken.select("node"), "node", "left_anti").join(led, "node", "left")
    return taken.select("node", "child", *values), rest.select("node", F.coalesce("_parent", "parent").alias("parent"), *values, *[
        (F.col(f"{v}_up") + F.coalesce(f"{v}_edge", F.lit(0))).alias(f"{v}_up") for v in values])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` with the sum of each of ``values`` over its subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null at a root) and the values as whole numbers.
    """
    alive = stored(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"{v}_up") for v in values]), "tree")
    totals, chains, turn = None, [], 0
    while not alive.isEmpty():
        leaves, alive = _rake(alive, values)
        totals = leaves if totals is None else totals.unionByName(leaves)
        alive = stored(alive, "inner")
        if alive.isEmpty():
            break
        chain, alive = _compress(alive, values, turn)
        alive = stored(alive, "alive")
        if not chain.isEmpty():
            chains.append(chain)
        turn += 1
    if totals is None:
        return tree.select("node", *values)
    for chain in reversed(chains):
        known = stored(totals, "totals")
        back = chain.join(known.select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_of") for v in values]), "child")
        totals = known.unionByName(back.select("node", *[(F.col(v) + F.col(f"{v}_of")).alias(v) for v in values]))
    return totals


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running = None, None
    for batch in batches:
        out = []
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at != node:
                if node is not None:
                    out.append((node, running.hexdigest()))
                node, running = at, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in out], pa.string()), pa.array([d for _, d in out], pa.string())],
                                         names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ascending, comma-joined ids ``conv_id`` of each node.

    Ids are joined in bounded pieces before they meet, and the pieces of a node pass through the
    digest one after the other, so a node shared by many conversations is never held whole.
    """
    pieces = ends.where("conv_id is not null").groupBy("node", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _digests, "node string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of all conversations, one row per node.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id``s that
    have no turn. Returns ``conv_id`` (the smallest conversation that begins with the prefix),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of the subtree,
    ``saved_tokens`` (bytes that a cache of shared prefixes saves in the subtree) and ``ends_sha256``,
    a digest of the conversations that end at the node.
    """
    steps = stored(prefixes(turns), "prefixes")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = ids.distinct()
    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = ids.agg(*members).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    below = steps.groupBy("node", "depth").agg(F.max("parent").alias("parent"), *members, F.max("bytes").alias("bytes"))
    nodes = stored(root.unionByName(below), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "family")
    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    silent = ids.join(last.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node"))
    digests = id_digests(last.unionByName(silent))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(digests, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
