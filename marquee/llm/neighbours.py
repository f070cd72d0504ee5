"""Nearest vectors by inner product, found by counting collisions along single projections.

Vectors are scaled into the unit ball and lifted onto the sphere, where the largest inner product is
the smallest distance. Rows are dealt into blocks, and each block keeps one sorted array per random
direction. A query opens a window around its own value in every array and widens all windows step by
step (virtual rehashing), so no bucket borders are fixed beforehand. A row inside enough windows has
collided often enough to be verified with its exact inner product; widening ends when a set share of
the block has been verified. Every block reports its best rows, and the best of these are the answer.

Defined cases: vectors that are null, zero, or hold null or non-finite components take no part, as
query or as candidate; vectors of another length are not compared; equal scores are ordered by id;
rows with the query's own id are no candidates; repeated query rows are asked once; fewer candidates
than ``k`` are returned whole; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CollisionIndex:
    """``directions``: sorted arrays per block. ``collisions``: share of windows a row must lie in.
    ``verified``: share of a block's distinct vectors at which widening ends, and ``least`` times ``k`` of them at any rate. ``width``,
    ``growth``: first half window and its factor per step. ``block``, ``batch``: rows and queries per task.
    """

    directions: int = 64
    collisions: float = 0.7
    verified: float = 0.12
    least: int = 20
    width: float = 0.9
    growth: float = 1.08
    block: int = 8192
    batch: int = 1024


def random_directions(dim: int, count: int) -> np.ndarray:
    """``count`` directions, orthogonal within each run of ``dim``, as unit columns."""
    rng = np.random.default_rng(97)
    runs = [np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(-(-count // dim))]
    return np.hstack(runs)[:, :count] * np.sqrt(dim)


#: Values lie well within this distance of zero, so shifted arrays follow each other without overlap.
_APART = 1000.0


def near_rows(values: np.ndarray, order: np.ndarray, query: np.ndarray, enough: float,
              index: CollisionIndex) -> np.ndarray:
    """Positions of at least ``enough`` rows that collide with the query in enough windows.

    ``values`` holds the sorted arrays one after the other, each shifted by ``_APART`` from the last,
    and ``order`` the rows they belong to. A step counts only what the windows gain on either side.
    """
    rows = len(values) // index.directions
    at = query + _APART * np.arange(index.directions)
    hits = np.zeros(rows, dtype=np.int64)
    needed = index.collisions * index.directions
    low = high = np.searchsorted(values, at)
    width = index.width
    while True:
        left, right = np.searchsorted(values, at - width), np.searchsorted(values, at + width, "right")
        gained = [order[a:b] for a, b in zip(left, low, strict=True)] + [order[a:b] for a, b in zip(high, right, strict=True)]
        hits += np.bincount(np.concatenate(gained), minlength=rows)
        low, high = left, right
        found = np.flatnonzero(hits >= needed)
        if len(found) >= enough:
            return found
        width *= index.growth


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, norm: float,
                 k: int, index: CollisionIndex) -> list[tuple[int, int, float]]:
    """The best ``k`` of a block's rows for each query as ``(query, row, score)``."""
    # Of equal vectors only the k + 1 smallest ids can be among the best k beside the query's own.
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    group = group.reshape(-1)
    members = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[members], np.arange(len(first)))
    distinct = vectors[first]
    scaled = distinct / norm
    lifted = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))])
    directions = random_directions(lifted.shape[1], index.directions)
    projected = np.ascontiguousarray((lifted @ directions).T)
    order = np.argsort(projected, axis=1)
    values = (np.take_along_axis(projected, order, axis=1) + _APART * np.arange(index.directions)[:, None]).ravel()
    order = order.ravel()
    enough = min(len(distinct), max(index.verified * len(distinct), index.least * k))
    asked = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ directions[:-1]
    out = []
    for number, query, at in zip(query_ids, queries, asked, strict=True):
        near = near_rows(values, order, at, enough, index)
        scores = (distinct[near] * query).sum(axis=1)
        if len(near) > k + 1:
            least = np.partition(scores, -(k + 1))[-(k + 1)]
            near, scores = near[scores >= least], scores[scores >= least]
        best = [(-score, ids[m], number) for g, score in zip(near, scores, strict=True)
                for m in members[starts[g]:starts[g] + k + 1] if group[m] == g and ids[m] != number]
        out += [(int(q), int(row), float(-score)) for score, row, q in sorted(best)[:k]]
    return out


def _arrays(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), flat.astype(np.float64).reshape(-1, dim)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector: str = "embedding", index: CollisionIndex = CollisionIndex()) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    Returns ``query_id, rank, vec_id, score``, with ranks from 1. Queries meet all blocks in batches,
    so neither the rows nor the queries of the table ever gather in one task.
    """
    v = F.col(vector)
    sound = v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(
        v, lambda x: x != 0)
    rows = vectors.withColumn("_asked", is_query).where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"),
        F.size(v).alias("dim"), "_asked")
    norms = rows.select("dim", "_asked", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("n"))
    sizes = norms.groupBy("dim").agg(
        F.ceil(F.count(F.lit(1)) / index.block).alias("blocks"), F.max("n").alias("norm"),
        F.ceil(F.count(F.when(F.col("_asked"), 1)) / index.batch).alias("batches"))
    dealt = rows.join(F.broadcast(sizes), "dim")
    spread = F.xxhash64("id", "vector")
    # A row meets every batch of queries, and a query every block of rows.
    blocks = dealt.where("batches > 0").select(
        F.lit(False).alias("asks"), "id", "vector", "dim", "norm", F.pmod(spread, "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("batches") - 1)).alias("batch"))
    asked = dealt.where("_asked").dropDuplicates(["id", "vector"]).select(
        F.lit(True).alias("asks"), "id", "vector", "dim", "norm", F.pmod(spread, "batches").alias("batch"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks")
        asking, block = table.filter(asks), table.filter(pc.invert(asks))
        found = []
        if asking.num_rows and block.num_rows:
            dim = table.column("dim")[0].as_py()
            found = search_block(*_arrays(block, dim), *_arrays(asking, dim), table.column("norm")[0].as_py(), k, index)
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()),
                         "vec_id": pa.array([f[1] for f in found], pa.int64()),
                         "score": pa.array([f[2] for f in found], pa.float64())})

    best = blocks.unionByName(asked).groupBy("dim", "block", "batch").applyInArrow(
        search, "query_id long, vec_id long, score double")
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
