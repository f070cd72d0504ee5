"""Connected components of a name graph, as an iterative DataFrame job.

Every node starts labelled with itself. Each round gives a node the smallest label among itself
and its neighbours, then lets every node jump to its label's own label, which halves long chains.
Labels only ever name nodes of the same component and only decrease, so when a round changes
nothing each component is labelled with its smallest node. Only the count of changed labels
reaches the driver. Each round's labels are checkpointed to the shared checkpoint folder, so the
plan stays short and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir, scratch_path


def star_edges(df: DataFrame, members: Column) -> DataFrame:
    """Edges linking every member of a row's list to the row's smallest member.

    A row of ``k`` names gives ``k - 1`` edges instead of all ``k * (k - 1) / 2`` pairs, and the
    names still end up in one component.
    """
    rows = df.select(F.array_distinct(members).alias("_m")).where(F.size("_m") > 1)
    return rows.select(F.array_min("_m").alias("src"), F.explode("_m").alias("dst")).where(
        F.col("src") != F.col("dst")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (either direction).
    Returns ``node, component``.
    """
    checkpoint_dir(nodes.sparkSession)
    # Both directions of every edge from one generator, not a union of two scans.
    pair = F.explode(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    ))
    links = (edges.select(pair.alias("e")).select("e.src", "e.dst")
             .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        # Smallest label offered by the neighbours, combined in each task before the shuffle.
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("offer"))
        spread = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        # Jump: take the label of the node named by the label, when smaller.
        parent = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes in each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")


def influence(links: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """Rank nodes by a walk that follows weighted links: ``node, partners, shared, score``.

    ``links`` has ``src, dst, weight`` in both directions. With probability ``damping`` the walk goes to
    a partner, drawn by the links' weights, else to any node; the scores add up to 1. Scores divided by
    their node's weight solve a symmetric system, on which Chebyshev's iteration closes in about twice
    as fast as repeated walking. A step's remainder bounds the distance to the exact solution, and the
    loop ends when each score is proven to lie within the relative ``error``.
    """
    spark = links.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    links = kept(links, "links")
    nodes = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("shared"))
    count, weight = nodes.agg(F.count(F.lit(1)), F.sum("shared")).first()
    if not count:
        return nodes.withColumn("score", F.lit(0.0))
    start = F.lit(1.0 / weight)
    state = kept(nodes.withColumns({"value": start, "before": start}), "influence")
    omega, first = 1.0, True
    while True:
        passed = links.join(state.select(F.col("node").alias("src"), "value"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("weight") * F.col("value")).alias("_in"))
        walked = (1 - damping) / count / F.col("shared") + damping * F.col("_in") / F.col("shared")
        state = kept(state.join(passed, "node").select(
            "node", "partners", "shared", F.abs(walked - F.col("value")).alias("rest"), F.col("value").alias("before"),
            (omega * (walked - F.col("before")) + F.col("before")).alias("value")), "influence")
        rest, least = state.agg(F.max("rest"), F.min("before")).first()
        if rest / (1 - damping) <= error / 2 * least:
            return state.select("node", "partners", "shared", (F.col("before") * F.col("shared")).alias("score"))
        omega, first = 1 / (1 - damping ** 2 / 2) if first else 1 / (1 - damping ** 2 * omega / 4), False
