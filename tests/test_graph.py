"""Connected components labelled by the smallest node, checked against a plain union-find."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.operators.graph import component_sizes, connected_components, star_edges


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_equal_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]  # one long chain
    star = [("n090", n) for n in nodes[60:75]]
    cycle = [("n100", "n101"), ("n101", "n102"), ("n102", "n100")]
    extra = [(rnd.choice(nodes[41:60]), rnd.choice(nodes[41:60])) for _ in range(15)]
    edges = chain + star + cycle + extra + [("n119", "n119")]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == _union_find(nodes, edges)


def test_star_edges_link_each_row_and_sizes(spark):
    rows = spark.createDataFrame([(["b", "a", "c", "a"],), (["c", "d"],), (["e"],), ([],)], "m array<string>")
    edges = sorted(tuple(r) for r in star_edges(rows, F.col("m")).collect())
    assert edges == [("a", "b"), ("a", "c"), ("c", "d")]
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    sizes = {r.node: (r.component, r.size) for r in component_sizes(connected_components(nodes, star_edges(rows, F.col("m")))).collect()}
    assert sizes["d"] == ("a", 4) and sizes["e"] == ("e", 1) and sizes["f"] == ("f", 1)
