"""Connected components of an undirected graph, by contraction.

Each round every node joins its smallest neighbour (by id first, then by a hash that
changes with the round, so that long paths shrink too), edges are rewritten between the
joined nodes, and edges inside one node disappear. Once the edges left fit into one task
with certainty, that task joins the rest. The steps are then followed back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import checkpoint_dir

# Edges, counted in both directions, that one task joins: some hundred megabytes.
LAST_EDGES = 1_000_000


def _join_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One node of each component as the parent of all its nodes."""
    parent: dict = {}

    def top(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for frame in frames:
        for a, b in frame.itertuples(index=False):
            parent[top(a)] = top(b)
    yield pd.DataFrame([(n, top(n)) for n in list(parent)], columns=["node", "parent"])


def connected_components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """``node, component`` for each node of ``edges`` (``src, dst``): the smallest node that can be reached.

    Direction, repeated edges and self-loops make no difference. Edges with a null end are ignored. Nodes
    can be numbers, texts or binary values.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.select("src", "dst").dropna()
    both = ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    roots = both.select(F.col("src").alias("node"), F.col("src").alias("parent")).distinct()
    left, steps = both.filter("src != dst"), []
    while (n := left.count()) > last_edges:

        def rank(node: str) -> Column:
            order = F.xxhash64(F.col(node), F.lit(len(steps))) if steps else F.lit(0).cast("bigint")
            return F.struct(order.alias("order"), F.col(node).alias("node"))

        least = left.groupBy("src").agg(F.min(rank("dst")).alias("least"))
        joined = least.select(F.col("src").alias("node"), F.least("least", rank("src"))["node"].alias("parent")).checkpoint()
        steps.append(joined)
        at_src = left.join(joined.withColumnRenamed("node", "src"), "src").select(F.col("parent").alias("src"), "dst")
        at_dst = at_src.join(joined.withColumnRenamed("node", "dst"), "dst").select("src", F.col("parent").alias("dst"))
        left = at_dst.filter("src != dst").distinct().checkpoint()
    if n:
        kind = dict(both.dtypes)["src"]
        steps.append(left.repartition(1).mapInPandas(_join_all, f"node {kind}, parent {kind}").checkpoint())
    for step in steps:
        later = step.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        roots = roots.join(later, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
    roots = roots.checkpoint()
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component")).checkpoint()
    return roots.join(smallest, "parent").select("node", "component")
