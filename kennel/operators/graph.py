"""Connected components of a graph given as a table of edges.

Two steps alternate until no edge changes. In the large step every node tells
its larger neighbours the smallest node it knows, in the small step its smaller
ones. Each step at least keeps the components and pulls nodes closer to the
smallest one, so even a long chain is done after a number of rounds that grows
with the logarithm of its length. In the end every node has one edge, to the
smallest node of its component.

All steps are joins and aggregates on the edge table, so a node with many
neighbours costs one row per edge. Each round's edges are checkpointed to the
shared checkpoint folder: the plan does not grow and a lost executor only costs
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.session import ensure_checkpoint_dir


def _lowered(edges: DataFrame) -> DataFrame:
    """(v, m): every edge (u, v) with v turned towards the smallest node m that u knows."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node reached.

    Nodes may be of any type with an order. Edges with a NULL end are ignored;
    an edge from a node to itself makes that node a component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = edges.select("u").union(edges.select("v")).distinct().select(F.col("u").alias("node"))
    pairs = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    pairs = pairs.distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowered(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowered = _lowered(large)
        small = lowered.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(
            lowered.select("u", F.col("m").alias("v"))).distinct()
        pairs = small.checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(pairs.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component label (the smallest left id) for every left node in ``edges``.

    ``edges`` holds (left, right) pairs without NULLs. Returns (left, label).
    """
    node = lambda side, column: F.struct(F.lit(side).alias("side"), F.col(column).alias("id"))
    found = connected_components(edges.select(node(0, left).alias("a"), node(1, right).alias("b")), "a", "b")
    return found.where("node.side = 0").select(
        F.col("node.id").alias(left), F.col("component.id").alias("label"))
