"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.storage import Scratch


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (and the node itself)."""
    if larger_only:  # every node sees its larger neighbours, and itself as one of the group
        seen = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = seen.where("b > a").join(least, "a").select(F.col("b").alias("x"), F.col("least").alias("y"))
    else:  # every node sees its smaller neighbours
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = seen.groupBy("a").agg(F.min("b").alias("least"))
        joined = seen.join(least, "a")
        linked = joined.select(F.col("b").alias("x"), F.col("least").alias("y")).union(least.select(F.col("a").alias("x"), F.col("least").alias("y")))
    return linked.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of an edge ``(a, b)``; the root is the component's smallest node.

    Two steps alternate until nothing changes: link larger neighbours to the
    smallest neighbour, then smaller ones. Both keep the components, and the
    graph ends as stars around the roots after a number of rounds that grows
    with the logarithm of its size. Every round is written to the shared
    folder, so no lineage builds up and no node's edges meet in one task.
    """
    now = scratch.materialize(edges.where("a != b").select("a", "b").distinct(), "edges-0")
    digest = None
    for turn in range(1, 200):
        after = scratch.materialize(_to_least(_to_least(now, larger_only=True), larger_only=False), f"edges-{turn}")
        scratch.remove(scratch.path(f"edges-{turn - 1}"))
        seen = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        now = after
        if seen == digest:
            break
        digest = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select(F.col("b"), F.col("b")).distinct())
