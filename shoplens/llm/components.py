"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges (node, other): link a node's larger neighbours (large),
    or itself and its smaller ones, to the smallest of them all."""
    turned = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    near = edges.unionByName(turned) if large else edges
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = near.join(least, "node")
    if large:
        linked = linked.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        own = least.where("least < node").select("node", F.col("least").alias("other"))
        linked = linked.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(own)
    return linked.where("node > other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two long columns) with the smallest node it reaches.

    Returns (node, component) for nodes with at least one edge to another node.
    Alternates large-star and small-star steps, which halve distances to the
    smallest node, until the edges stop changing; each round is written to the
    shared folder. Nulls and self-loops are left out; repeated edges count once.
    """
    a, b = edges.columns[:2]
    current = saved(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "edges")
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return current.select("node", F.col("other").alias("component")).unionByName(
                current.select(F.col("other").alias("node"), F.col("other").alias("component"))).distinct()
        state = seen
        current = saved(_star(_star(current, large=True), large=False), "edges")
