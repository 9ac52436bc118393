"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import join_groups, staged


def _contract(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours (``upward``: the larger ones, else the smaller ones and itself) to its smallest."""
    total = edges.count()
    nearest = F.least(F.min("v"), F.col("u")) if upward else F.min("v")
    hubs = staged(edges.groupBy("u").agg(nearest.alias("low"), F.count(F.lit(1)).alias("degree")), "hubs")
    linked = join_groups(edges, hubs, "u", "degree", total)
    if upward:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
        hubs.select("u", F.col("low").alias("v"))
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    Returns (``node``, ``component``).  Every round is a few joins and grouped
    minima over the remaining edges, written to the shared folder, and no node's
    neighbours are gathered.  It ends when every edge points to the smallest node
    of its component.  Self-loops and repeated edges are ignored.
    """
    current = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    current, before = staged(current, "edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state.n:
            break
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = staged(_contract(both, upward=True).where("u > v").distinct(), "edges")
        current = staged(_contract(up, upward=False).where("u > v").distinct(), "edges")
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
