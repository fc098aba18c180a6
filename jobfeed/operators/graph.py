"""Connected components on Spark DataFrames.

Alternating large-star and small-star steps: each step points a node's
neighbours at the smallest node it knows of, which keeps every component
connected while its edges turn into one star around its smallest node.  The
number of rounds grows with the logarithm of the component's size, whatever
the order of its nodes, and the loop ends when a round changes nothing.  The
minimum of each node's neighbours is aggregated before it is joined back, so
a hub's edges never have to meet in one task; adaptive execution splits them.
Lineage is cut with reliable checkpoints in the session's shared checkpoint
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    around = _both_ways(edges)
    smallest = around.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
    return (around.where(F.col("dst") > F.col("src")).join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of these."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = (edges.join(smallest, "src").where(F.col("dst") != F.col("root"))
             .select(F.col("dst").alias("src"), F.col("root").alias("dst")))
    return moved.unionByName(smallest.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node on an edge of ``edges(src, dst)``.

    ``component`` is the smallest node of the node's component.  Nodes
    without edges are not listed; callers add them as their own component.
    Edges with a null end, or from a node to itself, are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        stars.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
