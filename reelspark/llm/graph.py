"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.frames import settled


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has links down to one other at most, and none leads on from there."""
    down, up = links.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")), links.select("v", F.lit(0), F.lit(1))
    nodes = down.union(up).groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`): the smallest node that each node of `edges` (columns
    `a`, `b`, both long) can reach. Nodes without edges don't appear.

    Every round links each node and its larger neighbours to the smallest neighbour,
    then each node's smaller neighbours likewise, which keeps all components whole
    and ends in stars after a few rounds, however long the chains. Each step needs
    minima by node only. They are stored before edges are joined with them: both sides
    of the join are then plain shuffles, which adaptive skew handling can split, so that
    a node with very many neighbours is no burden. Merge joins keep the many small
    tables of the last rounds off the driver, which would build a broadcast of each."""
    links = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _all_stars(links):
        both = links.union(links.select("v", "u"))
        least = settled(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        # u > v and m <= u: the larger neighbours of u, the sources here, go to m.
        large = settled(
            links.select(F.col("v").alias("u"), F.col("u").alias("far")).join(least.hint("merge"), "u")
            .select(F.col("far").alias("u"), F.col("m").alias("v")).distinct()
        )
        # Now the smaller neighbours of each node, and the node itself, go to the smallest of them.
        lowest = settled(large.groupBy("u").agg(F.min("v").alias("m")))
        small = (
            large.join(lowest.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", F.col("m").alias("v")))
        )
        links = settled(small.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
