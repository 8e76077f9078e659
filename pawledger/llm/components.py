"""Connected components of a graph given as a table of edges.

Alternating large-star and small-star steps rewrite the edges until every node
points at the smallest node of its component. Each step is a map-side combined
minimum and a join, so neither a component nor a node's neighbours are ever
gathered in one task, and nothing but two scalars per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.session import checkpointed


def _star(edges: DataFrame) -> DataFrame:
    """Edges (u, v) rewritten to point from v to the smallest of u and its neighbours, and from u to it."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter("u != v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` must point from the larger to the smaller node, as large-star leaves them."""
    starred = _star(edges)
    return (starred.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(starred.select("u", F.col("m").alias("v")))
            .filter("u != v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (columns u and v, integers); the root is the smallest node.

    Self-loops and NULL ends are ignored, repeated edges count once, and a graph
    without edges gives no row.
    """
    current = checkpointed(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                           .distinct())
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        current = checkpointed(_small_star(_large_star(current)))
