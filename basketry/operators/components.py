"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing.  The *large star* step
hangs every larger neighbour of a node on the node's smallest neighbour; the
*small star* step does the same with the smaller neighbours.  Both keep the
components as they are, never add edges, and shorten paths by about half, so
the number of rounds grows with the logarithm of the longest path.  Each node
ends up linked to the smallest node of its component and to nothing else.

Smallest neighbours come from an aggregation and go back through a join, so a
node with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.workspace import shared_root


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """``(node, other)`` pairs with the smallest of each node's others added."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one,
    directly or not; ``component`` is the smallest node of its component.

    Edges with a null end and edges from a node to itself link nothing, so
    a node that has only such edges is not in the result.
    """
    shared_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    down = (edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
            .distinct().checkpoint())
    before = None
    while True:
        state = down.agg(F.count(F.lit(1)),
                         F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return down.select("node", F.col("other").alias("component"))
        before = state
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_hang_on_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
                 .distinct())
        small = _hang_on_smallest(large)
        down = (small.select("node", F.col("least").alias("other"))
                .unionByName(small.where(F.col("other") != F.col("least"))
                             .select(F.col("other").alias("node"), F.col("least").alias("other")))
                .distinct().checkpoint())
