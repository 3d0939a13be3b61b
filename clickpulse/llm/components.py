"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``, in any direction.  Every round links
    each node's larger neighbours to its smallest neighbour, then each node's
    smaller ones, which turns components into stars around their smallest node
    in a number of rounds that grows with the logarithm of their size.  A
    node's smallest neighbour is joined back to its links, so that a node with
    very many links is never gathered in one task.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        # Large star: links of both directions, larger neighbours move.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: each node and its smaller neighbours move to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        edges = small.checkpoint()
        # Links only ever move to smaller nodes, so they have settled when
        # neither their number nor the sums of their ends change.
        state = edges.agg(F.count(F.lit(1)), *[F.sum(F.col(c).cast("decimal(20,0)")) for c in ("a", "b")]).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
