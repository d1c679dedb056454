"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.session import discard, materialize


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, root) for every node that has a link; the root is the smallest node of its component.

    Every round hangs each node's neighbours on the smallest of them, first the larger neighbours, then the smaller
    ones, until all links lead from a node to its root. Rounds grow with the logarithm of a component's size, and a
    node with very many neighbours needs only its minimum, never the list of them.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    edges = materialize(edges)
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        # For the links of each node to larger nodes: (larger, node) becomes (larger, least of node).
        large = edges.withColumnRenamed("node", "larger").withColumnRenamed("root", "node").join(least, "node")
        large = large.select(F.col("larger").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        hung = small.select(F.col("root").alias("node"), F.col("least").alias("root")).union(least.select("node", F.col("least").alias("root")))
        after = materialize(hung.where("node != root").distinct())
        done = after.count() == edges.count() and after.exceptAll(edges).isEmpty()
        discard(edges)
        if done:
            return after
        edges = after
