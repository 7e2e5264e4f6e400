"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a link to
    another one. Nodes may be of any type that can be ordered; nulls link nothing.

    Alternates two steps that replace links by links to smaller nodes: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones are. Components turn into
    stars around their smallest node in a number of rounds that grows with the logarithm of their
    size. Each round is written to the shared checkpoint folder.
    """
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = pairs.where("node > root").distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs
        before = state
        pairs = _tie_smaller(_tie_larger(pairs)).checkpoint()


def _tie_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    # A link (node, root) with node > root makes node a larger neighbour of root.
    tied = pairs.join(least.withColumnRenamed("node", "root"), "root")
    return tied.select("node", F.least("root", "least").alias("root")).distinct()


def _tie_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    tied = pairs.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return tied.unionByName(least.withColumnRenamed("least", "root")).distinct()
