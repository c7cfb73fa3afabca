"""Connected components of a graph given as links between 64-bit node values.

Alternates two contractions until nothing changes: every node's larger
neighbours are linked to its smallest one, then its smaller neighbours are.
Each pass keeps the components and shortens every path, so the number of passes
grows with the logarithm of the longest chain.  A node with very many links is
reduced to its smallest neighbour before the shuffle, and its links are joined
with that one row, which Spark splits when they are too many for one task.

Each pass is stored in the cluster's shared folder, so plans stay short and a lost
executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.sources.tables import store


def _contract(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours (``u``, ``v``) linked to the smallest of node and neighbours."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(smallest, "u").select("u", "v", F.least("u", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) that is not its component's smallest one.

    ``root`` is the smallest node reachable.  Repeated links and links from a
    node to itself change nothing; no links give no rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = store(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _contract(both).where("v > u and v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _contract(large.distinct())
        small = small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            small.select("u", F.col("low").alias("v"))
        )
        edges = store(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
