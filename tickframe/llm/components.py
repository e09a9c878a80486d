"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.batches import store


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node each node is connected to, from edges (a, b).

    Nodes that are their own root have no row.  Two steps alternate until nothing
    changes: every node hands its larger neighbours to its smallest neighbour, then its
    smaller ones.  Distances shrink geometrically, and every step keeps at most as many
    edges as it read, whatever the size of a component.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", "least")).distinct())
        edges = store(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
