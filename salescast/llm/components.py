"""Connected components of an edge table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.where("low > node").join(least, "node")
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    lower = (edges.join(least, "node").where("low != least")
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return lower.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the undirected edges ``(a, b)``.

    A component is named by its smallest node, which gets a row too.  Loops and
    edges with a NULL end are ignored; an empty table gives an empty one.  The
    edges stay distributed: only a count and a checksum of each round are
    fetched, to see when nothing changes any more.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                  .distinct(), "edges")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = stage(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)
