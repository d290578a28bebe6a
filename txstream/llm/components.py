"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txstream.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge ``x, y`` with the least neighbour of ``x``."""
    return edges.join(edges.groupBy("x").agg(F.min("y").alias("least")), "x")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node that can be reached. Null ends and links of a node to itself are
    ignored. Alternates two star steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the least neighbour it knows. That takes a number of steps in the order of
    the logarithm of the number of nodes, and never holds a node's neighbours together in one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        large = (
            _with_least(both)
            .where("y > x")
            .select(F.col("y").alias("x"), F.least("x", "least").alias("y"))
            .distinct()
        )
        starred = _with_least(large)
        small = (
            starred.select("x", F.col("least").alias("y"))
            .union(starred.where("y != least").select(F.col("y").alias("x"), F.col("least").alias("y")))
            .distinct()
        )
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return nodes.union(edges.select("y", "y").distinct())
