"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = saved(around.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    return (
        around.join(smallest, "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = saved(edges.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    moved = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge.

    Alternates the large-star and small-star steps until the edges stop
    changing; they then join each node to the smallest of its component.  No
    step needs a node's neighbours in one place: each is a grouped minimum, which
    is written, and a join with it, in which adaptive execution may split a node
    with very many neighbours.
    Edges with a null end and edges from a node to itself join nothing and
    are left out; repeated edges count once.  Nodes may be of any type that
    has an order.
    """
    edges = saved(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "edges",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        edges = saved(_small_star(saved(_large_star(edges), "edges")), "edges")
