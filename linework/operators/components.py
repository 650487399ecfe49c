"""Connected components of an undirected graph with the large-star / small-star method.

The method (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii, "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires edges so that every
vertex ends up attached directly to the smallest vertex of its component.
Each round is a few grouped minimums and equi-joins on the vertex key; no
vertex's neighbourhood is collected into one row, and the number of rounds
grows with the logarithm of the component size, not its diameter.  Edges are
checkpointed after every round so the lineage stays short and a lost
executor only repeats the current round.  The grouped minimums are
checkpointed before they are joined back: both sides of the join then arrive
by a plain exchange, and adaptive execution can split the partition of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(a, b)`` with ``a < b``; self loops dropped."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of u to the smallest vertex around u."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    out = both.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(out).checkpoint()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach u and its smaller neighbours to the smallest of them."""
    low = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = low.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = low.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(moved.unionByName(centre)).checkpoint()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to the smallest vertex of its component."""
    two_parents = edges.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not two_parents.isEmpty():
        return False
    centres = edges.select(F.col("a").alias("x")).distinct()
    return edges.select(F.col("b").alias("x")).join(centres, "x", "left_semi").isEmpty()


def component_parents(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex that is not the smallest of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type (direction ignored).
    The result is checkpointed and holds each vertex once.
    """
    current = _normalise(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current))
    return current.select(F.col("b").alias("vertex"), F.col("a").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, component, size)`` for every vertex.

    ``vertices`` has a column ``name``; ``edges`` has ``src`` and ``dst``
    (direction ignored).  ``component`` is the smallest name, in binary
    order, among the vertices connected to the row's vertex, and ``size``
    the number of vertices in that component.  A vertex without edges is a
    component of its own.  Needs ``spark.checkpoint.dir``.
    """
    parents = component_parents(edges).withColumnRenamed("vertex", "name")
    labels = vertices.select("name").distinct().join(parents, "name", "left").select(
        "name", F.coalesce("component", "name").alias("component")).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "component").select("name", "component", "size")
