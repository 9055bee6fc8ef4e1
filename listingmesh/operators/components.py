"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.session import stage_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row (node, component) per node that has an edge; component is its smallest reachable node.

    Alternates the large-star and small-star steps, which end after a number of rounds that grows
    no faster than the squared logarithm of the number of nodes, whatever the shape of the graph.
    Both steps only ever need the smallest lower neighbour of a node, which is a combined minimum,
    so no neighbour list is ever gathered. Minima are staged before they are joined: a hub's edges
    then arrive through a plain exchange, which adaptive execution can split.

    Edges with a NULL end and edges from a node to itself say nothing and are ignored. Repeated
    edges count once. Without edges the result is empty.
    """
    pairs = stage_table(
        edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .distinct(),
        "components",
    )
    while not _are_stars(pairs):
        pairs = _small_star(_large_star(pairs))
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def _lowest(pairs: DataFrame) -> DataFrame:
    """The smallest lower neighbour of every node that has one."""
    return stage_table(pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("lowest")), "components")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Hang every higher neighbour of a node on the smallest node that it knows."""
    lowest = _lowest(pairs)
    moved = pairs.join(lowest, pairs.lo == lowest.node, "left").select(
        "hi", F.coalesce("lowest", "lo").alias("lo")
    )
    return stage_table(moved.distinct(), "components")


def _small_star(pairs: DataFrame) -> DataFrame:
    """Hang every node, and its other lower neighbours, on its smallest lower neighbour."""
    lowest = _lowest(pairs)
    moved = pairs.join(lowest, pairs.hi == lowest.node).select(F.col("lo").alias("hi"), F.col("lowest").alias("lo"))
    stars = moved.where("hi <> lo").unionByName(lowest.select(F.col("node").alias("hi"), F.col("lowest").alias("lo")))
    return stage_table(stars.distinct(), "components")


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node hangs on one lower node at most, and on none if others hang on it."""
    higher = pairs.select(F.col("hi").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    lower = pairs.select(F.col("lo").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    nodes = higher.unionByName(lower).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.agg(F.count_if(F.col("hangs") + F.col("holds") > 1)).first()[0] == 0
