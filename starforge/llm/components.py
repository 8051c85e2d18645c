"""Connected components of a graph of any size, by alternating star operations.

Every round links each node's larger neighbours to its smallest neighbour, then each node's
smaller neighbours to the smallest of them, until nothing changes (Kiveris et al., "Connected
Components in MapReduce and Beyond"). Edges shrink to one star per component in a number of
rounds that grows with the logarithm of the size. Minima are partial aggregates, so a node with
a third of all edges does not gather them in one task, and both sides of each join are stored
tables, which lets adaptive execution split such a node's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialise


def components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``edges`` (columns a, b of bigint).

    The component is the smallest node in it. Loops, repeated edges and edges with a null end
    change nothing; a node that has only such edges is in no row. No edges give an empty table.
    """
    links = materialise(_distinct(edges.select(F.col("a"), F.col("b"))), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger, _ = _to_least(both, F.col("b") > F.col("a"))
        links = materialise(_distinct(larger), "links")
        smaller, own = _to_least(links, F.lit(True))
        links = materialise(_distinct(smaller.unionByName(own)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _to_least(edges: DataFrame, which: Column) -> tuple[DataFrame, DataFrame]:
    """Edges from the chosen neighbours of each node, and from the node, to the smallest of all."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    least = materialise(least, "least")
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved, least.select("a", F.col("m").alias("b"))


def _distinct(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one edge to a centre or is a centre."""
    ends = links.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.max(F.when(F.col("up") > 0, F.col("up") + F.col("down")))).first()[0] in (None, 1)
