"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpointing


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; needs a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(least, "a").filter(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def component_links(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node, component``.

    ``edges`` holds pairs in its first two columns, in any order; loops and
    repeats are harmless, and pairs with a NULL end are ignored.  Components
    shrink to stars by alternately linking neighbours to the smallest node
    around them, which takes a number of steps that grows with the logarithm of
    the longest path.  The loop ends only when a step changes nothing.  The
    smallest node of each component is left out: it has no smaller node.
    """
    ensure_checkpointing(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = (edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state or after[0] == 0:
            return links.toDF("node", "component")
        state = after
        links = _small_star(_large_star(links)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node of ``nodes`` (column ``node``) with ``label``, the smallest node
    reachable from it over ``edges`` (itself if it has no edge)."""
    found = component_links(edges).withColumnRenamed("component", "label")
    return nodes.select("node").join(found, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
