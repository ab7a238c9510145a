"""The co-production network: countries linked by films they made together.

Both algorithms iterate DataFrame joins and aggregations; lineage is cut
with ``checkpoint()`` into the cluster's checkpoint folder, so a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.components import connected_components
from cinelake.operators.lists import element_pairs, usable_elements
from cinelake.session import ensure_checkpointing


def country_nodes(silver: DataFrame) -> DataFrame:
    return (silver.select(F.explode(usable_elements("production_countries", distinct=True))
                          .alias("node"))
            .distinct())


def country_edges(silver: DataFrame) -> DataFrame:
    """Weighted undirected edges (a < b, films), one row per linked pair."""
    return (element_pairs(silver, "production_countries", [], "a", "b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")))


def coproduction_components(silver: DataFrame) -> DataFrame:
    """Each country with its component (smallest member name) and component size."""
    labels = connected_components(country_nodes(silver), country_edges(silver))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("country"),
                                              F.col("label").alias("component"), "size")


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tol: float = 1e-13, rounds_per_checkpoint: int = 10) -> DataFrame:
    """Damped random-walk rank of an undirected weighted graph; ranks sum to 1.

    Walkers follow an edge in proportion to its weight; walkers on a node
    with no edge, and a ``1 - damping`` share of all walkers, jump to a
    uniformly random node.  With uniform jumps for both, the rank is the
    normalised solution of ``x = damping * P^T x + (1 - damping) / N``, where
    ``P`` holds only real edges, so the rounds need no global sum of
    dangling rank: they chain as plain joins and are checkpointed in blocks.
    """
    ensure_checkpointing(nodes.sparkSession)
    n = nodes.count()
    both = edges.select("a", "b", "w").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    out_w = both.groupBy("a").agg(F.sum("w").alias("wa"))
    trans = (both.join(out_w, "a")
             .select(F.col("a").alias("src"), F.col("b").alias("dst"),
                     (F.col("w") / F.col("wa")).alias("p"))).checkpoint()
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    while True:
        prev = x
        for _ in range(rounds_per_checkpoint):
            flow = (trans.join(x.withColumnRenamed("node", "src"), "src")
                    .groupBy("dst").agg(F.sum(F.col("p") * F.col("x")).alias("s")))
            x = (nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left")
                 .select("node", (F.lit(base) + F.lit(damping)
                                  * F.coalesce("s", F.lit(0.0))).alias("x")))
        x = x.checkpoint()
        # Only the direction of x matters (it is normalised at the end), and
        # the direction converges much faster than the scale, so compare
        # normalised vectors.
        pair = x.join(prev.withColumnRenamed("x", "x0"), "node")
        s1, s0 = pair.agg(F.sum("x"), F.sum("x0")).first()
        delta = pair.agg(F.max(F.abs(F.col("x") / F.lit(s1)
                                     - F.col("x0") / F.lit(s0)))).first()[0]
        if delta is None or delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def coproduction_country_rank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Each country's damped random-walk rank in the co-production network."""
    nodes = country_nodes(silver).checkpoint()
    edges = country_edges(silver).checkpoint()
    ranks = weighted_pagerank(nodes, edges, damping)
    return ranks.select(F.col("node").alias("country"), "rank")
