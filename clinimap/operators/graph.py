"""Connected components by alternating star contraction.

Each round links every node's larger neighbours, then its smaller ones, to
the smallest node it sees.  Paths shrink by a constant factor a round, so the
number of rounds grows with the logarithm of the longest chain, and the graph
never has more edges than before.  Each round is checkpointed to the shared
checkpoint folder, which bounds lineage and lets a lost executor recompute
only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.toDF("a", "b").union(moved).distinct()


def component_roots(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of the pairs ``a, b`` that isn't the smallest of its component.

    ``root`` is the smallest.  Pairs of a node with itself or with null are ignored.
    """
    checkpoint_dir(pairs.sparkSession)
    edges = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") > F.col("b")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()


def connected_components(edges: DataFrame, node: str = "npi", via: str = "address_key") -> DataFrame:
    """One row per node: ``group_id`` (least node of its component) and ``group_size``.

    Nodes are linked when they share a value of ``via``.  Each value links its
    nodes to the least of them rather than to each other, so a campus with a
    large share of the nodes adds one edge a node.  ``edges`` are read once.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(node, via).distinct().checkpoint()
    least = links.where(F.col(via).isNotNull()).groupBy(via).agg(F.min(node).alias("b"))
    roots = component_roots(links.join(least, via).select(F.col(node).alias("a"), "b"))
    grouped = (links.select(node).distinct().join(roots.withColumnRenamed("node", node), node, "left")
               .select(node, F.coalesce("root", node).alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select(node, "group_id", "group_size")
