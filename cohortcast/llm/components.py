"""Connected components of an undirected graph by alternating star contraction.

Each round joins nodes with the least neighbour they know (large stars, then
small stars) until every edge points straight at the least node of its
component. Rounds grow with the logarithm of a component's diameter. Each
round is checkpointed to shared storage, so lineage stays short and a lost
executor costs at most one round; no list of neighbours is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) -> one row (id, component) per node with an edge to another node.

    ``component`` is the least id reachable. Self-loops, repeated edges and
    null ends are ignored; no edges give an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        links = _small_stars(_large_stars(links)).checkpoint()
    members = links.select(F.col("node").alias("id"), F.col("to").alias("component"))
    return members.union(members.select("component", "component").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    mix = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mix)).first())


def _large_stars(links: DataFrame) -> DataFrame:
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
    return (
        both.join(least, "node").where("to > node")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .distinct()
    )


def _small_stars(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least.select("node", "least")).distinct()
