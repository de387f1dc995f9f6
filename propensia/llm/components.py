"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component) from links (a, b).

    Alternates two steps until nothing changes: link every larger neighbour to
    the smallest one, then every smaller neighbour to the smallest one. Only
    minima are aggregated, so no task gathers the neighbours of a node, and each
    step's table is checkpointed.
    """

    def relink(edges: DataFrame, both_ways: bool) -> DataFrame:
        seen = edges.union(edges.select("b", "a")) if both_ways else edges
        least = seen.groupBy(F.col("a").alias("a")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = seen.join(least, "a")
        if both_ways:
            joined = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            joined = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b"))
            )
        return joined.where("a != b").distinct()

    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        # bigint sums of hashes may wrap, which keeps them comparable
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        edges = materialize(relink(relink(edges, True), False))
