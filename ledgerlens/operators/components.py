"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the least node among its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the least node reachable, for every node with an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops don't matter, and rows with a null are ignored.

    Each round points every node's larger neighbours, then its smaller ones, at
    the least node next to it.  Chains shorten by a power each round, and a node
    with very many neighbours is only ever a join key with one row on the other
    side, so adaptive execution can split it.  Each round is written out, which
    keeps the plan short and survives lost executors.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a")
                 .filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = materialize(large, "edges")
        small = large.join(_least_neighbour(large), "a")
        edges = materialize(small.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
