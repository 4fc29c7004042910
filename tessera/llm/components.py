"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.materialize import materialize


def _least(edges: DataFrame) -> DataFrame:
    """For every node ``u``, the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node id of each node's component: columns ``node`` and ``component``.

    ``edges`` has two bigint columns, ``u`` and ``v``; order, repeats, loops and nulls don't matter, and nodes that only
    have loops are left out. Each round links every node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until each component is a star around its smallest node; the number of rounds grows with the logarithm of
    the number of nodes. Rounds are stored in the shared work folder, so lineage stays short.
    """
    edges = materialize(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "edges")
        least = _least(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = materialize(small.union(least.select("u", "m")).distinct(), "edges")
