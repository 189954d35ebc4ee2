"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayscore.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (a, b) can reach: node, root.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest of them, until nothing changes. Rounds grow with the logarithm
    of the longest chain. A node with very many neighbours is reduced to one
    minimum before the join, and rounds are cut from one another by checkpoints.
    """
    now = materialize(_pairs(edges, "a", "b"))
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = _pairs(both.where("b > a").join(least, "a"), "b", "m")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        now = materialize(_pairs(smaller.select("b", "m").union(smaller.select("a", "m")), "b", "m"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct edges from the larger to the smaller id, without loops."""
    pair = df.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
    return pair.where("a > b").distinct()
