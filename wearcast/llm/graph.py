"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has the long columns a and b. Returns id and component, the smallest id reachable.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are tied to the smallest neighbour. Each edge stays one row throughout, so
    the graph never grows, and every step halves the longest path or better. Nodes without
    edges to others don't occur in the result.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least")))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        larger = materialize(larger.distinct())
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("_least")))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
        edges = materialize(smaller.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tied = edges.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component")
    return materialize(tied.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
