"""Connected components of a graph that may have hub nodes and long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.runtime import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``edges`` has two non-null bigint columns, in any direction, repeated or
    self-linked as they come; nodes without edges get no row. Alternating
    large-star and small-star steps hang every node below the smallest node
    it can see, so chains shrink by half or more in each pass. A hub's edges
    are joined, never gathered. Each pass is written to the shared folder.
    """
    a, b = edges.columns
    current = stage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges"
    )
    seen = _fingerprint(current)
    while seen[0]:
        current = stage(_small_star(_large_star(current)), "edges")
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(u, v) as decimal(38, 0)))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.where("v > u")
        .join(least, "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
