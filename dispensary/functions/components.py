"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ids import stable


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every end of a link; ``links`` has columns a and b.

    Alternates two steps until nothing changes: every vertex first hands its larger neighbours,
    then its smaller ones and itself, to the smallest vertex it knows. Each round
    shortens all paths, so the rounds grow with the logarithm of the longest. Minima are
    aggregated before the shuffle and joined back, so no vertex's neighbours meet in one task.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stable(links.where("a <> b").select(a, b).distinct())
    while not is_settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stable(smaller.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots).distinct()


def is_settled(edges: DataFrame) -> bool:
    """Whether every vertex has one edge, to a vertex that has none to a smaller one."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("down")))
    seen = ends.groupBy("id").agg(F.sum("down").alias("down"), F.count("*").alias("n"))
    return seen.where("down > 1 or (down = 1 and n > 1)").isEmpty()
