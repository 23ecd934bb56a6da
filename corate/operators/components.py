"""Connected components of links between string ids, with the smallest id of each as its name.

Stars are built in turn: every node links its larger neighbours to the smallest node it knows, then its smaller ones (Kiveris
et al. 2014, "Connected Components in MapReduce and Beyond").  Only minima are gathered per node, so a node with very many
links is never held in one place, and a chain of any length takes few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.session import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every id that is linked to a smaller one, directly or through others.

    ``component`` is the smallest id of the group in byte order.  That id itself and ids without links have no row.
    Links may be in either order, repeated, or from an id to itself.
    """
    spark = links.sparkSession
    edges = stage(spark, links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while (now := _signature(edges)) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # A written table of minima lets the joins split a node with many links.
        least = stage(spark, both.groupBy("high").agg(F.min("low").alias("first")).select(
            "high", F.least("high", "first").alias("first")), "least_neighbours")
        large = stage(spark, both.join(least, "high").where(F.col("low") > F.col("high")).select(
            F.col("low").alias("high"), F.col("first").alias("low")).distinct(), "links")
        least = stage(spark, large.groupBy("high").agg(F.min("low").alias("first")), "least_neighbours")
        joined = large.join(least, "high")
        edges = stage(spark, joined.select("high", F.col("first").alias("low")).unionByName(
            joined.where(F.col("low") != F.col("first")).select(F.col("low").alias("high"), F.col("first").alias("low"))).distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    """Count and summed hash of the links, which stay the same once all are stars."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
