"""Connected components of a graph given as rows of links, without gathering nodes or links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.session import stage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, one node of its component that all its members share.

    ``links`` has the 64-bit columns ``a`` and ``b``.  In each round every node moves onto the neighbour (or
    itself) with the smallest hash of the round, and the links move with it; the graph shrinks by a constant
    factor whatever its shape, so chains of any length end after a logarithmic number of rounds.  Tables of a
    round are written, which cuts the lineage and lets joins split a node with very many links.
    """
    links = stage(spark, links.where("a <> b").distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        moves = stage(spark, both.groupBy("a").agg(F.min(order("b")).alias("next")).select(
            "a", F.least("next", order("a")).getField("node").alias("to")), "moves")
        if roots is None:
            roots = moves.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            step = moves.select(F.col("a").alias("root"), "to")
            roots = stage(spark, roots.join(step, "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")), "roots")
        first = links.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        links = stage(spark, first.join(moves, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
                      .where("a <> b").distinct(), "links")
        turn += 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
