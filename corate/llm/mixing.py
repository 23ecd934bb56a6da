"""Mixes sources to target weights by repeating and thinning out documents.

Each source gets a share of all words by its weight, but no more than a few times its own words; what a capped
source can't use is shared among the others by weight.  Target over size is the source's repetition rate.  A
document is emitted floor(rate) times, plus once more if a hash of the document and the seed falls below the
fraction, so reruns agree and documents are decided one by one wherever they lie.

Null and empty texts have size 0.  A source without words has target 0 and rate 1: its documents pass once and
add nothing.  A null source is a source of its own, ordered last.  Repeated rows are decided alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.session import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(n: int = 3) -> Column:
    """Weights 1 to n, repeating, over the sources in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return F.pmod(place - 1, F.lit(n)) + 1


def source_targets(sizes: DataFrame, weight: Column | None = None, most: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` per source, from rows with source and size.

    Targets are min(most * size, level * weight) for the one level at which they add up to all words.  With the
    sources ordered by the level that caps them, supposing the first k to be capped gives a level that rises up to
    the true number of capped sources and falls after it; the highest is the answer.  The windows run over one row
    per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn("weight", cycled_weights() if weight is None else weight)
    capped = Window.orderBy(most * F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = capped.rowsBetween(Window.unboundedPreceding, -1), capped.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    target = F.least((most * F.col("source_size")).cast("double"),
                     F.max("free_level").over(everything) * F.col("weight"))
    return (weighted.withColumn("free_level", free / F.sum("weight").over(rest)).withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("rate")))


def copies(rate: Column, seed: int = 0) -> Column:
    """How often the mix takes a row that has doc_id, source and size."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixed_sizes(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document its size, its source's size and target, and ``taken``, the words that the mix takes of it."""
    sizes = stage(spark, docs.select("doc_id", "source", word_count("text").alias("size")), "document_sizes")
    targets = stage(spark, source_targets(sizes), "source_targets")
    joined = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * copies(F.col("rate"), seed)).alias("taken"))


def mix(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size"))
    targets = stage(spark, source_targets(sized.select("source", "size")), "source_targets").select(
        F.col("source").alias("of"), "rate")
    times = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("times", copies(F.col("rate"), seed))
    return times.where("times > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
