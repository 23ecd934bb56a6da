"""Incremental refresh of derived tables after ratings change.

A pair similarity depends only on the two members' ratings, so after a set of
keys changes, every pair with neither member touched keeps its value.  Each
refresh keeps those rows of the previous result and recomputes only rows
that involve a touched user or business, against the current ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators import jaccard, pearson
from corate.operators.matrix import user_means
from corate.session import stage

USER, ITEM = "user_id", "business_id"


def refresh_user_means(previous: DataFrame, current: DataFrame, touched_users: DataFrame) -> DataFrame:
    """(user_id, mean_stars, n_ratings) after the touched users' ratings changed.

    ``current`` needs to hold the current ratings of the touched users only.
    """
    kept = previous.join(touched_users, USER, "left_anti")
    fresh = user_means(current.join(touched_users, USER, "left_semi"))
    return kept.unionByName(fresh)


def refresh_similar_items(previous_pairs: DataFrame, current: DataFrame, touched_items: DataFrame,
                          threshold: float = 0.5) -> DataFrame:
    """Similar pairs after the touched businesses' rater sets changed.

    Pairs of a touched business are found again with the exact prefix-filtered
    join restricted to touched businesses, so the refreshed table has neither
    false positives nor misses; its cost follows the touched businesses.
    """
    t1 = touched_items.select(F.col(ITEM).alias("business_id_1"))
    t2 = touched_items.select(F.col(ITEM).alias("business_id_2"))
    kept = previous_pairs.join(t1, "business_id_1", "left_anti").join(t2, "business_id_2", "left_anti")
    fresh = jaccard.exact_jaccard_pairs(current, threshold, only=touched_items)
    return kept.select("business_id_1", "business_id_2", "similarity").unionByName(
        fresh.select("business_id_1", "business_id_2", "similarity"))


def refresh_user_pearson(previous_pairs: DataFrame, current: DataFrame, touched_users: DataFrame,
                         min_overlap: int = 150) -> DataFrame:
    """Positive user Pearson pairs after the touched users' ratings changed."""
    t1 = touched_users.select(F.col(USER).alias("user_id_1"))
    t2 = touched_users.select(F.col(USER).alias("user_id_2"))
    kept = previous_pairs.join(t1, "user_id_1", "left_anti").join(t2, "user_id_2", "left_anti")
    heavy = current.groupBy(USER).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_overlap).select(USER)
    heavy = stage(current.sparkSession, heavy, "over_floor")  # a written side lets the join split a heavy user
    r = current.join(heavy, USER, "left_semi")
    left = r.join(touched_users, USER, "left_semi").select(ITEM, F.col(USER).alias("_t"), F.col("stars").alias("_st"))
    right = r.select(ITEM, F.col(USER).alias("_o"), F.col("stars").alias("_so"))
    rows = left.join(right, ITEM).where(F.col("_t") != F.col("_o"))
    t_first = F.col("_t") < F.col("_o")
    oriented = rows.select(
        F.when(t_first, F.col("_t")).otherwise(F.col("_o")).alias("user_id_1"),
        F.when(t_first, F.col("_o")).otherwise(F.col("_t")).alias("user_id_2"),
        F.when(t_first, F.col("_st")).otherwise(F.col("_so")).alias("stars_1"),
        F.when(t_first, F.col("_so")).otherwise(F.col("_st")).alias("stars_2"),
        F.col("_o").alias("_other"))
    # A pair of two touched users appears from both sides; keep the copy whose other member is the larger id.
    touched_other = touched_users.select(F.col(USER).alias("_other"), F.lit(True).alias("_other_touched"))
    oriented = oriented.join(touched_other, "_other", "left").where(
        F.col("_other_touched").isNull() | (F.col("_other") == F.col("user_id_2")))
    fresh = pearson.pearson(oriented.drop("_other", "_other_touched"), "user_id_1", "user_id_2", min_overlap, True)
    return kept.select("user_id_1", "user_id_2", "n_common", "similarity").unionByName(fresh)
