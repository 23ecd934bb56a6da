"""Exact Jaccard similarity of business rater sets.

``pair_overlaps`` counts common raters of given pairs by probing from the
smaller set: each pair costs the size of its smaller business, never the size
of a hot one.

``exact_jaccard_pairs`` is an all-pairs similarity join with no approximation
(Bayardo, Ma and Srikant 2007):

* a global rater order puts rare raters first;
* each business indexes only a prefix of its raters, all raters whose
  frequency is at most the frequency of its p-th rater, where
  p = n - ceil(t n) + 1.  Two sets with Jaccard >= t always share a prefix
  rater, and taking every rater tied at the cut keeps that guarantee;
* candidate pairs share a prefix rater and pass the size filter
  min(n1, n2) >= t max(n1, n2);
* common raters outside both prefixes are at most what one prefix leaves
  out, so candidates whose prefixes share too few raters to reach t are dropped;
* survivors, few more than the pairs sought, are verified exactly.

Heavy raters sort last, so they rarely enter a prefix; the candidate join
does not enumerate every pair of businesses that a heavy rater rated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.operators.matrix import item_sizes
from corate.session import stage

USER, ITEM = "user_id", "business_id"
# Relative margin by which filters before the exact test are looser than the threshold.
ROUNDING = 1e-9


def with_sizes(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """Attach n_1, n_2: rater counts of business_id_1 and business_id_2."""
    sizes = stage(clean.sparkSession, item_sizes(clean), "item_sizes")  # a written side lets the joins split a business in many pairs
    return (pairs.join(sizes.select(F.col(ITEM).alias("business_id_1"), F.col("n_users").alias("n_1")), "business_id_1")
            .join(sizes.select(F.col(ITEM).alias("business_id_2"), F.col("n_users").alias("n_2")), "business_id_2"))


def size_ratio_filter(sized_pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep pairs whose smaller set is at least ``threshold`` times the larger, within rounding."""
    return sized_pairs.where(
        F.least("n_1", "n_2") >= F.lit(threshold * (1 - ROUNDING)) * F.greatest("n_1", "n_2"))


def pair_corating_rows(sized_pairs: DataFrame, clean: DataFrame, keep_stars: bool = False) -> DataFrame:
    """One row per pair and common rater, probing from the smaller business.

    ``sized_pairs`` has business_id_1, business_id_2, n_1, n_2.  Output columns:
    business_id_1, business_id_2, user_id (and stars_1, stars_2 if asked).
    """
    small_is_1 = F.col("n_1") <= F.col("n_2")
    oriented = sized_pairs.select(
        "business_id_1", "business_id_2",
        F.when(small_is_1, F.col("business_id_1")).otherwise(F.col("business_id_2")).alias("_small"),
        F.when(small_is_1, F.col("business_id_2")).otherwise(F.col("business_id_1")).alias("_large"),
        small_is_1.alias("_small_is_1"))
    small = clean.select(F.col(ITEM).alias("_small"), USER, F.col("stars").alias("_s_small"))
    large = clean.select(F.col(ITEM).alias("_large"), USER, F.col("stars").alias("_s_large"))
    rows = oriented.join(small, "_small").join(large, ["_large", USER])
    cols = ["business_id_1", "business_id_2", USER]
    if keep_stars:
        cols += [F.when(F.col("_small_is_1"), F.col("_s_small")).otherwise(F.col("_s_large")).alias("stars_1"),
                 F.when(F.col("_small_is_1"), F.col("_s_large")).otherwise(F.col("_s_small")).alias("stars_2")]
    return rows.select(*cols)


def ratings_of(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """The ratings of the businesses in ``pairs``, a written table of few pairs, so that joins don't shuffle all others."""
    named = pairs.select(F.explode(F.array("business_id_1", "business_id_2")).alias(ITEM))
    return clean.join(named, ITEM, "left_semi")


def pair_overlaps(sized_pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """Pairs with n_common and their exact Jaccard; pairs with no common rater get 0."""
    common = pair_corating_rows(sized_pairs, clean).groupBy("business_id_1", "business_id_2").agg(
        F.count(F.lit(1)).alias("n_common"))
    out = sized_pairs.join(common, ["business_id_1", "business_id_2"], "left").withColumn(
        "n_common", F.coalesce(F.col("n_common"), F.lit(0)).cast("long"))
    return out.withColumn(
        "similarity", F.col("n_common") / (F.col("n_1") + F.col("n_2") - F.col("n_common")))


def verify_candidates(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """(business_id_1, business_id_2, similarity, n_common, n_1, n_2) for candidate pairs."""
    return pair_overlaps(with_sizes(pairs, clean), clean)


def prefix_length(n, threshold: float):
    """p = n - ceil(t n) + 1 for a Spark column or a Python int; never shorter for rounding."""
    least = threshold * (1 - ROUNDING)
    if isinstance(n, int):
        return n - math.ceil(least * n) + 1
    return n - F.ceil(n * F.lit(least)) + 1


def numbered_raters(clean: DataFrame) -> DataFrame:
    """(user_id, business_id) of each rating, with a hash of the rater in place of the longer id.

    Candidates stay complete: raters with equal hashes count as one frequent rater, which can only add common raters.
    """
    return clean.select(F.xxhash64(USER).alias(USER), ITEM)


def prefix_tokens(clean: DataFrame, threshold: float) -> DataFrame:
    """(user_id, business_id, n, cut, rest) rows of each business's prefix under the rare-first rater order.

    Raters of a single business are left out, since no two businesses share them.
    ``n`` counts the business's raters, ``cut`` is the highest rater frequency in its prefix, and ``rest`` counts the
    raters after it.
    """
    # Written sides let the joins split a hot user or business.
    user_freq = stage(clean.sparkSession, clean.groupBy(USER).agg(F.count(F.lit(1)).alias("_freq")), "user_frequencies")
    rated = clean.select(USER, ITEM).join(user_freq, USER)
    hist = rated.groupBy(ITEM, "_freq").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(ITEM).orderBy("_freq")
    hist = hist.select(
        ITEM, "_freq",
        F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_k").over(Window.partitionBy(ITEM)).alias("n"))
    cut = hist.where(F.col("_upto") >= prefix_length(F.col("n"), threshold)).groupBy(ITEM).agg(
        F.min("_freq").alias("cut"), F.max("n").alias("n"), F.min("_upto").alias("_upto"))
    cut = stage(clean.sparkSession, cut.select(ITEM, "n", "cut", (F.col("n") - F.col("_upto")).alias("rest")), "prefix_cuts")
    return rated.where(F.col("_freq") > 1).join(cut, ITEM).where(F.col("_freq") <= F.col("cut")).select(USER, ITEM, "n", "cut", "rest")


def prefix_candidates(tokens: DataFrame, threshold: float, only: DataFrame | None = None) -> DataFrame:
    """(business_id_1, business_id_2, n_1, n_2) of the pairs that may reach the threshold, judging by their prefixes.

    A common rater is in both prefixes unless its frequency is above the lower cut, and of those the business with that
    cut has only ``rest``.  So a pair has at most the shared prefix raters and ``rest`` in common.
    """
    a = tokens.select(USER, *(F.col(c).alias(f"{c}_1") for c in (ITEM, "n", "cut", "rest")))
    b = tokens.select(USER, *(F.col(c).alias(f"{c}_2") for c in (ITEM, "n", "cut", "rest")))
    first_is_1 = F.col("business_id_1") < F.col("business_id_2")
    if only is None:
        joined = a.join(b, USER).where(first_is_1)
    else:
        asked = only.select(ITEM).distinct()
        a = a.join(asked.select(F.col(ITEM).alias("business_id_1")), "business_id_1", "left_semi")
        b = b.join(asked.select(F.col(ITEM).alias("business_id_2"), F.lit(True).alias("_asked")), "business_id_2", "left")
        # A pair of two businesses asked about comes from both sides and counts once.
        joined = a.join(b, USER).where(first_is_1 | (F.col("_asked").isNull() & (F.col("business_id_1") != F.col("business_id_2"))))
    rest = F.when(F.col("cut_1") <= F.col("cut_2"), F.col("rest_1")).otherwise(F.col("rest_2"))
    shared = size_ratio_filter(joined, threshold).groupBy("business_id_1", "business_id_2").agg(
        F.max("n_1").alias("n_1"), F.max("n_2").alias("n_2"), (F.count(F.lit(1)) + F.max(rest)).alias("_most"))
    least = threshold * (1 - ROUNDING)
    reach = shared.where(F.col("_most") >= F.lit(least / (1 + least)) * (F.col("n_1") + F.col("n_2")))
    swap = lambda x, y, name: F.when(first_is_1, F.col(x)).otherwise(F.col(y)).alias(name)
    return reach.select(swap("business_id_1", "business_id_2", "business_id_1"), swap("business_id_2", "business_id_1", "business_id_2"),
                        swap("n_1", "n_2", "n_1"), swap("n_2", "n_1", "n_2"))


def exact_jaccard_pairs(clean: DataFrame, threshold: float = 0.5, only: DataFrame | None = None) -> DataFrame:
    """All business pairs with rater-set Jaccard >= threshold, exactly.

    With ``only`` (a frame of business_id), just the pairs with at least one
    member in it.  Output: business_id_1 < business_id_2, similarity, n_common.
    """
    tokens = prefix_tokens(numbered_raters(clean), threshold)
    sized = stage(clean.sparkSession, prefix_candidates(tokens, threshold, only), "jaccard_candidates")
    return pair_overlaps(sized, ratings_of(sized, clean)).where(F.col("similarity") >= F.lit(threshold)).select(
        "business_id_1", "business_id_2", "similarity", "n_common")


def similar_pairs(candidate_pairs: DataFrame, clean: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Verify candidates exactly and keep Jaccard >= threshold (no false positives).

    The size filter drops pairs that cannot reach the threshold before any
    rater is probed.
    """
    sized = size_ratio_filter(with_sizes(candidate_pairs, clean), threshold)
    return pair_overlaps(sized, clean).where(F.col("similarity") >= F.lit(threshold)).select(
        "business_id_1", "business_id_2", "similarity", "n_common")
