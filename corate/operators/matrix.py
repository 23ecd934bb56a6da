"""Aggregates over the clean rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.session import stage

USER, ITEM, STARS = "user_id", "business_id", "stars"


def attach_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row (broadcast hash join on a constant key)."""
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def user_means(clean: DataFrame) -> DataFrame:
    """(user_id, mean_stars, n_ratings) over all of a user's clean ratings."""
    return clean.groupBy(USER).agg(F.avg(STARS).alias("mean_stars"), F.count(F.lit(1)).alias("n_ratings"))


def item_sizes(clean: DataFrame) -> DataFrame:
    """(business_id, n_users): raters per business."""
    return clean.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_users"))


def item_user_sets(clean: DataFrame) -> DataFrame:
    """The characteristic matrix as one row per business with its sorted raters.

    This materialises each business's rater set in one row, so it is an export
    format; the similarity operators work on the long (user, business) table
    and never build these arrays.
    """
    return clean.groupBy(ITEM).agg(
        F.array_sort(F.collect_list(USER)).alias("users"), F.count(F.lit(1)).alias("n_users"))


def rating_lists(clean: DataFrame, by: str = USER) -> DataFrame:
    """One row per user (or business) with its (id, stars) entries in id order."""
    other = ITEM if by == USER else USER
    return clean.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(other), F.col(STARS)))).alias("ratings"))


def matrix_dimensions(clean: DataFrame) -> DataFrame:
    """Exact distinct users, businesses and ratings of the clean matrix."""
    return clean.agg(F.count_distinct(USER).alias("n_users"), F.count_distinct(ITEM).alias("n_businesses"),
                     F.count(F.lit(1)).alias("n_ratings"))


def approx_matrix_dimensions(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and businesses (one pass, no shuffle of ids)."""
    return clean.agg(
        F.approx_count_distinct(USER, rsd).cast("long").alias("n_users"),
        F.approx_count_distinct(ITEM, rsd).cast("long").alias("n_businesses"))


def concentration(clean: DataFrame, user_floor: int, item_floor: int) -> DataFrame:
    """How many ratings, and how many pairs, every business and user accounts for: (kind, id, n_ratings, n_pairs, n_pairs_at_floor, share).

    A business pairs its raters and a user pairs the businesses rated.  At the floor, only users with ``user_floor`` ratings and
    businesses with ``item_floor`` raters count, which is what similarities with these overlap floors have to pair.
    """
    spark = clean.sparkSession
    pairs = lambda n: F.expr(f"{n} * ({n} - 1) div 2")

    def side(key: str, other: str, kind: str, floor: int) -> DataFrame:
        # A written side lets the join split a hot key.
        large = stage(spark, clean.groupBy(other).count().where(F.col("count") >= floor).select(other, F.lit(1).alias("_large")), "over_floor")
        counts = clean.join(large, other, "left").groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"), F.count("_large").alias("_at_floor"))
        return counts.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "n_ratings", pairs("n_ratings").alias("n_pairs"),
                             pairs("_at_floor").alias("n_pairs_at_floor"))

    both = side(ITEM, USER, "business", user_floor).unionByName(side(USER, ITEM, "user", item_floor))
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(both, total).withColumn("share", F.col("n_ratings") / F.col("_total")).drop("_total")


def iuf_weighting(clean: DataFrame) -> DataFrame:
    """stars * ln(m / n_b): m users of the matrix, n_b raters of the business."""
    m = clean.agg(F.count_distinct(USER).alias("_m"))
    sizes = stage(clean.sparkSession, item_sizes(clean), "item_sizes")  # a written side lets the join split a hot business
    return (attach_scalars(clean.join(sizes, ITEM), m)
            .select(USER, ITEM, STARS, (F.col(STARS) * F.log(F.col("_m") / F.col("n_users"))).alias("weighted")))
