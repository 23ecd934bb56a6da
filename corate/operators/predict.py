"""Rating predictors: user mean, user-based and item-based collaborative filtering.

Every predictor scores the distinct test pairs it is given (user_id,
business_id, stars) and returns one row per pair with a ``prediction``;
nothing is clamped.  A user without training ratings gets ``default``
(3.5).  Neighbour lookups are joins, never driver-side maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.columns import rank_key
from corate.operators.ids import encode_ratings, id_dictionary
from corate.operators.jaccard import pair_corating_rows, with_sizes
from corate.operators.matrix import user_means
from corate.operators.nearest_raters import nearest_raters
from corate.operators.pearson import item_corating_pairs
from corate.session import stage

USER, ITEM, STARS = "user_id", "business_id", "stars"
DEFAULT_RATING = 3.5
# Users with more ratings don't list all pairs of businesses that they rated.
LONGEST_LIST = 1000


def _written_means(clean: DataFrame) -> DataFrame:
    """The user means as a written table, which lets joins split a user with very many ratings or test pairs."""
    return stage(clean.sparkSession, user_means(clean), "user_means")


def user_mean_predict(test: DataFrame, clean: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    means = _written_means(clean).select(USER, "mean_stars")
    return test.join(means, USER, "left").select(
        USER, ITEM, STARS, F.coalesce(F.col("mean_stars"), F.lit(default)).alias("prediction"))


def neighbor_ratings(test_pairs: DataFrame, edges: DataFrame, clean: DataFrame, via_item: bool = False) -> DataFrame:
    """Per test pair (u, i), each neighbour v of u that rated i, with w(u, v), r(v, i) and mean(v).

    ``edges`` has user_id, neighbor_id, similarity.  By default the test pair
    expands by the degree of u and probes the rating (v, i); with ``via_item``
    it expands by the raters of i and probes the edge (u, v), which is cheaper
    when edges are dense.
    """
    means = _written_means(clean).select(
        F.col(USER).alias("neighbor_id"), F.col("mean_stars").alias("neighbor_mean"))
    rated = clean.select(F.col(USER).alias("neighbor_id"), ITEM, F.col(STARS).alias("neighbor_stars"))
    pairs = test_pairs.select(USER, ITEM)
    if via_item:
        joined = pairs.join(rated, ITEM).where(F.col(USER) != F.col("neighbor_id")).join(edges, [USER, "neighbor_id"])
    else:
        joined = pairs.join(edges, USER).join(rated, ["neighbor_id", ITEM])
    return (joined.join(means, "neighbor_id")
            .select(USER, ITEM, "neighbor_id", "similarity", "neighbor_stars", "neighbor_mean"))


def rank_neighbors(rows: DataFrame, k: int | None, strongest: bool) -> DataFrame:
    """Keep the first k neighbours per (user_id, business_id) by similarity; ties go to the smaller id.

    ``strongest`` orders by descending similarity, otherwise ascending (the
    classic weakest-first cap).  Each window partition holds one test pair's
    neighbours, and the row_number filter becomes a per-group limit.
    """
    key = rank_key("similarity")
    order = key.desc() if strongest else key.asc()
    w = Window.partitionBy(USER, ITEM).orderBy(order, F.col("neighbor_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def deviation_predict(test: DataFrame, clean: DataFrame, chosen: DataFrame,
                      default: float = DEFAULT_RATING) -> DataFrame:
    """mean(u) + sum w (r(v,i) - mean(v)) / sum |w| over the chosen neighbours; mean(u) if none."""
    means = _written_means(clean).select(USER, "mean_stars")
    agg = chosen.groupBy(USER, ITEM).agg(
        F.sum(F.col("similarity") * (F.col("neighbor_stars") - F.col("neighbor_mean"))).alias("_num"),
        F.sum(F.abs("similarity")).alias("_den"))
    out = test.join(means, USER, "left").join(agg, [USER, ITEM], "left")
    pred = (F.when(F.col("mean_stars").isNull(), F.lit(default))
            .when(F.col("_den").isNull() | (F.col("_den") == 0), F.col("mean_stars"))
            .otherwise(F.col("mean_stars") + F.col("_num") / F.col("_den")))
    return out.select(USER, ITEM, STARS, pred.alias("prediction"))


def user_cf_predict(test: DataFrame, clean: DataFrame, edges: DataFrame, k: int = 11, strongest: bool = False,
                    default: float = DEFAULT_RATING) -> DataFrame:
    """User-based CF over the k weakest (or strongest) neighbours of u who rated i."""
    chosen = rank_neighbors(neighbor_ratings(test, edges, clean), k, strongest)
    return deviation_predict(test, clean, chosen, default)


def item_cf_predict(test: DataFrame, clean: DataFrame, item_edges: DataFrame,
                    default: float = DEFAULT_RATING) -> DataFrame:
    """Weighted mean of all of u's ratings: stored weight w(i, j) where there is one, else 1/n.

    With n the user's rating count and N the rated businesses with a stored
    positive weight, sum w' r / sum |w'| = (mean + sum_N (w - 1/n) r) / (1 + sum_N (w - 1/n)),
    so only the stored weights are joined.
    """
    stats = _written_means(clean)
    rows = rated_item_neighbors(test, clean, item_edges).join(stats.select(USER, "n_ratings"), USER)
    delta = F.col("similarity") - F.lit(1.0) / F.col("n_ratings")
    agg = rows.groupBy(USER, ITEM).agg(F.sum(delta * F.col("_r")).alias("_a"), F.sum(delta).alias("_b"))
    out = test.join(stats.select(USER, "mean_stars"), USER, "left").join(agg, [USER, ITEM], "left")
    pred = F.when(F.col("mean_stars").isNull(), F.lit(default)).otherwise(
        (F.col("mean_stars") + F.coalesce(F.col("_a"), F.lit(0.0)))
        / (F.lit(1.0) + F.coalesce(F.col("_b"), F.lit(0.0))))
    return out.select(USER, ITEM, STARS, pred.alias("prediction"))


def rated_item_neighbors(test: DataFrame, clean: DataFrame, item_edges: DataFrame) -> DataFrame:
    """Per test pair (u, i), each business j that u rated with a stored weight w(i, j), and the rating as ``_r``.

    A user's test pairs meet the user's ratings first, which stay as few as the tables grow, while a hot business gets ever
    more neighbours.  Weights are few next to ratings, as each stands for many common raters, and are sent to every task.
    """
    edges = stage(clean.sparkSession, item_edges.select(ITEM, "neighbor_id", "similarity"), "item_edges")
    rated = clean.select(USER, F.col(ITEM).alias("neighbor_id"), F.col(STARS).alias("_r")).join(
        F.broadcast(edges.select("neighbor_id").distinct()), "neighbor_id", "left_semi")
    asked = test.select(USER, ITEM).join(F.broadcast(edges.select(ITEM).distinct()), ITEM, "left_semi")
    return asked.join(rated, USER).join(F.broadcast(edges), [ITEM, "neighbor_id"])


def item_knn_predict(test: DataFrame, clean: DataFrame, item_edges: DataFrame, k: int | None = None,
                     strongest: bool = False, default: float = DEFAULT_RATING) -> DataFrame:
    """sum w r(u, j) / sum |w| over businesses j that u rated with a stored weight w(i, j); mean(u) if none.

    ``k`` keeps only the k weakest (or strongest) of these businesses; by default all of them count.
    """
    means = _written_means(clean).select(USER, "mean_stars")
    rows = rated_item_neighbors(test, clean, item_edges)
    chosen = rows if k is None else rank_neighbors(rows, k, strongest)
    agg = chosen.groupBy(USER, ITEM).agg(F.sum(F.col("similarity") * F.col("_r")).alias("_num"),
                                         F.sum(F.abs("similarity")).alias("_den"))
    agg = stage(clean.sparkSession, agg, "weighted_sums")  # a written side lets the joins split a user with many test pairs
    out = test.join(means, USER, "left").join(agg, [USER, ITEM], "left")
    pred = (F.when(F.col("mean_stars").isNull(), F.lit(default))
            .when(F.col("_den").isNull() | (F.col("_den") == 0), F.col("mean_stars"))
            .otherwise(F.col("_num") / F.col("_den")))
    return out.select(USER, ITEM, STARS, pred.alias("prediction"))


def corated_pairs(asked: DataFrame, ratings: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Distinct business_id_1 < business_id_2 that a user rated together; every such pair of ``asked`` is among them.

    Users with at most ``longest_list`` ratings list all their pairs, so there are no more than that many for a rating.  Only
    the pairs asked about are looked up in the longer lists.
    """
    spark, pair = ratings.sparkSession, ["business_id_1", "business_id_2"]
    busy = stage(spark, ratings.groupBy(USER).count().where(F.col("count") > longest_list).select(USER), "busy_users")
    listed = item_corating_pairs(ratings.join(busy, USER, "left_anti"), 1).select(pair)
    long_lists = stage(spark, ratings.join(busy, USER, "left_semi"), "long_lists")
    sized = with_sizes(asked.select(pair), long_lists).distinct()
    return listed.unionByName(pair_corating_rows(sized, long_lists).select(pair)).distinct()


def item_ungated_predict(test: DataFrame, clean: DataFrame, item_weights: DataFrame,
                         default: float = DEFAULT_RATING, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Weighted mean of all of u's ratings with w' = w(i, j) for co-rated pairs, else 1/n.

    ``item_weights`` holds directed (business_id, neighbor_id, similarity) for
    pairs over the overlap floor; co-rated pairs under it weigh 0.  A
    zero total weight gives ``default``.

    Ratings that weigh 1/n are what the co-rated ones leave of the user's count and sum, so only co-rated ones are summed up.
    Businesses and test pairs go by numbers, as there are many more pairs of businesses than ratings.
    """
    spark = clean.sparkSession
    stats = _written_means(clean)
    numbers = stage(spark, clean.select(ITEM).distinct().withColumn("_number", F.monotonically_increasing_id()), "business_numbers")
    pairs = stage(spark, test.select(USER, ITEM, STARS).withColumn("_pair", F.monotonically_increasing_id()), "test_pairs")

    def numbered(rows: DataFrame, key: str = ITEM) -> DataFrame:
        return rows.join(numbers.withColumnRenamed(ITEM, key), key).drop(key).withColumnRenamed("_number", key)

    ratings = stage(spark, numbered(clean.select(USER, ITEM, STARS)), "numbered_ratings")
    rated = ratings.select(USER, F.col(ITEM).alias("neighbor_id"), F.col(STARS).alias("_r"))
    expanded = numbered(pairs.select("_pair", USER, ITEM)).join(rated, USER).where(F.col(ITEM) != F.col("neighbor_id")).select(
        "_pair", F.least(ITEM, "neighbor_id").alias("business_id_1"), F.greatest(ITEM, "neighbor_id").alias("business_id_2"), "_r")
    weights = numbered(numbered(item_weights.select(ITEM, "neighbor_id", "similarity")), "neighbor_id").where(
        F.col(ITEM) < F.col("neighbor_id"))
    weights = stage(spark, weights.select(F.col(ITEM).alias("business_id_1"), F.col("neighbor_id").alias("business_id_2"),
                                          F.col("similarity").alias("_w")), "numbered_weights")
    both = ["business_id_1", "business_id_2"]
    corated = corated_pairs(expanded, ratings, longest_list).join(weights, both, "left")
    w = F.coalesce(F.col("_w"), F.lit(0.0))
    agg = expanded.join(corated, both).groupBy("_pair").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_r").alias("_sum"), F.sum(w * F.col("_r")).alias("_num"), F.sum(F.abs(w)).alias("_den"))
    out = pairs.join(stats, USER, "left").join(agg, "_pair", "left")
    n, zero = F.col("n_ratings"), F.lit(0.0)
    others = n - F.coalesce(F.col("_n"), F.lit(0))
    num = F.coalesce("_num", zero) + F.when(others > 0, F.col("mean_stars") - F.coalesce("_sum", zero) / n).otherwise(zero)
    den = F.coalesce("_den", zero) + others / n
    return out.select(USER, ITEM, STARS, F.when(n.isNull() | (den == 0), F.lit(default)).otherwise(num / den).alias("prediction"))


def signed_topk_predict(test: DataFrame, clean: DataFrame, k: int = 10, min_overlap: int = 1,
                        default: float = DEFAULT_RATING) -> DataFrame:
    """User-based CF over the k most similar raters of i that share a business with u, any sign.

    Ids are replaced by numbers in the same order, on which blocks of users are compared.
    """
    spark = clean.sparkSession
    dictionary = stage(spark, id_dictionary(clean, test), "id_dictionary")
    ratings = stage(spark, encode_ratings(clean, dictionary), "encoded_ratings")
    pairs = stage(spark, encode_ratings(test, dictionary), "encoded_pairs")
    found = nearest_raters(pairs, ratings, k, min_overlap)
    means = stage(spark, ratings.groupBy(F.col("user_idx").alias("neighbor_id")).agg(F.avg(STARS).alias("neighbor_mean")),
                  "neighbor_means")
    ranked = rank_neighbors(found.select(F.col("user_idx").alias(USER), F.col("business_idx").alias(ITEM), "similarity",
                                         F.col("neighbor_idx").alias("neighbor_id"), "neighbor_stars"), k, strongest=True)
    chosen = ranked.withColumnsRenamed({USER: "user_idx", ITEM: "business_idx"}).join(means, "neighbor_id").join(
        pairs.drop(STARS), ["user_idx", "business_idx"])
    return deviation_predict(test, clean, chosen, default)
