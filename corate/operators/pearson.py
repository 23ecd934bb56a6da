"""Co-rating pairs and Pearson similarities from running sums.

Pairs come from an equi-self-join on the shared entity (business for user
pairs, user for business pairs).  Entities with fewer ratings than the
overlap floor are dropped before the join: a pair can only reach n common
ratings if both sides have at least n, so this pruning never changes a
similarity above the floor.  The per-pair statistics are six sums, combined
map-side, so no co-rating list is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.columns import pearson_from_sums
from corate.operators.jaccard import pair_corating_rows, ratings_of, with_sizes
from corate.session import stage

USER, ITEM, STARS = "user_id", "business_id", "stars"


def at_least(clean: DataFrame, key: str, floor: int) -> DataFrame:
    if floor <= 1:
        return clean
    keep = clean.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= floor).select(key)
    keep = stage(clean.sparkSession, keep, "over_floor")  # a written side lets the join split a hot key
    return clean.join(keep, key, "left_semi")


def user_corating_pairs(clean: DataFrame, min_overlap: int) -> DataFrame:
    """(business_id, user_id_1 < user_id_2, stars_1, stars_2) among users with >= min_overlap ratings."""
    r = at_least(clean.select(USER, ITEM, STARS), USER, min_overlap)
    a = r.select(ITEM, F.col(USER).alias("user_id_1"), F.col(STARS).alias("stars_1"))
    b = r.select(ITEM, F.col(USER).alias("user_id_2"), F.col(STARS).alias("stars_2"))
    return a.join(b, ITEM).where(F.col("user_id_1") < F.col("user_id_2")).select(
        ITEM, "user_id_1", "user_id_2", "stars_1", "stars_2")


def item_corating_pairs(clean: DataFrame, min_overlap: int) -> DataFrame:
    """(user_id, business_id_1 < business_id_2, stars_1, stars_2) among businesses with >= min_overlap raters."""
    r = at_least(clean.select(USER, ITEM, STARS), ITEM, min_overlap)
    a = r.select(USER, F.col(ITEM).alias("business_id_1"), F.col(STARS).alias("stars_1"))
    b = r.select(USER, F.col(ITEM).alias("business_id_2"), F.col(STARS).alias("stars_2"))
    return a.join(b, USER).where(F.col("business_id_1") < F.col("business_id_2")).select(
        USER, "business_id_1", "business_id_2", "stars_1", "stars_2")


def pearson(corating_rows: DataFrame, key_1: str, key_2: str, min_overlap: int,
            positive_only: bool = True, keep_floor_rows: bool = False) -> DataFrame:
    """(key_1, key_2, n_common, similarity) from rows with stars_1 and stars_2.

    Rows under the floor are dropped (their weight is 0) unless ``keep_floor_rows``.
    With ``positive_only`` only w > 0 is kept.
    """
    x, y = F.col("stars_1"), F.col("stars_2")
    sums = corating_rows.groupBy(key_1, key_2).agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * y).alias("_sxy"), F.sum(x * x).alias("_sxx"), F.sum(y * y).alias("_syy"))
    n = F.col("n_common")
    w = pearson_from_sums(n, F.col("_sx"), F.col("_sy"), F.col("_sxy"), F.col("_sxx"), F.col("_syy"), min_overlap)
    out = sums.select(key_1, key_2, n.cast("long").alias("n_common"), w.alias("similarity"))
    if not keep_floor_rows:
        out = out.where(F.col("n_common") >= min_overlap)
    if positive_only:
        out = out.where(F.col("similarity") > 0)
    return out


def user_pearson(clean: DataFrame, min_overlap: int = 150, positive_only: bool = True) -> DataFrame:
    """(user_id_1, user_id_2, n_common, similarity) over co-rated businesses."""
    return pearson(user_corating_pairs(clean, min_overlap), "user_id_1", "user_id_2", min_overlap, positive_only)


def item_pearson(clean: DataFrame, min_overlap: int = 500, positive_only: bool = False) -> DataFrame:
    """(business_id_1, business_id_2, n_common, similarity) over common raters, any sign by default."""
    return pearson(item_corating_pairs(clean, min_overlap), "business_id_1", "business_id_2", min_overlap,
                   positive_only)


def gated_coratings(clean: DataFrame, gate_pairs: DataFrame) -> DataFrame:
    """(user_id, business_id_1, business_id_2, stars_1, stars_2) for pairs of ``gate_pairs`` only.

    Starts from the gated pairs and probes raters from the smaller business,
    so the co-ratings of ungated pairs are never built.
    """
    gate = stage(clean.sparkSession, gate_pairs.select("business_id_1", "business_id_2"), "gate_pairs")
    rated = stage(clean.sparkSession, ratings_of(gate, clean), "gate_ratings")
    return pair_corating_rows(with_sizes(gate, rated), rated, keep_stars=True).select(
        USER, "business_id_1", "business_id_2", "stars_1", "stars_2")


def item_pearson_gated(clean: DataFrame, gate_pairs: DataFrame, min_overlap: int = 500) -> DataFrame:
    """Positive Pearson of gated pairs with at least ``min_overlap`` common raters.

    ``gate_pairs`` may carry n_common (as exact Jaccard pairs do); pairs under
    the floor are then dropped before any co-rating is built.
    """
    if "n_common" in gate_pairs.columns:
        gate_pairs = gate_pairs.where(F.col("n_common") >= min_overlap)
    return pearson(gated_coratings(clean, gate_pairs), "business_id_1", "business_id_2", min_overlap, True)


def symmetric_edges(pairs: DataFrame, key_1: str, key_2: str, out_key: str, out_neighbor: str) -> DataFrame:
    """Each (a, b, w) gives the directed edges (a, b, w) and (b, a, w)."""
    both = F.array(
        F.struct(F.col(key_1).alias(out_key), F.col(key_2).alias(out_neighbor), F.col("similarity")),
        F.struct(F.col(key_2).alias(out_key), F.col(key_1).alias(out_neighbor), F.col("similarity")))
    return pairs.select(F.inline(both))
