"""Validation and de-duplication of typed rating rows.

A rating row is valid when both ids are non-empty after trimming ASCII white
space and the stars are a finite number within 1..5.  Valid rows of the same
(user_id, business_id) merge into one rating: the mean of their stars.
Rejected rows keep a reason so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.columns import nonempty, trim_id, valid_stars

USER, ITEM, STARS = "user_id", "business_id", "stars"


def with_trimmed_ids(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn(USER, trim_id(USER)).withColumn(ITEM, trim_id(ITEM))


def rejection_reason(ratings: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a valid (already trimmed) row, else why it is rejected."""
    reason = (
        F.when(~nonempty(USER), F.lit("empty user_id"))
        .when(~nonempty(ITEM), F.lit("empty business_id"))
        .when(F.col(STARS).isNull(), F.lit("null stars"))
        .when(F.isnan(STARS), F.lit("NaN stars"))
        .when(~valid_stars(STARS), F.lit("stars out of range"))
    )
    return ratings.withColumn("reason", reason)


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Trimmed valid rows, not merged (repeats kept).

    The null and range tests on the raw columns come first so that they reach the scan.
    """
    raw = ratings.select(USER, ITEM, STARS).where(
        F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & valid_stars(STARS))
    t = with_trimmed_ids(raw)
    return t.where(nonempty(USER) & nonempty(ITEM))


def rejected_rows(ratings: DataFrame) -> DataFrame:
    """Rows that fail validation, with the raw ids and a reason."""
    raw = ratings.select(USER, ITEM, STARS)
    checked = rejection_reason(
        raw.select(F.col(USER).alias("raw_user_id"), F.col(ITEM).alias("raw_business_id"),
                   trim_id(USER).alias(USER), trim_id(ITEM).alias(ITEM), STARS)
    )
    return checked.where(F.col("reason").isNotNull()).select(
        F.col("raw_user_id").alias(USER), F.col("raw_business_id").alias(ITEM), STARS, "reason")


def clean_ratings(ratings: DataFrame, with_counts: bool = False) -> DataFrame:
    """One rating per (user_id, business_id): the mean stars of its valid rows.

    The merge is a hash aggregation with map-side partial averages, so a
    business holding a large share of the rows costs no more than any other.
    """
    merged = valid_rows(ratings).groupBy(USER, ITEM).agg(
        F.avg(STARS).alias(STARS), F.count(F.lit(1)).alias("n_rows"))
    return merged if with_counts else merged.select(USER, ITEM, STARS)
