"""Shared inputs of the jobs: the clean training and held-out ratings of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.operators.cleaning import clean_ratings, valid_rows
from corate.operators.pearson import at_least
from corate.session import stage
from corate.sources.tables import HOLDOUT, TRAIN, TWINS, read_table


def clean_train(spark: SparkSession, tables_dir: str, staged: bool = False, min_rows: int = 1) -> DataFrame:
    """Clean training ratings; ``staged`` writes them once for jobs that read them in many branches.

    Businesses with fewer than ``min_rows`` valid rows, so fewer raters too, are left out before repeats are merged.
    """
    raw = read_table(spark, tables_dir, TRAIN)
    clean = clean_ratings(at_least(valid_rows(raw), "business_id", min_rows) if min_rows > 1 else raw)
    return stage(spark, clean, "clean_train") if staged else clean


def clean_holdout(spark: SparkSession, tables_dir: str, staged: bool = False) -> DataFrame:
    """Distinct held-out pairs with their merged stars."""
    clean = clean_ratings(read_table(spark, tables_dir, HOLDOUT))
    return stage(spark, clean, "clean_holdout") if staged else clean


def holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid held-out row, repeats kept."""
    return valid_rows(read_table(spark, tables_dir, HOLDOUT))


def twin_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TWINS)


# SQL (DuckDB dialect) for the same clean inputs, shared by the SQL that states what each job returns.
CLEAN_TRAIN_SQL = """
SELECT user_id, business_id, avg(stars) AS stars, count(*) AS n_rows
FROM (SELECT trim(user_id, ' ' || chr(9) || chr(10) || chr(13)) AS user_id,
             trim(business_id, ' ' || chr(9) || chr(10) || chr(13)) AS business_id, stars
      FROM {table}) t
WHERE user_id IS NOT NULL AND length(user_id) > 0 AND business_id IS NOT NULL AND length(business_id) > 0
  AND stars IS NOT NULL AND NOT isnan(stars) AND stars >= 1 AND stars <= 5
GROUP BY user_id, business_id
"""


def clean_cte(name: str, table: str) -> str:
    return f"{name} AS ({CLEAN_TRAIN_SQL.format(table=table)})"


CLEAN_CTES = "WITH " + clean_cte("train", "train_ratings") + ",\n" + clean_cte("test", "holdout_ratings")
