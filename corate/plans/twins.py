"""Merging listings that turn out to be the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators import evaluate, jaccard
from corate.operators.components import connected_components
from corate.plans.evaluation import TRUTH_CTE
from corate.plans.inputs import clean_cte, clean_train, twin_labels
from corate.session import scratch_path

THRESHOLD = 0.5


def surviving_ids(labels: DataFrame, clean: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(business_id, survivor) of every business that merges into another one.

    Labelled pairs count if their raters confirm them; the smallest id of all that are linked, however indirectly, survives.
    """
    confirmed = jaccard.similar_pairs(evaluate.canonical_pairs(labels), clean, threshold)
    return connected_components(confirmed, "business_id_1", "business_id_2").select(
        F.col("id").alias("business_id"), F.col("component").alias("survivor"))


def merge_ratings(clean: DataFrame, survivors: DataFrame) -> DataFrame:
    """The ratings under the surviving ids: a user's ratings of merged businesses become their mean, ``n_merged`` of them."""
    merged = clean.join(survivors, "business_id", "left").withColumn("business_id", F.coalesce("survivor", "business_id"))
    return merged.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"), F.count(F.lit(1)).alias("n_merged"))


def merge_twin_businesses_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge curated twins that their raters confirm; writes the merged ratings and the map from merged to surviving ids."""
    out = out_dir or scratch_path(spark, "merge_twin_businesses_job")
    clean = clean_train(spark, tables_dir, staged=True)
    surviving_ids(twin_labels(spark, tables_dir), clean).write.mode("errorifexists").parquet(f"{out}/surviving_ids")
    merge_ratings(clean, spark.read.parquet(f"{out}/surviving_ids")).write.mode("errorifexists").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


# Reference SQL (DuckDB).
MERGE_TWIN_BUSINESSES_JOB_SQL = "WITH RECURSIVE " + clean_cte("train", "train_ratings") + "," + TRUTH_CTE + """,
sizes AS (SELECT business_id, count(*) AS n FROM train GROUP BY 1),
common AS (SELECT t.business_id_1, t.business_id_2, count(*) AS k FROM truth t JOIN train a ON a.business_id = t.business_id_1
           JOIN train b ON b.business_id = t.business_id_2 AND b.user_id = a.user_id GROUP BY 1, 2),
twins AS (SELECT c.business_id_1 AS a, c.business_id_2 AS b FROM common c JOIN sizes s1 ON s1.business_id = c.business_id_1
          JOIN sizes s2 ON s2.business_id = c.business_id_2 WHERE k / (s1.n + s2.n - k) >= 0.5),
links AS (SELECT a, b FROM twins UNION ALL SELECT b, a FROM twins),
reach AS (SELECT a AS id, b AS other FROM links UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other),
groups AS (SELECT id, least(id, min(other)) AS survivor FROM reach GROUP BY id)
SELECT t.user_id, coalesce(g.survivor, t.business_id) AS business_id, avg(t.stars) AS stars, count(*) AS n_merged
FROM train t LEFT JOIN groups g ON g.id = t.business_id GROUP BY 1, 2"""
