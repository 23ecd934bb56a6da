"""Evaluation jobs: hold-out error of the user-mean baseline and twin-label agreement of similar pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators import evaluate, ids, jaccard, predict, recommend
from corate.operators.factorization import top_n_unrated
from corate.operators.matrix import attach_scalars
from corate.plans import factorization, item_cf, user_cf
from corate.plans.inputs import CLEAN_CTES, clean_cte, clean_holdout, clean_train, holdout_rows, twin_labels
from corate.plans.similarity import EXACT_PAIRS_CTE
from corate.plans.user_cf import pearson_sql
from corate.session import stage

THRESHOLD = 0.5


def join_predictions_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid held-out row, repeats included, beside the user-mean prediction of its pair."""
    preds = predict.user_mean_predict(clean_holdout(spark, tables_dir), clean_train(spark, tables_dir))
    return evaluate.join_predictions_actuals(holdout_rows(spark, tables_dir), preds)


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the user-mean predictor over the distinct held-out pairs."""
    preds = predict.user_mean_predict(clean_holdout(spark, tables_dir), clean_train(spark, tables_dir))
    return evaluate.rmse(preds)


def read_truth_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated twin list: label id and the two trimmed business ids, as given."""
    return evaluate.truth_pairs(twin_labels(spark, tables_dir))


def canonical_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled twins as distinct unordered pairs, smaller id first."""
    return evaluate.canonical_pairs(twin_labels(spark, tables_dir))


def _found_and_truth(spark: SparkSession, tables_dir: str):
    found = jaccard.exact_jaccard_pairs(clean_train(spark, tables_dir, staged=True), THRESHOLD)
    truth = evaluate.canonical_pairs(twin_labels(spark, tables_dir))
    return found, truth


def pair_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact similar pairs scored against the twin labels."""
    return evaluate.pair_precision_recall(*_found_and_truth(spark, tables_dir))


def pair_set_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each found or labelled pair with its outcome."""
    return evaluate.pair_outcomes(*_found_and_truth(spark, tables_dir))


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out pairs whose user, business or both are missing from training."""
    test = clean_holdout(spark, tables_dir)
    train = clean_train(spark, tables_dir)
    # Written sides let the joins split a hot user or business.
    users = stage(spark, train.select("user_id").distinct(), "users").withColumn("_u", F.lit(True))
    items = stage(spark, train.select("business_id").distinct(), "businesses").withColumn("_b", F.lit(True))
    t = test.join(users, "user_id", "left").join(items, "business_id", "left")
    cu, cb = F.col("_u").isNull(), F.col("_b").isNull()
    return t.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(cu).cast("long").alias("n_cold_user"),
                 F.count_if(cb).cast("long").alias("n_cold_business"),
                 F.count_if(cu & cb).cast("long").alias("n_cold_both"))


def holdout_method_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and coverage on the held-out pairs for every predictor.

    Columns: method, n_test (distinct held-out pairs), n_scored (pairs the
    method returned), coverage (n_scored / n_test) and rmse over the scored pairs.
    """
    methods = {
        "user_mean": user_cf.user_mean_predict,
        "user_based": user_cf.user_cf_predict,
        "item_based": item_cf.item_cf_predict,
        "item_knn": item_cf.item_cf_knn_predict,
        "matrix_factorisation": factorization.als_predict,
    }
    n_test = clean_holdout(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_test"))
    parts = []
    for name, job in methods.items():
        r = evaluate.rmse(job(spark, tables_dir)).select(F.lit(name).alias("method"), F.col("n_rows").alias("n_scored"),
                                                         "rmse")
        parts.append(r)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return attach_scalars(out, n_test).select(
        "method", "n_test", "n_scored", (F.col("n_scored") / F.col("n_test")).alias("coverage"), "rmse")


def twin_label_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the curated twin labels: each labelled pair with its exact Jaccard, Pearson and verdict."""
    clean = clean_train(spark, tables_dir, staged=True)
    return evaluate.label_scores(evaluate.canonical_pairs(twin_labels(spark, tables_dir)), clean, THRESHOLD)


def recommender_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many held-out ratings the top-10 lists of item-based filtering, matrix factorisation and plain popularity hit."""
    clean, test = clean_train(spark, tables_dir, staged=True), clean_holdout(spark, tables_dir)
    pairs = ["user_id", "business_id"]
    known = stage(spark, clean.select("user_id").distinct(), "users")
    held_out = stage(spark, test.select(pairs).join(known, "user_id", "left_semi").join(clean.select(pairs), pairs, "left_anti"), "held_out")
    judged = stage(spark, held_out.select("user_id").distinct(), "judged_users")
    ratings = stage(spark, clean.join(judged, "user_id", "left_semi"), "judged_ratings")
    dictionary, encoded, model = factorization.fit_ratings(clean, test)
    asked = ids.encode_ratings(ratings, dictionary).select(F.col("user_idx").cast("int").alias("user_idx")).distinct()
    lists = {
        "item_cf": recommend.item_cf_top_n(ratings, item_cf.positive_edges(clean)),
        "als": top_n_unrated(model, encoded, dictionary, asked=asked),
        "popular": recommend.popular_top_n(ratings, clean),
    }
    rows = [evaluate.ranking_hits(found, held_out).select(F.lit(name).alias("recommender"), "*") for name, found in lists.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# Reference SQL (DuckDB).
MEANS_CTE = """,
means AS (SELECT user_id, avg(stars) AS mean_stars FROM train GROUP BY 1),
preds AS (SELECT t.user_id, t.business_id, t.stars, coalesce(m.mean_stars, 3.5) AS prediction
          FROM test t LEFT JOIN means m USING (user_id))
"""

RMSE_SQL = CLEAN_CTES + MEANS_CTE + """
SELECT count(*) AS n_rows, sqrt(avg((prediction - stars) * (prediction - stars))) AS rmse FROM preds"""

JOIN_PREDICTIONS_ACTUALS_SQL = CLEAN_CTES + MEANS_CTE + """,
raw AS (SELECT trim(user_id, ' ' || chr(9) || chr(10) || chr(13)) AS user_id,
               trim(business_id, ' ' || chr(9) || chr(10) || chr(13)) AS business_id, stars FROM holdout_ratings)
SELECT r.user_id, r.business_id, r.stars, p.prediction FROM raw r JOIN preds p USING (user_id, business_id)
WHERE length(r.user_id) > 0 AND length(r.business_id) > 0 AND NOT isnan(r.stars) AND r.stars BETWEEN 1 AND 5"""

TRUTH_CTE = """
labels AS (SELECT label_id, trim(business_id_1, ' ' || chr(9) || chr(10) || chr(13)) AS a,
                  trim(business_id_2, ' ' || chr(9) || chr(10) || chr(13)) AS b FROM twin_labels),
truth AS (SELECT least(a, b) AS business_id_1, greatest(a, b) AS business_id_2, count(*) AS n_labels
          FROM labels WHERE a <> b GROUP BY 1, 2)
"""

READ_TRUTH_PAIRS_SQL = "WITH " + TRUTH_CTE + " SELECT label_id, a AS business_id_1, b AS business_id_2 FROM labels"
CANONICAL_PAIRS_SQL = "WITH " + TRUTH_CTE + " SELECT * FROM truth"

OUTCOME_CTE = "WITH " + clean_cte("train", "train_ratings") + "," + EXACT_PAIRS_CTE + "," + TRUTH_CTE + """,
outcomes AS (SELECT coalesce(e.business_id_1, t.business_id_1) AS business_id_1,
                    coalesce(e.business_id_2, t.business_id_2) AS business_id_2,
                    CASE WHEN e.business_id_1 IS NOT NULL AND t.business_id_1 IS NOT NULL THEN 'both'
                         WHEN e.business_id_1 IS NOT NULL THEN 'found_only' ELSE 'truth_only' END AS outcome
             FROM exact e FULL OUTER JOIN truth t USING (business_id_1, business_id_2))
"""
PAIR_SET_DIFF_SQL = OUTCOME_CTE + " SELECT * FROM outcomes"
PAIR_PRECISION_RECALL_SQL = OUTCOME_CTE + """,
c AS (SELECT count(*) FILTER (WHERE outcome = 'both') AS tp, count(*) FILTER (WHERE outcome = 'found_only') AS fp,
             count(*) FILTER (WHERE outcome = 'truth_only') AS fn FROM outcomes)
SELECT tp, fp, fn, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall
FROM c"""

COLD_START_REPORT_SQL = CLEAN_CTES + """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)) AS n_cold_user,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM train)) AS n_cold_business,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)
                        AND business_id NOT IN (SELECT business_id FROM train)) AS n_cold_both
FROM test"""

TWIN_LABEL_SCORES_SQL = "WITH " + clean_cte("train", "train_ratings") + "," + TRUTH_CTE + """,
sizes AS (SELECT business_id, count(*) AS n FROM train GROUP BY 1),
sized AS (SELECT t.business_id_1, t.business_id_2, t.n_labels, coalesce(s1.n, 0) AS n_1, coalesce(s2.n, 0) AS n_2
          FROM truth t LEFT JOIN sizes s1 ON s1.business_id = t.business_id_1
          LEFT JOIN sizes s2 ON s2.business_id = t.business_id_2),
co AS (SELECT t.business_id_1, t.business_id_2, a.stars AS x, b.stars AS y FROM truth t
       JOIN train a ON a.business_id = t.business_id_1
       JOIN train b ON b.business_id = t.business_id_2 AND b.user_id = a.user_id),
""" + pearson_sql("co", "business_id_1", "business_id_2", 2) + """
SELECT s.business_id_1, s.business_id_2, s.n_labels, s.n_1, s.n_2, coalesce(p.n_common, 0) AS n_common,
       CAST(coalesce(p.n_common, 0) AS DOUBLE) / nullif(s.n_1 + s.n_2 - coalesce(p.n_common, 0), 0) AS jaccard,
       coalesce(p.similarity, 0.0) AS pearson,
       CASE WHEN CAST(coalesce(p.n_common, 0) AS DOUBLE) / nullif(s.n_1 + s.n_2 - coalesce(p.n_common, 0), 0) >= 0.5
            THEN 'similar' ELSE 'dissimilar' END AS verdict
FROM sized s LEFT JOIN pear p USING (business_id_1, business_id_2)"""
