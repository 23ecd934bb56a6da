"""End-to-end jobs over raw rating files, and the comma-separated sinks.

Raw files arrive as the ``rating_lines`` table (file, line_no, line).  Lines
under ``train/`` train the models and lines under ``val/`` are predicted;
within a side, repeated (user_id, business_id) merge to their mean.  Every
job writes its output under a fresh folder of the session's checkpoint root
(or a folder the caller names) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators import evaluate, factorization, ids, jaccard, pearson, predict
from corate.plans import item_cf, similarity, user_cf
from corate.plans.inputs import CLEAN_CTES, clean_holdout, clean_train, twin_labels
from corate.plans.similarity import similar_items_banded
from corate.session import scratch_path, stage
from corate.sources import rating_text, writers
from corate.sources.tables import LINES, read_table

USER_FLOOR, ITEM_FLOOR, THRESHOLD = 150, 500, 0.5


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def read_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (file, line_no, user_id, business_id, stars) rows of every data line, headers dropped anywhere."""
    return rating_text.read_ratings(_lines(spark, tables_dir))


def ingest_rating_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw lines, quarantine rejects and append valid ratings to a table partitioned by side."""
    out = out_dir or scratch_path(spark, "ingest_rating_files")
    return rating_text.ingest(spark, _lines(spark, tables_dir), f"{out}/ratings", f"{out}/quarantine")


def _quarantine(lines: DataFrame, path: str) -> None:
    rating_text.validate_lines(lines).where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason").write.mode("errorifexists").parquet(path)


def _report(spark: SparkSession, scored: DataFrame, path: str) -> None:
    writers.write_metrics(spark, evaluate.rmse(scored), path)


def similar_businesses_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Similar businesses (Jaccard >= 0.5 by MinHash, 10 bands of 2) from raw training files, as one sorted CSV."""
    out = out_dir or scratch_path(spark, "similar_businesses_job")
    lines = _lines(spark, tables_dir)
    _quarantine(lines, f"{out}/quarantine")
    train = stage(spark, rating_text.side_ratings(lines, "train"), "train_from_lines")
    pairs = similar_items_banded(train, 10, 2, THRESHOLD)
    writers.write_csv(pairs, f"{out}/similar_pairs", writers.PAIRS_HEADER, sort_by=("business_id_1", "business_id_2"),
                      single_file=True)
    return writers.read_pairs_csv(spark, f"{out}/similar_pairs")


def als_prediction_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """ALS (rank 50, 10 iterations, 0.25) on raw training files, predicting validation pairs with original ids."""
    out = out_dir or scratch_path(spark, "als_prediction_job")
    lines = _lines(spark, tables_dir)
    train = stage(spark, rating_text.side_ratings(lines, "train"), "train_from_lines")
    test = rating_text.side_ratings(lines, "val")
    dictionary = ids.id_dictionary(train, test)
    model = factorization.fit(ids.encode_ratings(train, dictionary))
    scored = factorization.predict(model, test, dictionary)
    writers.write_csv(scored, f"{out}/predictions", writers.PREDICTIONS_HEADER)
    _report(spark, scored, f"{out}/metrics")
    return writers.read_predictions_csv(spark, f"{out}/predictions")


def user_cf_prediction_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """User-based CF (floor 150, 11 weakest neighbours) from raw files; writes predictions and RMSE."""
    out = out_dir or scratch_path(spark, "user_cf_prediction_job")
    lines = _lines(spark, tables_dir)
    train = stage(spark, rating_text.side_ratings(lines, "train"), "train_from_lines")
    test = rating_text.side_ratings(lines, "val")
    edges = pearson.symmetric_edges(pearson.user_pearson(train, USER_FLOOR), "user_id_1", "user_id_2",
                                    "user_id", "neighbor_id")
    scored = predict.user_cf_predict(test, train, edges, k=11, strongest=False)
    return _write_scored(spark, scored, out)


def item_cf_prediction_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item-based CF with Pearson weights (floor 500) only for MinHash-similar pairs, from raw files."""
    out = out_dir or scratch_path(spark, "item_cf_prediction_job")
    lines = _lines(spark, tables_dir)
    train = stage(spark, rating_text.side_ratings(lines, "train"), "train_from_lines")
    test = rating_text.side_ratings(lines, "val")
    gate = similar_items_banded(train, 10, 2, THRESHOLD)
    weights = pearson.item_pearson_gated(train, gate, ITEM_FLOOR)
    edges = pearson.symmetric_edges(weights, "business_id_1", "business_id_2", "business_id", "neighbor_id")
    scored = predict.item_cf_predict(test, train, edges)
    return _write_scored(spark, scored, out)


def _write_scored(spark: SparkSession, scored: DataFrame, out: str) -> DataFrame:
    """Persist predictions with stars once, then derive the CSV and the RMSE report from that table."""
    scored.write.mode("errorifexists").parquet(f"{out}/scored")
    kept = spark.read.parquet(f"{out}/scored")
    writers.write_csv(kept, f"{out}/predictions", writers.PREDICTIONS_HEADER)
    _report(spark, kept, f"{out}/metrics")
    return kept.select("user_id", "business_id", "stars", "prediction")


def lsh_label_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash similar pairs (10 bands of 2) scored against the curated twin labels."""
    found = similar_items_banded(clean_train(spark, tables_dir, staged=True), 10, 2, THRESHOLD)
    truth = evaluate.canonical_pairs(twin_labels(spark, tables_dir))
    return evaluate.pair_precision_recall(found, truth)


def write_similar_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact similar pairs written as sorted CSV with the classic header, read back."""
    out = out_dir or scratch_path(spark, "write_similar_pairs")
    pairs = jaccard.exact_jaccard_pairs(clean_train(spark, tables_dir, staged=True), THRESHOLD)
    writers.write_csv(pairs, f"{out}/similar_pairs", writers.PAIRS_HEADER, sort_by=("business_id_1", "business_id_2"))
    return writers.read_pairs_csv(spark, f"{out}/similar_pairs")


def write_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """User-mean predictions of the held-out pairs written as CSV with the classic header, read back."""
    out = out_dir or scratch_path(spark, "write_predictions")
    scored = predict.user_mean_predict(clean_holdout(spark, tables_dir), clean_train(spark, tables_dir))
    writers.write_csv(scored, f"{out}/predictions", writers.PREDICTIONS_HEADER)
    return writers.read_predictions_csv(spark, f"{out}/predictions")


# Reference SQL (DuckDB).
_WS = "' ' || chr(9) || chr(10) || chr(13)"
_FIELD_WS = "' ' || chr(9) || chr(13)"

PARSED_LINES_CTE = f"""
_p AS (SELECT file, line_no, line, regexp_replace(line, '^' || chr(65279), '') AS text FROM rating_lines),
_q AS (SELECT *, trim(text, {_WS}) AS outer_text, string_split(text, ',') AS f FROM _p),
parsed AS (SELECT file, line_no, line, outer_text, len(f) AS n_fields, trim(f[1], {_FIELD_WS}) AS user_id,
                  trim(f[2], {_FIELD_WS}) AS business_id, trim(f[3], {_FIELD_WS}) AS stars_text FROM _q),
typed AS (SELECT *, CASE WHEN regexp_full_match(stars_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(CAST(stars_text AS DOUBLE)) THEN CAST(stars_text AS DOUBLE) END AS stars
          FROM parsed WHERE outer_text <> 'user_id, business_id, stars' AND length(outer_text) > 0),
valid AS (SELECT file, line_no, CASE WHEN starts_with(file, 'train/') THEN 'train'
                                     WHEN starts_with(file, 'val/') THEN 'val' END AS side,
                 user_id, business_id, stars FROM typed
          WHERE n_fields = 3 AND length(user_id) > 0 AND length(business_id) > 0 AND stars BETWEEN 1 AND 5)
"""

READ_RATINGS_CSV_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file, line_no, user_id, business_id, stars FROM typed WHERE n_fields = 3 AND stars IS NOT NULL"""

INGEST_RATING_FILES_SQL = "WITH " + PARSED_LINES_CTE + " SELECT * FROM valid"

LINES_CTES = "WITH " + PARSED_LINES_CTE + """,
train AS (SELECT user_id, business_id, avg(stars) AS stars FROM valid WHERE side = 'train' GROUP BY 1, 2),
test AS (SELECT user_id, business_id, avg(stars) AS stars FROM valid WHERE side = 'val' GROUP BY 1, 2)"""


def _from_lines(sql: str) -> str:
    """The same SQL with the clean tables replaced by the valid lines of each side."""
    return LINES_CTES + sql[len(CLEAN_CTES):]


USER_CF_PREDICTION_JOB_SQL = _from_lines(user_cf.USER_CF_PREDICT_SQL)
ITEM_CF_PREDICTION_JOB_SQL = _from_lines(item_cf.ITEM_CF_PREDICT_SQL)
SIMILAR_BUSINESSES_JOB_SQL = LINES_CTES + "," + similarity.EXACT_PAIRS_CTE + (
    " SELECT business_id_1, business_id_2, similarity FROM exact")
WRITE_SIMILAR_PAIRS_SQL = similarity.EXACT_JACCARD_PAIRS_SQL.replace(
    "SELECT business_id_1, business_id_2, similarity, n_common FROM exact",
    "SELECT business_id_1, business_id_2, similarity FROM exact")
WRITE_PREDICTIONS_SQL = user_cf.USER_MEAN_PREDICT_SQL.replace(
    "SELECT t.user_id, t.business_id, t.stars, coalesce", "SELECT t.user_id, t.business_id, coalesce")
