"""Laws of the approximate and model-based queries, and plan shape checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corate.operators import ids, jaccard, pearson
from corate.plans import similarity
from corate.plans.inputs import clean_train

PAIR = ["business_id_1", "business_id_2"]


def _pairs(df):
    return {(r.business_id_1, r.business_id_2): r.similarity for r in df.collect()}


def test_minhash_pairs_are_exact_pairs_with_high_recall(spark, tables_dir):
    clean = clean_train(spark, tables_dir)
    exact = _pairs(jaccard.exact_jaccard_pairs(clean))
    assert exact, "the tables hold similar pairs"
    for bands in (10, 14):
        found = _pairs(similarity.similar_items_banded(clean, bands, 2))
        assert set(found) <= set(exact)
        assert all(found[k] == pytest.approx(exact[k]) for k in found)
        assert len(found) >= 0.9 * len(exact)


def test_prefix_filter_matches_brute_force(spark, small_dir):
    clean = clean_train(spark, small_dir)
    a = clean.select("user_id", F.col("business_id").alias("business_id_1"))
    b = clean.select("user_id", F.col("business_id").alias("business_id_2"))
    common = a.join(b, "user_id").where("business_id_1 < business_id_2").groupBy(*PAIR).count()
    brute = jaccard.verify_candidates(common.select(*PAIR), clean).where("similarity >= 0.5")
    for t in (0.5, 0.3, 0.8):
        brute_t = jaccard.verify_candidates(common.select(*PAIR), clean).where(F.col("similarity") >= t)
        assert _pairs(jaccard.exact_jaccard_pairs(clean, t)) == _pairs(brute_t)
    assert _pairs(jaccard.exact_jaccard_pairs(clean)) == _pairs(brute)


def test_band_sweep_is_consistent_with_exact_pairs(spark, tables_dir):
    from corate.plans.similarity import lsh_band_sweep
    n_true = jaccard.exact_jaccard_pairs(clean_train(spark, tables_dir)).count()
    rows = lsh_band_sweep(spark, tables_dir).collect()
    assert {(r.bands, r.rows) for r in rows} >= {(10, 2), (14, 2)}
    for r in rows:
        assert r.n_true == n_true and 0 <= r.n_found <= r.n_true
        assert r.n_candidates >= r.n_found
        assert r.recall == pytest.approx(r.n_found / n_true)


def test_method_report_agrees_with_the_single_queries(spark, tables_dir):
    from corate.plans import evaluation
    report = {r.method: r for r in evaluation.holdout_method_report(spark, tables_dir).collect()}
    base = evaluation.rmse(spark, tables_dir).first()
    assert report["user_mean"].rmse == pytest.approx(base.rmse) and report["user_mean"].coverage == 1.0
    for m in ("user_based", "item_based", "item_knn"):
        assert report[m].coverage == 1.0
    assert 0 < report["matrix_factorisation"].coverage < 1.0


def test_file_jobs_meet_their_bounds(spark, odd_dir):
    from conftest import duck
    from corate.plans import evaluation, files
    con = duck(odd_dir)
    exact = {(a, b): s for a, b, s in con.execute(files.SIMILAR_BUSINESSES_JOB_SQL).fetchall()}
    found = _pairs(files.similar_businesses_job(spark, odd_dir))
    assert set(found) <= set(exact) and len(found) >= 0.9 * len(exact)
    got = files.lsh_label_validation_job(spark, odd_dir).first()
    want = evaluation.pair_precision_recall(spark, odd_dir).first()
    assert got.tp <= want.tp and got.fp <= want.fp and got.fn >= want.fn and got.tp >= 0.9 * want.tp
    preds = files.als_prediction_job(spark, odd_dir)
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
