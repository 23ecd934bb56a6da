"""A business and a user that each hold about a third of all rows: results stay exact."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from corate.operators import jaccard, pearson, predict
from corate.plans import similarity
from corate.session import stage

SCHEMA = "user_id string, business_id string, stars double"


def _skewed_rows(seed: int = 5):
    # Made-up ratings: business "hot" and user "heavy" each carry about a third of the rows.
    rng = random.Random(seed)
    rows = {}
    users = [f"u{k:03d}" for k in range(300)]
    items = [f"b{k:03d}" for k in range(60)]
    for u in users:
        rows[(u, "hot")] = float(rng.randint(1, 5))
    for b in items + ["hot"]:
        rows[("heavy", b)] = float(rng.randint(1, 5))
    for _ in range(300):
        rows[(rng.choice(users), rng.choice(items))] = float(rng.randint(1, 5))
    for b in items[:8]:
        twin = b + "_twin"
        for (u, i), s in list(rows.items()):
            if i == b and rng.random() < 0.8:
                rows[(u, twin)] = s
    return [(u, i, s) for (u, i), s in rows.items()]


def _brute_jaccard(rows, t):
    sets = {}
    for u, i, _ in rows:
        sets.setdefault(i, set()).add(u)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= t:
            out[(a, b)] = j
    return out


def _brute_pearson(rows, floor, positive_only=True):
    by_user = {}
    for u, i, s in rows:
        by_user.setdefault(u, {})[i] = s
    out = {}
    for a, b in itertools.combinations(sorted(by_user), 2):
        common = sorted(set(by_user[a]) & set(by_user[b]))
        n = len(common)
        if n < floor:
            continue
        x = [by_user[a][c] for c in common]
        y = [by_user[b][c] for c in common]
        num = n * sum(p * q for p, q in zip(x, y)) - sum(x) * sum(y)
        den = (n * sum(p * p for p in x) - sum(x) ** 2) * (n * sum(q * q for q in y) - sum(y) ** 2)
        w = 0.0 if den == 0 else num / math.sqrt(den)
        if w > 0 or not positive_only:
            out[(a, b)] = w
    return out


def test_exact_jaccard_with_hot_keys(spark):
    rows = _skewed_rows()
    hot_share = sum(1 for _, i, _ in rows if i == "hot") / len(rows)
    assert hot_share > 0.25
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for t in (0.5, 0.3):
        got = {(r.business_id_1, r.business_id_2): r.similarity for r in jaccard.exact_jaccard_pairs(df, t).collect()}
        want = _brute_jaccard(rows, t)
        assert want and set(got) == set(want)
        assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_user_pearson_with_hot_keys(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {(r.user_id_1, r.user_id_2): r.similarity for r in pearson.user_pearson(df, 2).collect()}
    want = _brute_pearson(rows, 2)
    assert want and set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.fixture
def split_early(spark):
    """Settings under which partitions of a few kilobytes count as skewed and no table is broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.files.maxPartitionBytes": "32k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _split_joins(df) -> int:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def test_joins_split_hot_keys(spark, split_early):
    rng = random.Random(2)
    # Made-up ratings and test pairs: a third belong to user "heavy", a third to business "hot".
    rows = {("heavy", f"b{k:05d}") for k in range(6000)} | {(f"u{k:05d}", "hot") for k in range(6000)}
    rows |= {(f"u{rng.randrange(6000):05d}", f"b{rng.randrange(6000):05d}") for _ in range(6000)}
    write = lambda pairs, name: stage(spark, spark.createDataFrame([(u, i, float(rng.randint(1, 5))) for u, i in sorted(pairs)], SCHEMA).repartition(12), name)
    clean, test = write(rows, "skewed_train"), write({(u, i + "x") for u, i in rows}, "skewed_test")
    pairs = stage(spark, spark.createDataFrame([("b00000" if k % 2 else f"b{k:05d}", f"c{k:05d}") for k in range(12000)],
                                               "business_id_1 string, business_id_2 string").repartition(12), "skewed_pairs")
    items = clean.select("business_id").distinct().selectExpr("business_id || 'x' AS business_id", "business_id AS neighbor_id", "0.5D AS similarity")
    edges = stage(spark, items, "edges")
    no_edges = edges.selectExpr("business_id AS user_id", "neighbor_id", "similarity")
    assert _split_joins(jaccard.prefix_tokens(clean, 0.5)) >= 1
    assert _split_joins(jaccard.with_sizes(pairs, stage(spark, clean.unionByName(pairs.selectExpr(
        "'u' AS user_id", "business_id_2 AS business_id", "1D AS stars")).unionByName(clean.selectExpr("'w' AS user_id", "business_id", "stars")), "sized"))) >= 1
    assert _split_joins(predict.user_mean_predict(test, clean)) >= 1
    assert _split_joins(predict.user_cf_predict(test, clean, no_edges)) >= 1
    assert _split_joins(predict.item_cf_predict(test, clean, edges)) >= 1
    assert _split_joins(predict.item_knn_predict(test, clean, edges)) >= 1


def test_jaccard_candidates_share_enough_of_their_prefixes(spark):
    # Made-up audiences of 40: a and b share 30 raters, every other pair only one.
    sets = {"a": range(40), "b": range(10, 50)} | {f"x{k}": [0, *range(100 * k, 100 * k + 39)] for k in range(1, 9)}
    clean = stage(spark, spark.createDataFrame([(f"u{u:04d}", b, 3.0) for b, own in sets.items() for u in own], SCHEMA), "audiences")
    tokens = jaccard.prefix_tokens(clean.where("user_id <> 'u0000'").unionByName(clean.where("user_id = 'u0000'")), 0.5)
    pairs = lambda found: {(r.business_id_1, r.business_id_2) for r in found.collect()}
    assert pairs(jaccard.prefix_candidates(tokens, 0.5)) == {("a", "b")}
    want = {("a", "b"): 0.6}
    for asked in ("a", "b"), ("b",), ("x1",):
        only = spark.createDataFrame([(b,) for b in asked], "business_id string")
        got = {(r.business_id_1, r.business_id_2): r.similarity for r in jaccard.exact_jaccard_pairs(clean, 0.5, only=only).collect()}
        assert got == (want if "b" in asked else {})


def test_ungated_predictions_are_the_same_however_pairs_are_found(spark):
    rows = _skewed_rows()
    by_user, by_item = {}, {}
    for u, i, s in rows:
        by_user.setdefault(u, {})[i] = s
        by_item.setdefault(i, set()).add(u)
    asked = [(u, i) for u in ("heavy", "new", *sorted(by_user)[1:40]) for i in ("hot", "b001", "b002_twin", "unseen")]
    weights = _brute_pearson([(i, u, s) for u, i, s in rows], 4, positive_only=False)
    assert any(w < 0 for w in weights.values()) and any(w > 0 for w in weights.values())
    want = {}
    for u, i in asked:
        own = by_user.get(u, {})
        w = {j: weights.get((min(i, j), max(i, j)), 0.0) if i != j and by_item.get(i, set()) & by_item[j] else 1 / len(own) for j in own}
        total = sum(map(abs, w.values()))
        want[u, i] = sum(w[j] * own[j] for j in own) / total if total else 3.5

    clean = spark.createDataFrame(rows, SCHEMA).repartition(6)
    test = spark.createDataFrame([(*p, 1.0) for p in asked], SCHEMA)
    edges = pearson.symmetric_edges(pearson.item_pearson(clean, 4), "business_id_1", "business_id_2", "business_id", "neighbor_id")
    for longest in (1000, 2, 0):
        got = {(r.user_id, r.business_id): r.prediction for r in predict.item_ungated_predict(test, clean, edges, longest_list=longest).collect()}
        assert got == pytest.approx(want)


def test_only_pairs_asked_about_are_looked_up_in_long_lists(spark):
    # Made-up ratings: one user rated 40 businesses, and 30 users rated the same two.
    rows = [("busy", b, 3.0) for b in range(40)] + [(f"u{u:02d}", b, 4.0) for u in range(30) for b in (50, 51)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id long, stars double")
    asked = spark.createDataFrame([(1, 2), (1, 2), (3, 50), (50, 51)], "business_id_1 long, business_id_2 long")
    found = sorted(map(tuple, predict.corated_pairs(asked, ratings, longest_list=10).collect()))
    assert found == [(1, 2), (50, 51)]


def test_gated_coratings_read_only_the_ratings_of_gated_businesses(spark):
    clean = stage(spark, spark.createDataFrame(_skewed_rows(), SCHEMA), "all_ratings")
    gate = spark.createDataFrame([("b001", "b001_twin"), ("b002", "hot")], "business_id_1 string, business_id_2 string")
    found = pearson.gated_coratings(clean, gate)
    by_item = {}
    for u, i, s in clean.collect():
        by_item.setdefault(i, {})[u] = s
    want = {(u, a, b, by_item[a][u], by_item[b][u]) for a, b in map(tuple, gate.collect()) for u in by_item[a].keys() & by_item[b].keys()}
    assert want and sorted(map(tuple, found.collect())) == sorted(want)
    assert not set(found.inputFiles()) & set(clean.inputFiles())


def test_item_based_predictions_join_ratings_by_user_alone(spark, split_early):
    clean = stage(spark, spark.createDataFrame(_skewed_rows(), SCHEMA), "all_ratings")
    edges = spark.createDataFrame([("b001", "hot", 0.5), ("hot", "b001", 0.5)], "business_id string, neighbor_id string, similarity double")
    found = predict.item_cf_predict(clean, clean, edges)
    assert found.count() == clean.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\d+, (?!business_id)[a-z_]+#", plan)


def test_prefixes_leave_out_raters_of_a_single_business(spark):
    rows = _skewed_rows() + [(f"once{k}", "b001", 3.0) for k in range(20)]
    tokens = jaccard.prefix_tokens(spark.createDataFrame(rows, SCHEMA), 0.5).collect()
    assert tokens and not any(r.user_id.startswith("once") for r in tokens)


def test_exact_jaccard_with_raters_of_equal_hash(spark, monkeypatch):
    rows = _skewed_rows()
    monkeypatch.setattr(jaccard, "numbered_raters", lambda clean: clean.select(F.expr("crc32(user_id) % 40").alias("user_id"), "business_id"))
    got = {(r.business_id_1, r.business_id_2): r.similarity for r in jaccard.exact_jaccard_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == pytest.approx(_brute_jaccard(rows, 0.5))
