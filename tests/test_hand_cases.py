"""Hand-worked cases: small sets and rating tables whose answers follow from the formulas."""

from __future__ import annotations

import math

import pytest
from corate.operators import cleaning, jaccard, matrix, pearson, predict
from corate.operators.ids import dense_index, global_rank

RATING_SCHEMA = "user_id string, business_id string, stars double"

# Item -> user sets over m = 7 users, as user index strings.
SETS = {"A": [0, 1, 2], "B": [1, 2, 3], "C": [0, 1, 2], "D": [2, 4, 5, 6]}

# Users a..e and items i1..i4; e has zero variance.
RATINGS = {
    "a": {"i1": 5, "i2": 3, "i3": 1},
    "b": {"i1": 4, "i2": 3, "i3": 2, "i4": 5},
    "c": {"i1": 5, "i2": 1, "i3": 3, "i4": 2},
    "d": {"i1": 1, "i2": 3, "i3": 5, "i4": 4},
    "e": {"i1": 2, "i2": 2, "i3": 2, "i4": 2},
}


def _sets_frame(spark):
    rows = [(f"u{x}", item, 1.0) for item, users in SETS.items() for x in users]
    return spark.createDataFrame(rows, RATING_SCHEMA)


def _ratings_frame(spark):
    rows = [(u, i, float(r)) for u, items in RATINGS.items() for i, r in items.items()]
    return spark.createDataFrame(rows, RATING_SCHEMA)


def _test_pairs(spark, pairs):
    return spark.createDataFrame([(u, i, 0.0) for u, i in pairs], RATING_SCHEMA)


def _edges(clean, floor, positive_only=True):
    return pearson.symmetric_edges(pearson.user_pearson(clean, floor, positive_only), "user_id_1", "user_id_2",
                                   "user_id", "neighbor_id")


def _pred(df, user, item):
    return {(r.user_id, r.business_id): r.prediction for r in df.collect()}[(user, item)]


def test_exact_jaccard_pairs_at_half(spark):
    got = {(r.business_id_1, r.business_id_2): r.similarity
           for r in jaccard.exact_jaccard_pairs(_sets_frame(spark), 0.5).collect()}
    assert got == {("A", "B"): 0.5, ("A", "C"): 1.0, ("B", "C"): 0.5}


def test_user_cf_hand_values(spark):
    clean = _ratings_frame(spark)
    test = _test_pairs(spark, [("a", "i4"), ("a", "i9"), ("z", "i1")])
    edges = _edges(clean, 3)
    p = predict.user_cf_predict(test, clean, edges, k=11, strongest=False)
    assert _pred(p, "a", "i4") == pytest.approx(3.75)
    assert _pred(p, "a", "i9") == pytest.approx(3.0)
    assert _pred(p, "z", "i1") == pytest.approx(3.5)
    strongest = predict.user_cf_predict(test, clean, edges, k=1, strongest=True)
    weakest = predict.user_cf_predict(test, clean, edges, k=1, strongest=False)
    assert _pred(strongest, "a", "i4") == pytest.approx(4.5)
    assert _pred(weakest, "a", "i4") == pytest.approx(2.25)
    floor4 = predict.user_cf_predict(test, clean, _edges(clean, 4), k=11, strongest=False)
    assert _pred(floor4, "a", "i4") == pytest.approx(3.0)


def test_pearson_values_and_zero_variance(spark):
    w = {(r.user_id_1, r.user_id_2): r.similarity
         for r in pearson.user_pearson(_ratings_frame(spark), 3, positive_only=False).collect()}
    assert w[("a", "b")] == pytest.approx(1.0)
    assert w[("a", "c")] == pytest.approx(0.5)
    assert w[("a", "d")] == pytest.approx(-1.0)
    assert w[("a", "e")] == 0.0


def test_signed_topk_hand_value(spark):
    clean = _ratings_frame(spark)
    p = predict.signed_topk_predict(_test_pairs(spark, [("a", "i4")]), clean, k=10, min_overlap=1)
    assert _pred(p, "a", "i4") == pytest.approx(3.15)


def test_item_cf_with_one_weight_and_with_none(spark):
    clean = _ratings_frame(spark)
    test = _test_pairs(spark, [("a", "i4")])
    edges = spark.createDataFrame([("i4", "i1", 0.8), ("i1", "i4", 0.8)],
                                  "business_id string, neighbor_id string, similarity double")
    none = spark.createDataFrame([], "business_id string, neighbor_id string, similarity double")
    assert _pred(predict.item_cf_predict(test, clean, edges), "a", "i4") == pytest.approx(3.636364, abs=1e-6)
    assert _pred(predict.item_cf_predict(test, clean, none), "a", "i4") == pytest.approx(3.0)
    assert _pred(predict.item_knn_predict(test, clean, edges), "a", "i4") == pytest.approx(5.0)
    assert _pred(predict.item_knn_predict(test, clean, none), "a", "i4") == pytest.approx(3.0)


def test_item_knn_keeps_the_weakest_or_strongest_neighbours(spark):
    clean = spark.createDataFrame([("u", "a", 1.0), ("u", "b", 3.0), ("u", "c", 5.0)], "user_id string, business_id string, stars double")
    edges = spark.createDataFrame([("i", "a", 0.2), ("i", "b", 0.2), ("i", "c", 0.6), ("i", "d", 0.1)],
                                  "business_id string, neighbor_id string, similarity double")
    test = _test_pairs(spark, [("u", "i")])
    predicted = lambda **options: _pred(predict.item_knn_predict(test, clean, edges, **options), "u", "i")
    assert predicted(k=1) == pytest.approx(1.0)  # a and b tie, the smaller id stays; d is not rated
    assert predicted(k=2) == pytest.approx(2.0)
    assert predicted(k=1, strongest=True) == pytest.approx(5.0)
    assert predicted() == pytest.approx(3.8)


def test_item_cf_direct_form_matches_sparse_form(spark):
    clean = _ratings_frame(spark)
    test = _test_pairs(spark, [(u, i) for u in "abcde" for i in ("i1", "i2", "i3", "i4")])
    edges = spark.createDataFrame([("i4", "i1", 0.8), ("i1", "i4", 0.8), ("i2", "i3", 0.3), ("i3", "i2", 0.3)],
                                  "business_id string, neighbor_id string, similarity double")
    got = {(r.user_id, r.business_id): r.prediction for r in predict.item_cf_predict(test, clean, edges).collect()}
    w = {("i4", "i1"): 0.8, ("i1", "i4"): 0.8, ("i2", "i3"): 0.3, ("i3", "i2"): 0.3}
    for (u, i), value in got.items():
        rated = RATINGS[u]
        n = len(rated)
        ws = {j: w.get((i, j), 1.0 / n) for j in rated}
        direct = sum(ws[j] * r for j, r in rated.items()) / sum(abs(x) for x in ws.values())
        assert value == pytest.approx(direct)


def test_iuf_weighting_values(spark):
    got = {(r.user_id, r.business_id): r.weighted for r in matrix.iuf_weighting(_ratings_frame(spark)).collect()}
    assert got[("b", "i4")] == pytest.approx(5 * math.log(5 / 4))
    assert got[("b", "i1")] == 0.0


def test_cleaning_trims_merges_and_rejects(spark):
    # Made-up dirty rows: padded ids, repeats, bad stars, empty ids.
    raw = spark.createDataFrame([
        (" u1", "b1 ", 4.0), ("u1", "b1", 5.0), ("u1", "b1", 5.0), ("u2", "b1", float("nan")),
        ("u3", None, 3.0), ("", "b2", 3.0), ("u4", "b2", 6.0), ("u4", "b2", None), ("u5", "b2", 2.5),
    ], RATING_SCHEMA)
    clean = {(r.user_id, r.business_id): (r.stars, r.n_rows)
             for r in cleaning.clean_ratings(raw, with_counts=True).collect()}
    assert clean == {("u1", "b1"): (pytest.approx(14 / 3), 3), ("u5", "b2"): (2.5, 1)}
    reasons = sorted(r.reason for r in cleaning.rejected_rows(raw).collect())
    assert reasons == ["NaN stars", "empty business_id", "empty user_id", "null stars", "stars out of range"]


def test_dense_index_is_byte_order_and_dense(spark):
    ids = ["9", "10", "b", "B", "ß", "a b", "Ω", "a", "aa"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.idx for r in dense_index(df, "id").collect()}
    expected = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1])] == expected
    assert sorted(got.values()) == list(range(len(ids)))


def test_neighbour_cap_keeps_eleven_of_twelve_with_id_tie_break(spark):
    rows = spark.createDataFrame(
        [("u", "i", f"v{k:02d}", 0.5 if k < 6 else 0.9, 4.0, 3.0) for k in range(12)],
        "user_id string, business_id string, neighbor_id string, similarity double, neighbor_stars double, "
        "neighbor_mean double")
    kept = predict.rank_neighbors(rows, 11, strongest=False).orderBy("rank").collect()
    assert len(kept) == 11
    assert [r.neighbor_id for r in kept[:6]] == [f"v{k:02d}" for k in range(6)]
    assert kept[-1].neighbor_id == "v10"


@pytest.mark.parametrize("n_common,floor,kept", [(149, 150, False), (150, 150, True), (499, 500, False),
                                                 (500, 500, True)])
def test_overlap_floor_is_inclusive(spark, n_common, floor, kept):
    rows = [("b%d" % k, "u1", "u2", float(1 + k % 5), float(1 + (k * 3) % 5)) for k in range(n_common)]
    df = spark.createDataFrame(rows, "business_id string, user_id_1 string, user_id_2 string, stars_1 double, "
                                     "stars_2 double")
    out = pearson.pearson(df, "user_id_1", "user_id_2", floor, positive_only=False)
    assert (out.count() == 1) == kept


def test_dense_index_with_shared_prefixes_over_several_ranges(spark):
    ids = [f"user_{k:06d}" for k in range(0, 3000, 7)] + ["user_", "user_0", "v"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    got = {r.id: r.idx for r in global_rank(df, ["id"], n_ranges=4).collect()}
    expected = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert got == {i: k for k, i in enumerate(expected)}


def test_pair_exactly_at_a_threshold_that_rounds_up(spark):
    # 0.55 * 100 is a little over 55 in binary; sizes 55 and 100 with 55 common raters have Jaccard 0.55.
    rows = [(f"u{k:03d}", "large", 3.0) for k in range(100)] + [(f"u{k:03d}", "small", 3.0) for k in range(55)]
    clean = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    from corate.operators.jaccard import exact_jaccard_pairs
    assert [r.similarity for r in exact_jaccard_pairs(clean, 0.55).collect()] == [0.55]


def test_neighbours_with_nearly_equal_weights_rank_by_weight(spark):
    rows = spark.createDataFrame([("u", "i", "a", 0.5), ("u", "i", "b", 0.5 + 1e-10)],
                                 "user_id string, business_id string, neighbor_id string, similarity double")
    first = predict.rank_neighbors(rows, 1, strongest=True).collect()
    assert [r.neighbor_id for r in first] == ["b"]
