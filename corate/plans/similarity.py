"""Similar-business jobs: MinHash signatures, banding, candidates and exact Jaccard.

The fixed-triple jobs (minhash_signatures ... size_ratio_filter, lsh_recall_vs_exact)
reproduce the classic 20-hash, 10 x 2 setting value for value.  ``similar_items``
uses the seeded universal family, which needs no global user ranking and makes
far fewer spurious candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.hashing import FIXED_TRIPLES
from corate.operators import jaccard, minhash
from corate.operators.ids import global_rank
from corate.operators.matrix import item_user_sets as _item_user_sets
from corate.plans.inputs import clean_cte, clean_train
from corate.session import stage

THRESHOLD = 0.5
PAIR_KEY = ["business_id_1", "business_id_2"]


def _fixed_signatures(spark: SparkSession, tables_dir: str):
    clean = clean_train(spark, tables_dir, staged=True)
    return clean, minhash.signatures_fixed(clean)


def _fixed_candidates(spark: SparkSession, tables_dir: str):
    clean, sigs = _fixed_signatures(spark, tables_dir)
    return clean, sigs, minhash.banded_candidates(sigs, 10, 2)


def item_user_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's sorted distinct raters (the characteristic matrix)."""
    return _item_user_sets(clean_train(spark, tables_dir))


def minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-value signature of every business under the fixed triples."""
    return _fixed_signatures(spark, tables_dir)[1]


def lsh_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten bands of two consecutive signature values per business."""
    return minhash.bands(_fixed_signatures(spark, tables_dir)[1], 10, 2)


def lsh_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band keys shared by two or more businesses, with their size."""
    return minhash.buckets(minhash.bands(_fixed_signatures(spark, tables_dir)[1], 10, 2))


def lsh_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct business pairs sharing a bucket in some band."""
    return _fixed_candidates(spark, tables_dir)[2]


def jaccard_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Jaccard of every candidate pair, no threshold."""
    clean, _, cands = _fixed_candidates(spark, tables_dir)
    return jaccard.verify_candidates(cands, clean).select(*PAIR_KEY, "similarity")


def filter_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose exact Jaccard reaches 0.5, inclusive.

    Similar pairs are few and candidates many, so the exact pairs are found first and tested for an equal band.
    """
    clean, sigs = _fixed_signatures(spark, tables_dir)
    similar = jaccard.exact_jaccard_pairs(clean, THRESHOLD)
    return minhash.with_equal_band(similar, sigs, 10, 2).select(*PAIR_KEY, "similarity")


def signature_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature-only scores of each candidate pair."""
    _, sigs, cands = _fixed_candidates(spark, tables_dir)
    return minhash.signature_similarity(cands, sigs)


def size_ratio_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose smaller rater set is at least half the larger."""
    clean, _, cands = _fixed_candidates(spark, tables_dir)
    return jaccard.size_ratio_filter(jaccard.with_sizes(cands, clean), THRESHOLD).select(*PAIR_KEY, "n_1", "n_2")


def exact_jaccard_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business pair with rater-set Jaccard >= 0.5, by an exact prefix-filtered join."""
    return jaccard.exact_jaccard_pairs(clean_train(spark, tables_dir, staged=True), THRESHOLD)


def sorted_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact similar pairs in byte order of (business_id_1, business_id_2) with their position.

    Positions come from ranks within sampled key ranges shifted by the running
    count of earlier ranges, so no window runs on a single partition.
    """
    pairs = exact_jaccard_pairs(spark, tables_dir).select(*PAIR_KEY, "similarity")
    return global_rank(pairs, PAIR_KEY, rank_col="position", start=1).orderBy("position")


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate Jaccard self-join: 20 universal hashes in 10 bands of 2, verified exactly."""
    clean = clean_train(spark, tables_dir, staged=True)
    return similar_items_banded(clean, 10, 2)


def similar_items_14_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same self-join with 28 hashes in 14 bands of 2."""
    clean = clean_train(spark, tables_dir, staged=True)
    return similar_items_banded(clean, 14, 2)


def similar_items_banded(clean: DataFrame, n_bands: int, rows: int, threshold: float = THRESHOLD,
                         seed: int = 17) -> DataFrame:
    sigs = minhash.signatures_universal(clean, n_bands * rows, seed)
    cands = minhash.banded_candidates(sigs, n_bands, rows)
    return jaccard.similar_pairs(cands, clean, threshold).select(*PAIR_KEY, "similarity")


def lsh_recall_vs_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates made by the fixed-triple banding and the share of exact pairs among them."""
    clean, _, cands = _fixed_candidates(spark, tables_dir)
    truth = jaccard.exact_jaccard_pairs(clean, THRESHOLD).select(*PAIR_KEY)
    return recall_summary(cands, truth)


def recall_summary(cands: DataFrame, truth: DataFrame) -> DataFrame:
    tagged = (cands.withColumn("_cand", F.lit(True))
              .join(truth.withColumn("_true", F.lit(True)), PAIR_KEY, "full_outer"))
    return tagged.agg(
        F.count_if(F.col("_cand").isNotNull()).cast("long").alias("n_candidates"),
        F.count_if(F.col("_true").isNotNull()).cast("long").alias("n_true"),
        F.count_if(F.col("_cand").isNotNull() & F.col("_true").isNotNull()).cast("long").alias("n_found"),
    ).withColumn("recall", F.try_divide(F.col("n_found"), F.col("n_true")).cast("double"))


def lsh_band_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate counts and recall of banding under several (bands, rows) settings.

    Each setting uses the universal family with bands x rows hashes; recall is
    measured against the exact pairs, and the theoretical candidate probability
    of a pair at the threshold is reported beside it.  The first hashes of the
    family are the same however many are asked for, so one set of signatures
    serves all settings.
    """
    clean = clean_train(spark, tables_dir, staged=True)
    truth = stage(spark, jaccard.exact_jaccard_pairs(clean, THRESHOLD).select(*PAIR_KEY), "similar_pairs")
    settings = [(10, 2), (14, 2), (5, 4), (20, 1), (7, 3)]
    sigs = stage(spark, minhash.signatures_universal(clean, max(n_bands * rows for n_bands, rows in settings)), "signatures")
    parts = []
    for n_bands, rows in settings:
        cands = minhash.banded_candidates(sigs, n_bands, rows)
        parts.append(recall_summary(cands, truth).select(
            F.lit(n_bands).alias("bands"), F.lit(rows).alias("rows"), "n_candidates", "n_true", "n_found", "recall",
            F.lit(minhash.candidate_recall_probability(THRESHOLD, n_bands, rows)).alias("p_candidate_at_threshold")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the fixed-triple pipeline and the exact pairs.
_TRIPLES_SQL = ", ".join(f"({k}, {a}, {b}, {p})" for k, (a, b, p) in enumerate(FIXED_TRIPLES))

SIGNATURES_SQL = "WITH " + clean_cte("train", "train_ratings") + f""",
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x, count(*) OVER () AS m
          FROM (SELECT DISTINCT user_id FROM train) u),
triples(k, a, b, p) AS (VALUES {_TRIPLES_SQL}),
mins AS (SELECT t.business_id, k, min(((a * x + b) % p) % m) AS h
         FROM train t JOIN users USING (user_id) CROSS JOIN triples GROUP BY t.business_id, k),
sigs AS (SELECT business_id, list(h ORDER BY k) AS signature FROM mins GROUP BY business_id),
bands AS (SELECT business_id, CAST(t AS INTEGER) AS band, [signature[2 * t + 1], signature[2 * t + 2]] AS band_key
          FROM sigs, range(10) r(t)),
cands AS (SELECT DISTINCT a.business_id AS business_id_1, b.business_id AS business_id_2
          FROM bands a JOIN bands b ON a.band = b.band AND a.band_key = b.band_key
          WHERE a.business_id < b.business_id),
sizes AS (SELECT business_id, count(*) AS n FROM train GROUP BY business_id),
common AS (SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS k
           FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2),
verified AS (SELECT c.business_id_1, c.business_id_2, s1.n AS n_1, s2.n AS n_2, coalesce(k, 0) AS n_common,
                    coalesce(k, 0) / (s1.n + s2.n - coalesce(k, 0)) AS similarity
             FROM cands c JOIN sizes s1 ON s1.business_id = c.business_id_1
             JOIN sizes s2 ON s2.business_id = c.business_id_2
             LEFT JOIN common USING (business_id_1, business_id_2))
"""

MINHASH_SIGNATURES_SQL = SIGNATURES_SQL + "SELECT business_id, signature FROM sigs"
LSH_BANDS_SQL = SIGNATURES_SQL + "SELECT business_id, band, band_key FROM bands"
LSH_BUCKETS_SQL = SIGNATURES_SQL + "SELECT band, band_key, count(*) AS size FROM bands GROUP BY 1, 2 HAVING count(*) >= 2"
LSH_CANDIDATES_SQL = SIGNATURES_SQL + "SELECT business_id_1, business_id_2 FROM cands"
JACCARD_VERIFY_SQL = SIGNATURES_SQL + "SELECT business_id_1, business_id_2, similarity FROM verified"
FILTER_SIMILARITY_SQL = JACCARD_VERIFY_SQL + " WHERE similarity >= 0.5"
SIZE_RATIO_FILTER_SQL = SIGNATURES_SQL + (
    "SELECT business_id_1, business_id_2, n_1, n_2 FROM verified WHERE least(n_1, n_2) >= 0.5 * greatest(n_1, n_2)")
SIGNATURE_SIMILARITY_SQL = SIGNATURES_SQL + """
SELECT c.business_id_1, c.business_id_2,
       len(list_intersect(list_distinct(s1.signature), list_distinct(s2.signature)))
         / len(list_distinct(list_concat(s1.signature, s2.signature))) AS set_score,
       (SELECT count(*) FROM range(20) r(i) WHERE s1.signature[i + 1] = s2.signature[i + 1]) / 20 AS positional
FROM cands c JOIN sigs s1 ON s1.business_id = c.business_id_1 JOIN sigs s2 ON s2.business_id = c.business_id_2
"""

EXACT_PAIRS_CTE = """
sizes AS (SELECT business_id, count(*) AS n FROM train GROUP BY business_id),
common AS (SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS k
           FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2),
exact AS (SELECT business_id_1, business_id_2, k / (s1.n + s2.n - k) AS similarity, k AS n_common
          FROM common JOIN sizes s1 ON s1.business_id = business_id_1 JOIN sizes s2 ON s2.business_id = business_id_2
          WHERE k / (s1.n + s2.n - k) >= 0.5)
"""

EXACT_JACCARD_PAIRS_SQL = "WITH " + clean_cte("train", "train_ratings") + "," + EXACT_PAIRS_CTE + \
    "SELECT business_id_1, business_id_2, similarity, n_common FROM exact"

SORTED_SIMILAR_PAIRS_SQL = "WITH " + clean_cte("train", "train_ratings") + "," + EXACT_PAIRS_CTE + """
SELECT business_id_1, business_id_2, similarity,
       row_number() OVER (ORDER BY business_id_1, business_id_2) AS position FROM exact"""

LSH_RECALL_VS_EXACT_SQL = SIGNATURES_SQL + """,
exact AS (SELECT business_id_1, business_id_2 FROM common
          JOIN sizes s1 ON s1.business_id = business_id_1 JOIN sizes s2 ON s2.business_id = business_id_2
          WHERE k / (s1.n + s2.n - k) >= 0.5)
SELECT (SELECT count(*) FROM cands) AS n_candidates, (SELECT count(*) FROM exact) AS n_true,
       (SELECT count(*) FROM exact JOIN cands USING (business_id_1, business_id_2)) AS n_found,
       CAST((SELECT count(*) FROM exact JOIN cands USING (business_id_1, business_id_2)) AS DOUBLE)
         / nullif((SELECT count(*) FROM exact), 0) AS recall
"""

ITEM_USER_SETS_SQL = "WITH " + clean_cte("train", "train_ratings") + """
SELECT business_id, list(user_id ORDER BY user_id) AS users, count(*) AS n_users FROM train GROUP BY business_id"""

