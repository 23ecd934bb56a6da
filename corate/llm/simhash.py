"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits are linked.

The comparison is exact.  Fingerprints within r bits of each other agree in at least two of r + 2 blocks of
bits, so each distinct fingerprint is dealt to one group per pair of blocks, and every group is compared in full, tile
by tile, with exclusive-or and bit counts.  Inside a group the fingerprints are ordered by population count, and
tile pairs whose counts differ by more than r are skipped.  A group too large for one task is split, and its parts
meet pairwise in tasks of their own.  A tile reports a link from each fingerprint to the first of its set rather
than all pairs, so a thousand near copies give a thousand links.

Exact copies share a fingerprint and are compared once.  Null and empty texts have fingerprint zero and are
linked like any other; repeated rows fall into one component; a null id never names a component unless all its
ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.graph import connected_components
from corate.session import stage

BITS = 64
HASH_SEED = 42
TILE = 1024
# Distinct fingerprints compared by one task; a larger group is split into parts of about this size.
GROUP_ROWS = 20_000


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()  # on bytes: A to Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[size:])])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(bits)).tobytes(), "big")


def fingerprint(text: str | Column, shingle: int) -> Column:
    """SimHash over word shingles as a signed 64-bit column."""

    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        values = (fingerprint_of((t.as_py() or "").encode(), shingle) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return column(text)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of a[i] and b[i]; parent holds the first member of every element's set."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def near_sets(prints: np.ndarray, distance: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first of its set) that join all of these fingerprints within the distance."""
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    ones = np.bitwise_count(prints).astype(np.int64)
    parent = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        left = prints[i:i + tile, None]
        for j in range(i, len(prints), tile):
            if ones[j] - ones[i + len(left) - 1] > distance:
                break
            a, b = np.nonzero(np.bitwise_count(left ^ prints[None, j:j + tile]) <= distance)
            apart = a + i < b + j
            parent = _merge(parent, a[apart] + i, b[apart] + j)
    moved = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[moved], prints[parent[moved]]


def _compare_groups(distance: int):
    """Compares each group of a partition that is sorted by group; holds one group and one batch at a time."""

    def links(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(groups)) + 1
        found = [near_sets(part, distance) for part in np.split(prints, edges) if len(part) > 1]
        columns = [np.concatenate([np.zeros(0, np.uint64), *(f[k] for f in found)]).view(np.int64) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield links(groups[:whole], prints[:whole])
                groups, prints = groups[whole:], prints[whole:]
        yield links(groups, prints)

    return compare


def near_links(prints: DataFrame, distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the distance, directly or through others."""
    n = distance + 2
    edges = [BITS * k // n for k in range(n + 1)]
    value = lambda low, high: F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
    blocks = [(F.lit(k), value(low, high)) for k, (low, high) in enumerate(zip(edges, edges[1:]))]
    keys = [F.xxhash64(*a, *b) for a, b in combinations(blocks, 2)]
    dealt = prints.select(F.explode(F.array(*keys)).alias("block"), "fingerprint")
    large = dealt.groupBy("block").count().where(F.col("count") > group_rows).select(
        "block", F.ceil(F.col("count") / group_rows).alias("parts"))
    own = F.pmod(F.xxhash64(F.lit("part"), "fingerprint"), "parts")
    pairs = dealt.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "block", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    groups = pairs.select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                          "fingerprint")
    return groups.repartition("task").sortWithinPartitions("task").mapInArrow(
        _compare_groups(distance), "a bigint, b bigint")


def near_duplicates(spark: SparkSession, marked: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest doc_id reachable over links, per distinct fingerprint.

    ``marked`` has doc_id and fingerprint and should be a written table, as it is read twice.
    """
    prints = stage(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(spark, near_links(prints.select("fingerprint"), distance))
    placed = stage(spark, prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "components")
    names = stage(spark, placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "component_names")
    return stage(spark, placed.join(names, "root").select("fingerprint", "root", "component_id"), "near_duplicates")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The documents without their near copies: of each component the row with the smallest doc_id stays.

    All columns are kept.  Repeated rows count as copies; a row without an id stays only if no copy has one.
    """
    # Two rows with the same pair of keys have the same id and text.
    keys = {"id_key": F.coalesce("doc_id", F.lit(0)), "text_key": F.xxhash64("doc_id", "text")}
    marked = stage(spark, docs.select("doc_id", *(v.alias(k) for k, v in keys.items()),
                                      fingerprint("text", shingle).alias("fingerprint")), "marked")
    near = near_duplicates(spark, marked, distance).select("fingerprint", "root")
    chosen = marked.join(near, "fingerprint").groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), *keys)).alias("first")).select("first.id_key", "first.text_key")
    rows = docs.select(F.struct("*").alias("row"), *(v.alias(k) for k, v in keys.items()))
    return rows.join(stage(spark, chosen, "chosen"), list(keys), "left_semi").dropDuplicates(list(keys)).select("row.*")
