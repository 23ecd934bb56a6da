"""Prefix trie of conversations: every distinct beginning is a node, with how many conversations share it.

Conversations that begin alike can share the work done on their common turns; the trie says how much that saves.
A beginning is known by a 128-bit digest that depends on its turns and their order.  Most beginnings belong to one
conversation, so a count-min sketch of all digests screens them first: an estimate of one proves that a beginning isn't
shared.  Such tails of conversations become nodes where they are; only beginnings that may be shared are shuffled and
counted exactly.  The sketch has a fixed largest size.  When it is full, more beginnings are shuffled, but none is missed.

A conversation of any length is dealt over several tasks, which pass on its digest.  Turns go by ``turn``, null first;
ties are broken by role and text in an arbitrary but fixed order.  Null roles and texts count as empty, repeated turns
count each time, turns without a conv_id belong to no conversation, and other columns are ignored.  Without
conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.text import mix
from corate.session import stage

_BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], dtype=np.uint64)
# Counters of each of the sketch's two rows, at least and at most, as powers of two; a block is sent at once.
SKETCH_BITS, BLOCK_BITS = (16, 25), 16
CHAINED = "part int, conv_id bigint, depth bigint, a bigint, before_a bigint, b bigint, before_b bigint, chars bigint, last boolean"
SCREENED = "conv_id bigint, depth bigint, a bigint, b bigint, before_a bigint, before_b bigint, chars bigint, last boolean, shared boolean, parent_shared boolean"


def _power(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2^64."""
    found, square, left = np.ones(len(exponents), dtype=np.uint64), np.array([base]), exponents.astype(np.uint64)
    while left.any():
        found[left & np.uint64(1) == 1] *= square
        square, left = square * square, left >> np.uint64(1)
    return found


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and digests of each beginning, within the turns of this task; the digest of the one before; whether it is the last.

    The digest of k turns is the sum of their hashes, each times a power of the base by its place, so the digests of
    two stretches add up to that of both.
    """
    part, conv, depth, sums = TaskContext.get().partitionId(), None, 0, np.zeros(2, dtype=np.uint64)
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        convs = batch.column(0).to_numpy()
        new = np.append(convs[0] != conv, convs[1:] != convs[:-1])
        place = np.arange(len(convs))
        start = np.maximum.accumulate(np.where(new, place, 0))
        goes_on = start == 0 if not new[0] else np.zeros(len(convs), dtype=bool)
        at = place - start + np.where(goes_on, depth, 0)
        columns = {"part": np.full(len(convs), part, np.int32), "conv_id": convs, "depth": at + 1}
        for k, name in enumerate("ab"):
            terms = mix(batch.column(1 + k).to_numpy().view(np.uint64)) * _power(_BASES[k], at)
            run = np.append(np.uint64(0), np.cumsum(terms))
            so_far = run[1:] - run[start] + np.where(goes_on, sums[k], np.uint64(0))
            columns[name], columns[f"before_{name}"] = so_far.view(np.int64), (so_far - terms).view(np.int64)
            sums[k] = so_far[-1]
        columns["chars"] = batch.column(3).to_numpy()
        conv, depth = convs[-1], int(at[-1]) + 1
        if held:
            columns = {k: np.append(held[k], v) for k, v in columns.items()}
        last = columns["conv_id"][1:] != columns["conv_id"][:-1]
        yield pa.RecordBatch.from_pydict({k: v[:-1] for k, v in columns.items()} | {"last": last})
        held = {k: v[-1:] for k, v in columns.items()}
    if held:
        yield pa.RecordBatch.from_pydict(held | {"last": np.array([True])})


def _join_parts(chained: DataFrame):
    """A function that completes the batches of ``chained`` where a conversation began in an earlier task.

    What it needs is gathered here: two digests a task.
    """
    edge = F.struct("conv_id", "depth", "a", "b")
    parts = chained.where("last").groupBy("part").agg(F.min(edge).alias("first"), F.max(edge).alias("final")).collect()
    earlier: dict[int, tuple[int, int, np.ndarray]] = {}
    unfinished: set[tuple[int, int]] = set()
    running = None
    for row in sorted(parts, key=lambda r: r.part):
        first, final = ((e.conv_id, e.depth, np.array([e.a, e.b], np.int64).view(np.uint64)) for e in (row.first, row.final))
        if running and running[0][0] == first[0]:
            (conv, depth, sums), before = running
            earlier[row.part] = running[0]
            unfinished.add((before, conv))
            first = (conv, depth + first[1], sums + np.append(*(_power(b, np.array([depth])) for b in _BASES)) * first[2])
        running = (first if final[0] == first[0] else final, row.part)

    def complete(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        columns = {n: c.to_numpy(zero_copy_only=False).copy() for n, c in zip(batch.schema.names, batch.columns)}
        for part in np.unique(columns["part"]).tolist():
            own = columns["part"] == part
            for conv in [c for p, c in unfinished if p == part]:
                columns["last"][own & (columns["conv_id"] == conv)] = False
            if part in earlier:
                conv, depth, sums = earlier[part]
                own = np.flatnonzero(own & (columns["conv_id"] == conv))
                for k, name in enumerate("ab"):
                    shift = _power(_BASES[k], np.array([depth]))
                    for column in (columns[name], columns[f"before_{name}"]):
                        column[own] = (sums[k] + shift * column[own].view(np.uint64)).view(np.int64)
                columns["depth"][own] += depth
        return columns

    return complete


def _counters(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """The counter of each digest in either row of the sketch."""
    rows = [(mix(x.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64) for x in (a, b)]
    return np.stack([rows[0], rows[1] + (1 << bits)])


def sketch(spark: SparkSession, chained: DataFrame, complete, bits: int) -> np.ndarray:
    """For every counter of a count-min sketch of the digests whether it is two or more, as packed bits.

    Counters stop at two.  Tasks send blocks of counters as two rows of bits, for one and for two, and these are added up
    block by block.
    """
    width = min(1 << BLOCK_BITS, 2 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(2 << bits, dtype=bool), np.zeros(2 << bits, dtype=bool)
        for batch in batches:
            columns = complete(batch)
            at, times = np.unique(_counters(columns["a"], columns["b"], bits), return_counts=True)
            twice[at] |= once[at] | (times > 1)
            once[at] = True
        for block in np.flatnonzero(once.reshape(-1, width).any(axis=1)).tolist():
            one, two = (np.packbits(x[block * width:(block + 1) * width]).tobytes() for x in (once, twice))
            yield pa.RecordBatch.from_pydict({"block": [block], "once": [one], "twice": [two]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, once, twice = None, None, None
        for row in (r for batch in batches for r in batch.to_pylist()):
            one, two = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
            if row["block"] == block:
                once, twice = once | one, twice | two | once & one
                continue
            if block is not None:
                yield pa.RecordBatch.from_pydict({"block": [block], "twice": [twice.tobytes()]})
            block, once, twice = row["block"], one, two
        if block is not None:
            yield pa.RecordBatch.from_pydict({"block": [block], "twice": [twice.tobytes()]})

    blocks = chained.mapInArrow(count, "block bigint, once binary, twice binary").repartition("block").sortWithinPartitions("block")
    flags = np.zeros((2 << bits) // 8, dtype=np.uint8)
    for row in blocks.mapInArrow(add, "block bigint, twice binary").toLocalIterator():
        flags[row.block * width // 8:(row.block + 1) * width // 8] = np.frombuffer(row.twice, np.uint8)
    return flags


def _screened(spark: SparkSession, turns: DataFrame, most_bits: int) -> DataFrame:
    """Every beginning of every conversation, and whether it and the one before it may be shared; a written table."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), *(F.xxhash64(F.lit(k), role, text).alias(n) for k, n in enumerate("ab")),
        F.length(text).cast("bigint").alias("chars"), "turn")
    dealt = hashed.repartitionByRange("conv_id", "turn", "a").sortWithinPartitions("conv_id", "turn", "a", "b")
    chained = stage(spark, dealt.mapInArrow(_chain, CHAINED), "beginnings")
    complete = _join_parts(chained)
    bits = int(np.clip((4 * chained.count()).bit_length(), SKETCH_BITS[0], most_bits))
    flags = spark.sparkContext.broadcast(sketch(spark, chained, complete, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            at = _counters(a, b, bits)
            return ((flags.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)

        for batch in batches:
            columns = complete(batch)
            parent = (columns["depth"] == 1) | often(columns["before_a"], columns["before_b"])
            columns |= {"parent_shared": parent, "shared": parent & often(columns["a"], columns["b"])}
            yield pa.RecordBatch.from_pydict({k: columns[k] for k in (c.split()[0] for c in SCREENED.split(", "))})

    return stage(spark, chained.mapInArrow(screen, SCREENED).select(
        "conv_id", "depth", F.struct("a", "b").alias("node"), F.when(F.col("depth") > 1, F.struct(
            F.col("before_a").alias("a"), F.col("before_b").alias("b"))).alias("parent"),
        "chars", "last", "shared", "parent_shared"), "screened")


def subtree_sums(spark: SparkSession, tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the values summed over its subtree, for rows of ``node``, ``parent`` (null at the top) and values.

    Every round doubles how far below a node its sums reach, so their number is the logarithm of the depth.
    """
    reach = stage(spark, tree.select("node", F.col("parent").alias("above"), *values), "subtrees")
    while not (linked := reach.where("above IS NOT NULL")).isEmpty():
        below = linked.groupBy(F.col("above").alias("node")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
        further = reach.select(F.col("node").alias("above"), F.col("above").alias("next"))
        reach = stage(spark, reach.join(stage(spark, below, "below"), "node", "left").join(further, "above", "left").select(
            "node", F.col("next").alias("above"), *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values)), "subtrees")
    return reach.drop("above")


@dataclass
class PrefixTrie:
    """``nodes``: one row per node.  A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``.

    ``n_ends`` conversations end at a node, ``first_end`` is the smallest of them, and ``saved_chars`` are those of last turns
    that sharing saves within its subtree.  ``ends`` lists the conversations (``member``) of nodes at which two or more end.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame, most_bits: int = SKETCH_BITS[1]) -> PrefixTrie:
    """The trie of ``turns`` (conv_id, turn, role, text); ``conversations`` lists all ids, also those without turns."""
    begun = _screened(spark, turns, most_bits)
    groups = stage(spark, begun.where("shared").groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "chars")), F.count(F.lit(1)).alias("n_convs"),
        F.count_if("last").alias("n_ends"), F.min(F.when(F.col("last"), F.col("conv_id"))).alias("first_end")), "groups")
    shared = groups.where("n_convs > 1")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    # Nodes of one conversation; the first of each tail hangs on a shared node or the root.
    alone = begun.where("NOT shared").select("conv_id", "depth", "parent", "last", "parent_shared").unionByName(
        groups.where("n_convs = 1").select("conv_id", "depth", "parent", (F.col("n_ends") > 0).alias("last"), F.lit(True).alias("parent_shared")))
    tops = stage(spark, alone.where("parent_shared").join(names, "parent", "left"), "tail_tops")
    hangs = (F.col("depth") == 1) | F.col("parent_conv_id").isNotNull()

    children = shared.select("parent", F.lit(0).alias("tail")).unionByName(tops.where(hangs).select("parent", F.lit(1).alias("tail")))
    children = stage(spark, children.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"), F.sum("tail").alias("tails")), "children")
    own = shared.join(children.withColumnRenamed("parent", "node"), "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = stage(spark, own.withColumns({
        "n_leaves": F.coalesce("tails", F.lit(0)) + (F.col("n_children") == 0).cast("bigint"),
        "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}), "shared_nodes")
    sums = subtree_sums(spark, own, ["n_leaves", "saved_chars"])
    inner = stage(spark, own.drop("n_leaves", "saved_chars").join(sums, "node").join(names, "parent", "left"), "inner_nodes")

    everyone = stage(spark, conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).unionByName(
        begun.where("last").select("conv_id")).where("conv_id IS NOT NULL").distinct(), "conversations")
    turnless = everyone.join(begun.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    n_convs, first = everyone.agg(F.count(F.lit(1)), F.min("conv_id")).first()
    n_ends, first_end = turnless.agg(F.count(F.lit(1)), F.min("conv_id")).first()
    top = children.where("parent IS NULL").agg(F.sum("n_children"), F.sum("tails")).first()
    below = inner.where("depth = 1").agg(F.sum("n_leaves"), F.sum("saved_chars")).first()
    root = (first, 0, None, n_convs, top[0] or 0, (top[1] or 0) + (below[0] or 0) or 1, below[1] or 0, n_ends, first_end)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "n_ends", "first_end"]
    root_row = spark.createDataFrame([root] if n_convs else [], ", ".join(f"{c} bigint" for c in columns))

    below_root = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.coalesce("parent_conv_id", "conv_id"))
    ended = F.col("last").cast("bigint")
    tail = lambda rows, parent: rows.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).alias("n_convs"), (1 - ended).alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_chars"), ended.alias("n_ends"), F.when(F.col("last"), F.col("conv_id")).alias("first_end"))
    nodes = inner.withColumn("parent_conv_id", below_root).select(columns).unionByName(tail(tops, below_root)).unionByName(
        tail(alone.where("NOT parent_shared"), F.col("conv_id"))).unionByName(root_row)

    several = shared.where("n_ends > 1").select("node", F.col("conv_id").alias("name"))
    ends = begun.where("shared AND last").select("node", "depth", F.col("conv_id").alias("member")).join(several, "node").select(
        F.col("name").alias("conv_id"), "depth", "member")
    if n_ends > 1:
        ends = ends.unionByName(turnless.select(F.lit(first).alias("conv_id"), F.lit(0).alias("depth"), F.col("conv_id").alias("member")))
    return PrefixTrie(nodes, ends)


def _join_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        convs, depths, members = (c.to_numpy() for c in batch.columns)
        edges = [0, *(np.flatnonzero((convs[1:] != convs[:-1]) | (depths[1:] != depths[:-1])) + 1).tolist(), len(convs)]
        spans = [(a, b) for a, b in zip(edges, edges[1:]) if b > a]
        yield pa.RecordBatch.from_pydict({
            "conv_id": convs[[a for a, _ in spans]], "depth": depths[[a for a, _ in spans]], "first": members[[a for a, _ in spans]],
            "members": pa.array([",".join(map(str, members[a:b].tolist())) for a, b in spans], pa.string())})


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [digest.hexdigest()]})
    for conv, depth, _, members in (r.values() for batch in batches for r in batch.to_pylist()):
        if (conv, depth) == node:
            digest.update(b"," + members.encode())
            continue
        if node:
            yield row()
        node, digest = (conv, depth), hashlib.sha256(members.encode())
    if node:
        yield row()


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per node (conv_id, depth) the SHA-256 of its members in ascending order, joined by commas.

    Ids are joined where ranges of them lie; the task that hashes a node reads these strings one after the other.
    """
    order = ["conv_id", "depth", "member"]
    joined = ends.select(*(F.col(c).cast("bigint").alias(c) for c in order)).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _join_members, "conv_id bigint, depth bigint, first bigint, members string")
    return joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first").mapInArrow(
        _hash_members, "conv_id bigint, depth bigint, ends_sha256 string")
