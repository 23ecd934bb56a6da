"""Scores texts under an n-gram model that is learned from the corpus itself.

The model is a weighted backoff automaton.  Every n-gram seen in training that can be continued is a state; a seen
continuation is an arc with its smoothed log-probability, and each state has a failure arc to the state of its
longest proper suffix, which carries the weight left for unseen continuations.  A text is scored in one traversal
from left to right that carries the current state.

Counts come from all training texts and no n-gram is dropped, so the model grows with the corpus and fits no single
machine.  Texts are therefore handled in chunks: a chunk sends each distinct n-gram once, with its count in the
chunk, to the task that owns the n-gram's hash; the task adds the counts up and answers the chunk, which then holds
just the part of the automaton that its own texts can reach.  A word that fills a third of the corpus costs
one row entry a chunk.

Words are split at ASCII white space after A to Z are lower-cased, and each text ends with one end token.  A null or
empty text is that end token alone.  A null id counts as training.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.text import SPACE, Texts, mix
from corate.session import stage

END_HASH = np.uint64(1)
CHUNK_TOKENS = 2_000_000
STEP = np.uint64(0xD1342543DE82EF95)


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Whole numbers as compressed byte planes; ascending ones as their differences."""
    values = values.astype(np.uint64)
    values = np.diff(values, prepend=np.uint64(0)) if ascending else values
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(8, n).T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if ascending else values


@dataclass
class Level:
    """The distinct n-grams of one length in a chunk, as (n-gram without its last word, last word)."""

    prefix: np.ndarray
    word: np.ndarray
    suffix: np.ndarray  # the n-gram without its first word, one level down
    hashes: np.ndarray
    at: np.ndarray  # the n-gram that ends at each token; -1 where the text is too short for one

    def by_hash(self) -> np.ndarray:
        return np.argsort(self.hashes)


def levels(tokens: np.ndarray, hashes: np.ndarray, place: np.ndarray, order: int) -> list[Level]:
    """n-grams up to the order; ``place`` is each token's position in its text, where 0 is the end token before it."""
    zero = np.zeros(len(hashes), dtype=np.int64)
    found = [Level(zero, np.arange(len(hashes)), zero, hashes, np.where(place > 0, tokens, -1))]
    ending = tokens
    for n in range(2, order + 1):
        last = np.flatnonzero(place >= n - 1)
        keys, first, which = np.unique(ending[last - 1] * len(hashes) + tokens[last], return_index=True,
                                       return_inverse=True)
        prefix, word = np.divmod(keys, len(hashes))
        at = np.full(len(tokens), -1)
        at[last] = which
        found.append(Level(prefix, word, ending[last[first]],
                           mix(found[-1].hashes[prefix] * STEP + hashes[word] + np.uint64(n)), at))
        ending = at
    return found


def _places(lengths: np.ndarray) -> np.ndarray:
    starts = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(starts, lengths)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of packed texts: ids, training flags, token counts and tokens numbered within the chunk."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple] = []

    def packed() -> pa.RecordBatch:
        nonlocal number
        ids, train, lengths, words = (pa.concat_arrays([h[0] for h in held]), *(
            np.concatenate([h[k] for h in held]) for k in (1, 2, 3)))
        vocabulary, tokens = np.unique(words, return_inverse=True)
        number += 1
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([number]), "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "train": [pack(train)], "lengths": [pack(lengths)], "vocabulary": [pack(vocabulary, True)],
            "tokens": [pack(tokens)]})

    for batch in batches:
        ids = batch.column(0).cast(pa.int64())
        train, done = batch.column(2).fill_null(True).to_numpy(zero_copy_only=False), 0
        for part in Texts.of(batch.column(1)).slices():
            part = part.lowered()
            starts, ends = part.pieces(SPACE)
            counts = np.bincount(part.owner(starts), minlength=len(part))
            closes = np.cumsum(counts + 2)
            words = np.full(len(starts) + 2 * len(part), END_HASH)
            inner = np.ones(len(words), dtype=bool)
            inner[closes - 1] = inner[closes - counts - 2] = False
            words[inner] = part.hashes(starts, ends)
            held.append((ids[done:done + len(part)], train[done:done + len(part)], counts + 2, words))
            done += len(part)
            if sum(len(h[3]) for h in held) >= CHUNK_TOKENS:
                yield packed()
                held = []
    if held:
        yield packed()


def _read_chunk(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Level]]:
    lengths, tokens = unpack(row["lengths"]).astype(np.int64), unpack(row["tokens"]).astype(np.int64)
    place = _places(lengths)
    return lengths, tokens, place, levels(tokens, unpack(row["vocabulary"], True), place, order)


def _questions(order: int, owners: int):
    """Each chunk's distinct n-grams with their counts in its training texts, one row per owner."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            lengths, _, _, found = _read_chunk(row, order)
            train = np.repeat(unpack(row["train"]).astype(bool), lengths)
            for n, level in enumerate(found, 1):
                counts = np.bincount(level.at[train & (level.at >= 0)], minlength=len(level.hashes))
                by_hash = level.by_hash()
                hashes = level.hashes[by_hash]
                owner = ((hashes >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
                edges = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
                for k in np.flatnonzero(np.diff(edges)):
                    own = slice(edges[k], edges[k + 1])
                    yield pa.RecordBatch.from_pydict({
                        "n": pa.array([n], pa.int32()), "owner": pa.array([k], pa.int32()), "chunk": [row["chunk"]],
                        "hashes": [pack(hashes[own], True)], "counts": [pack(counts[by_hash][own])]})

    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """Adds the chunks' counts of the n-grams of one owner and answers each chunk in the order it asked."""
    hashes = [unpack(h, True) for h in asked["hashes"].to_pylist()]
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([unpack(c) for c in asked["counts"].to_pylist()])
    totals = np.bincount(which, counts).astype(np.int64)
    parts = np.split(totals[which], np.cumsum([len(h) for h in hashes])[:-1])
    once = [0] * (len(parts) - 1)
    return pa.table({"chunk": asked["chunk"], "n": asked["n"], "owner": asked["owner"],
                     "totals": pa.array([pack(p) for p in parts], pa.binary()),
                     "tokens": pa.array([int(totals.sum()), *once]),
                     "types": pa.array([int((totals > 0).sum()), *once])})


@dataclass
class Automaton:
    """States are numbered over all levels, 0 is the empty context; arcs are sorted by (state, word)."""

    words: int
    arcs: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    fail_weight: np.ndarray
    fail_target: np.ndarray
    unknown: float

    @classmethod
    def build(cls, found: list[Level], counts: list[np.ndarray], tokens: int, types: int, backoff: float) -> Automaton:
        """Each context passes ``backoff`` counts' worth of weight on to its suffix, so probabilities sum to one."""
        words, order = len(found[0].hashes), len(found)
        base = np.cumsum([1, *(len(level.hashes) for level in found)])
        chance = (counts[0] + 1) / (tokens + types + 1)
        arcs, weight, target, fail_weight, fail_target = [], [], [], [np.zeros(1)], [np.zeros(1, dtype=np.int64)]
        for k, (level, count) in enumerate(zip(found, counts)):
            if k:
                chance = (count + backoff * chance[level.suffix]) / (counts[k - 1][level.prefix] + backoff)
            seen = np.flatnonzero(count)
            state = base[k - 1] + level.prefix if k else level.prefix
            shorter = base[k - 1] + level.suffix if k else np.zeros(words, dtype=np.int64)
            arcs.append(state[seen] * words + level.word[seen])
            weight.append(np.log10(chance[seen]))
            target.append((base[k] + np.arange(len(count)) if k + 1 < order else shorter)[seen])
            fail_weight.append(np.log10(backoff / (count + backoff)))
            fail_target.append(shorter)
        return cls(words, *(np.concatenate(x) for x in (arcs, weight, target, fail_weight, fail_target)),
                   float(-np.log10(tokens + types + 1)))

    def score(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text; all texts of the chunk are traversed side by side, longest first."""
        by_length = np.argsort(-lengths, kind="stable")
        at = (np.cumsum(lengths) - lengths)[by_length]
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(1, lengths.max()), "right")
        total = np.zeros(len(lengths))
        state = self._follow(np.zeros(len(lengths), dtype=np.int64), tokens[at], np.zeros(len(lengths)))
        for t, n in enumerate(active, 1):
            state = self._follow(state[:n], tokens[at[:n] + t], total[:n])
        scores = np.empty(len(lengths))
        scores[by_length] = total
        return scores

    def _follow(self, state: np.ndarray, word: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The states after one more word each; adds the weights of the arcs taken to ``total``."""
        after, waiting = np.zeros(len(state), dtype=np.int64), np.arange(len(state))
        while len(waiting):
            keys = state * self.words + word
            arc = np.searchsorted(self.arcs, keys)
            found = arc < len(self.arcs)
            found[found] = self.arcs[arc[found]] == keys[found]
            total[waiting[found]] += self.weight[arc[found]]
            after[waiting[found]] = self.target[arc[found]]
            lost = ~found & (state == 0)
            total[waiting[lost]] += self.unknown
            failed = ~found & (state > 0)
            total[waiting[failed]] += self.fail_weight[state[failed]]
            waiting, state, word = waiting[failed], self.fail_target[state[failed]], word[failed]
        return after


def _scores(order: int, backoff: float, tokens_seen: int, types_seen: int):
    """Scores the texts of one chunk with the counts that answered it."""

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        lengths, tokens, place, found = _read_chunk(row, order)
        replies = sorted((r["n"], r["owner"], r["totals"]) for r in answers.to_pylist())
        counts = []
        for n, level in enumerate(found, 1):
            count = np.zeros(len(level.hashes))
            got = [unpack(t) for m, _, t in replies if m == n]
            count[level.by_hash()] = np.concatenate([np.zeros(0, np.uint64), *got])
            counts.append(count)
        model = Automaton.build(found, counts, tokens_seen, types_seen, backoff)
        text = np.repeat(np.arange(len(lengths)), lengths)[place > 0]
        count = counts[0][tokens[place > 0]]
        n = len(lengths)
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": pa.array(lengths - 1),
            "n_known": pa.array(np.bincount(text[count > 0], minlength=n)),
            "train_tokens": pa.array(np.full(n, tokens_seen)),
            "base_score": pa.array(np.bincount(text, np.log10(count + 1), minlength=n)
                                   + (lengths - 1) * model.unknown),
            "score": pa.array(model.score(tokens, lengths))})

    return score


def score_texts(spark: SparkSession, docs: DataFrame, train: Column, order: int = 2, backoff: float = 100.0) -> DataFrame:
    """Per text: tokens, tokens known from training, log10 probability under add-one unigrams and under the automaton.

    ``train`` flags the rows to learn from; all rows are scored.  ``order`` is the longest n-gram in words.
    """
    owners = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    chunks = stage(spark, docs.select(F.col("doc_id").cast("bigint"), "text", train.alias("train")).mapInArrow(
        _chunks, "chunk bigint, ids array<bigint>, train binary, lengths binary, vocabulary binary, tokens binary"), "texts")
    asked = chunks.mapInArrow(_questions(order, owners), "n int, owner int, chunk bigint, hashes binary, counts binary")
    answers = stage(spark, asked.groupBy("n", "owner").applyInArrow(
        _answers, "chunk bigint, n int, owner int, totals binary, tokens bigint, types bigint"), "ngram_counts")
    seen = answers.where("n = 1").agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scores(order, backoff, seen.tokens or 0, seen.types or 0),
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
