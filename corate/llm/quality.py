"""Quality of texts by a factorisation machine over words, structure and size.

A text's features are its hashed words, the levels of structural shares (capitals, digits, signs, punctuation, short
lines, word length) and its size.  Beside a weight, every feature has a short vector, and each pair of features adds
the product of their vectors, so that a trait can count differently in company: capitals in a heading-like text or in
a long one.  The sum over all pairs takes linear time, as half the difference between the squared sum and the sum
of squares of the vectors.

Only the text is used for a score.  A null or empty text has the size feature alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corate.llm.labelled import Rows, collect_rows, labelled_sample
from corate.llm.repetition import NEWLINE, SYMBOLS
from corate.llm.text import SPACE, Texts

WORD_BUCKETS = 1 << 14
LEVELS = 16
FACTORS = 8


def _table(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters)] = True
    return flags


KINDS = (_table(bytes(range(ord("A"), ord("Z") + 1))), _table(b"0123456789"), SYMBOLS, _table(b".,;:"), _table(b"!?"), NEWLINE, SPACE)
N_FEATURES = WORD_BUCKETS + (len(KINDS) + 1) * LEVELS


def features(column: pa.Array) -> Rows:
    """Words share a total square of one per text; each structural share and the size set one level to one."""
    owners, numbers, done = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 0
    for part in Texts.of(column).slices():
        lowered, n = part.lowered(), len(part)
        starts, ends = lowered.pieces(SPACE)
        bucket = (lowered.hashes(starts, ends) >> np.uint64(50)).astype(np.int64)
        word_owner, word = np.divmod(np.unique(lowered.owner(starts) * WORD_BUCKETS + bucket), WORD_BUCKETS)
        size = np.diff(part.offsets)
        levels = [np.log2(size + 1) / 2]
        for kind in KINDS:
            share = part.count(np.flatnonzero(kind[part.data])) / np.maximum(size, 1)
            levels.append(np.where(share > 0, 1 - 1.5 * np.log2(np.maximum(share, 2.0**-10)), 0))
        for k, level in enumerate(levels):
            some = np.flatnonzero(size > 0) if k else np.arange(n)
            owners.append(some + done)
            numbers.append(WORD_BUCKETS + k * LEVELS + np.clip(level[some], 0, LEVELS - 1).astype(np.int64))
        owners.append(word_owner + done)
        numbers.append(word)
        done += n
    owner, number = np.concatenate(owners), np.concatenate(numbers)
    order = np.argsort(owner, kind="stable")
    owner, number = owner[order], number[order]
    words = np.bincount(owner[number < WORD_BUCKETS], minlength=len(column))
    return Rows(number, np.where(number < WORD_BUCKETS, 1 / np.sqrt(np.maximum(words, 1))[owner], 1.0), owner, len(column))


@dataclass
class FactorisationMachine:
    intercept: float
    weights: np.ndarray
    vectors: np.ndarray  # one row per factor

    def sums(self, rows: Rows) -> np.ndarray:
        """Per factor and row the sum of the features' vectors."""
        return np.stack([rows.sums(v[rows.features] * rows.values) for v in self.vectors])

    def margin(self, rows: Rows) -> np.ndarray:
        squares = rows.sums((self.vectors**2).sum(axis=0)[rows.features] * rows.values**2)
        pairs = ((self.sums(rows)**2).sum(axis=0) - squares) / 2
        return self.intercept + rows.sums(self.weights[rows.features] * rows.values) + pairs

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1, higher for better texts."""
        return 1 / (1 + np.exp(-np.clip(self.margin(features(texts)), -30, 30)))

    @classmethod
    def fit(cls, rows: Rows, labels: np.ndarray, epochs: int = 15, batch: int = 256, rate: float = 0.1,
            penalty: float = 1e-4, seed: int = 7) -> FactorisationMachine:
        """Logistic loss by stochastic gradients with a step size per parameter."""
        random = np.random.default_rng(seed)
        model = cls(0.0, np.zeros(N_FEATURES), random.normal(0, 0.05, (FACTORS, N_FEATURES)))
        seen, seen_vectors = np.full(N_FEATURES, 1e-6), np.full((FACTORS, N_FEATURES), 1e-6)
        for _ in range(epochs):
            order = random.permutation(rows.count)
            for chosen in (np.sort(order[k:k + batch]) for k in range(0, rows.count, batch)):
                some = rows.some(chosen)
                error = (1 / (1 + np.exp(-np.clip(model.margin(some), -30, 30))) - labels[chosen]) / len(chosen)
                push = error[some.owner] * some.values
                gradient = lambda values: np.bincount(some.features, values, minlength=N_FEATURES)
                model.intercept -= rate * float(error.sum())
                slope = gradient(push) + penalty * model.weights
                seen += slope**2
                sums = model.sums(some)
                model.weights -= rate * slope / np.sqrt(seen)
                for k, vector in enumerate(model.vectors):
                    slope = gradient(push * (sums[k][some.owner] - vector[some.features] * some.values)) + penalty * vector
                    seen_vectors[k] += slope**2
                    vector -= rate * slope / np.sqrt(seen_vectors[k])
        return model


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> FactorisationMachine:
    """Fits the machine on at most ``rows_per_class`` labelled documents of either kind."""
    return FactorisationMachine.fit(*collect_rows(labelled_sample(spark, docs, labels, "quality", rows_per_class), features))
