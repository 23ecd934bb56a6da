"""Toxicity of texts whose writers may have disguised the words.

Abuse is written to slip past word lists: letters become digits and signs, are drawn out or set apart.  A disguised
word is read as the output of a noisy channel: every character stands for itself, for a letter it resembles, for a
drawn-out letter or for nothing, and Viterbi decoding picks the likeliest path through this lattice under a
character language model of the corpus's own words.  Letters set apart by spaces are read as one stretch in which every
space may be a word's end or nothing.  The restored words are then scored by a sparse logistic
regression on hashed words and word beginnings.  Undisguised words have one path only and pass as they are.

Only the text is used for a score.  A null or empty text has no words and gets the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.labelled import Rows, collect_rows, labelled_sample
from corate.llm.text import SPACE, Texts

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
LOOKALIKE_COST, DROP_COST, REPEAT_COST = 1.0, 5.0, 0.5
CONTEXT = 4
# Character n-grams are counted at 2 to the power of so many places at most, found by their hash.
PLACE_BITS = 24
GRAM_BASE, GRAM_SPREAD = 0x100000001B3, 0x9E3779B97F4A7C15
REMEMBERED = 200_000
BUCKETS = 1 << 18
SCORED_AT_ONCE = 500
# Lengths in bytes of the word beginnings that count besides the whole word.
BEGINNINGS = (4, 5)
PLAIN_WORD = r"^[\p{L}]+$"

EDGE = np.zeros(256, dtype=bool)
EDGE[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
STOP = np.zeros(256, dtype=bool)
STOP[list(b"!?.,;:")] = True
SIGNS = np.zeros(256, dtype=bool)
SIGNS[list(b"0123456789@$!|+(*")] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _place(gram: str) -> int:
    value = len(gram)
    for letter in gram:
        value = (value * GRAM_BASE + ord(letter)) & 0xFFFFFFFFFFFFFFFF
    return (value * GRAM_SPREAD & 0xFFFFFFFFFFFFFFFF) >> 64 - PLACE_BITS


def _count_grams(words: list[str], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ascending order and how often n-grams of up to ``CONTEXT`` + 1 characters fall on them.

    Each word occurs so many times and has a space on both sides; n-grams end after its first space.
    """
    letters = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(word) + 2 for word in words], dtype=np.int64)
    within = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weight = np.repeat(times, sizes)
    places, weights = [], []
    for n in range(CONTEXT + 2):
        last = np.flatnonzero(within >= max(1, n - 1))
        value = np.full(len(last), n, dtype=np.uint64)
        for back in range(n - 1, -1, -1):
            value = value * np.uint64(GRAM_BASE) + letters[last - back]
        places.append((value * np.uint64(GRAM_SPREAD)) >> np.uint64(64 - PLACE_BITS))
        weights.append(weight[last])
    found, which = np.unique(np.concatenate(places).astype(np.int64), return_inverse=True)
    return found, np.bincount(which, np.concatenate(weights), minlength=len(found)).astype(np.int64)


@dataclass
class CharacterModel:
    """Counts of character n-grams, by ascending place; unseen ones back off to shorter contexts."""

    places: np.ndarray
    counts: np.ndarray
    costs: dict[tuple[str, str], float] = field(default_factory=dict, repr=False)
    restored: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, words: list[str]) -> CharacterModel:
        return cls(*_count_grams(words, np.ones(len(words), dtype=np.int64)))

    @classmethod
    def fit_corpus(cls, docs: DataFrame) -> CharacterModel:
        """Learns the plain words of all documents, each as often as documents use it."""
        tokens = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("token")).groupBy("token").count()
        words = tokens.select(F.regexp_replace("token", r"^\p{Punct}+|\p{Punct}+$", "").alias("word"), "count").where(
            F.col("word").rlike(PLAIN_WORD)).groupBy("word").agg(F.sum("count").alias("texts"))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _count_grams(batch.column(0).to_pylist(), batch.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], ["place", "times"])

        table = words.mapInArrow(count, "place bigint, times bigint").groupBy("place").agg(F.sum("times").alias("times")).toArrow()
        places, counts = (column.to_numpy() for column in table.columns)
        order = np.argsort(places)
        return cls(places[order].astype(np.int32), counts[order])

    def count(self, gram: str) -> int:
        place = _place(gram)
        at = int(np.searchsorted(self.places, self.places.dtype.type(place)))
        return int(self.counts[at]) if at < len(self.places) and self.places[at] == place else 0

    def cost(self, context: str, letter: str) -> float:
        """Negative log-probability of the letter after the context."""
        if (known := self.costs.get((context, letter))) is not None:
            return known
        if context and (found := self.count(context + letter)):
            cost = -float(np.log(min(1.0, found / max(1, self.count(context)))))
        elif context:
            cost = self.cost(context[1:], letter) + 0.9
        else:
            cost = -float(np.log((self.count(letter) + 0.5) / (self.count("") + 50)))
        if len(self.costs) < REMEMBERED:
            self.costs[context, letter] = cost
        return cost

    def restore(self, word: str) -> str:
        """The likeliest plain word behind a disguised one, or words where it has spaces, which may end a word or not."""
        if word in self.restored:
            return self.restored[word]
        # By the last letters: the cost so far and what was read so far, as the last letter and what was read before it.
        paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        before = ""
        for sign in word:
            step: dict[str, tuple[float, tuple | None]] = {}
            if sign == " ":
                letters, skip = [(" ", 0.0)], 0.0
            else:
                letters = [(sign, 0.0)] if sign.isalpha() else [(c, LOOKALIKE_COST) for c in LOOKALIKES.get(sign, "")]
                skip = REPEAT_COST if sign == before else DROP_COST if not sign.isalpha() else None
                before = sign
            for context, (cost, read) in paths.items():
                options = [(context, cost + skip, read)] if skip is not None else []
                options += [(" " if c == " " else (context + c)[-CONTEXT:], cost + more + self.cost(context, c), (c, read))
                            for c, more in letters]
                for last, total, text in options:
                    if last not in step or total < step[last][0]:
                        step[last] = (total, text)
            paths = step
        read = min(((cost + self.cost(context, " "), read) for context, (cost, read) in paths.items()), key=lambda x: x[0])[1]
        found = []
        while read:
            letter, read = read
            found.append(letter)
        best = "".join(reversed(found))
        if len(self.restored) < REMEMBERED and len(word) <= 64:
            self.restored[word] = best
        return best


def _trimmed(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words without punctuation at their edges; words of punctuation alone become empty."""
    core = ~EDGE[texts.data]
    place = np.flatnonzero(core)
    before = np.concatenate([[0], np.cumsum(core)])
    some = before[ends] > before[starts]
    first, last = starts.copy(), starts.copy()
    first[some], last[some] = place[before[starts[some]]], place[before[ends[some]] - 1] + 1
    return first, last


def _disguised(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words with signs resembling letters, drawn-out letters, or letters set apart by signs.

    Signs at the edges count like those within.  Numbers and rows of one sign aren't words.
    """
    within = lambda flags: (sums := np.concatenate([[0], np.cumsum(flags)]))[ends] - sums[starts]
    data = texts.data
    drawn = np.zeros(len(data), dtype=bool)
    drawn[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & LETTER[data[2:]]
    drawn = np.concatenate([[0], np.cumsum(drawn)])
    letters, signs = within(LETTER[data]), within(SIGNS[data])
    digits = within((data >= ord("0")) & (data <= ord("9")))
    spoken = (letters > 0) | (digits == 0) & (data[starts] != data[np.maximum(ends, 1) - 1])
    return (letters + signs >= 2) & spoken & ((signs > 0) | (drawn[ends] > drawn[np.minimum(starts + 2, ends)])
                                              | (2 * within(EDGE[data]) >= ends - starts - 1) & (ends - starts > 2))


def _spaced(texts: Texts, owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Runs of two or more single characters in one text, not all digits and signs, as ranges of words."""
    begins = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])  # of characters, which may have several bytes
    single = begins[last] - begins[first] == 1
    single[single] = (LETTER | SIGNS)[texts.data[first[single]]]
    joined = np.flatnonzero(single[1:] & single[:-1] & (owner[1:] == owner[:-1]))
    if not len(joined):
        return []
    runs = [(int(r[0]), int(r[-1]) + 2) for r in np.split(joined, np.flatnonzero(np.diff(joined) > 1) + 1)]
    return [(a, b) for a, b in runs if LETTER[texts.data[first[a:b]]].any()]


def features(column: pa.Array, model: CharacterModel) -> Rows:
    """Hashed restored words and their beginnings, each once per text."""
    found, done = [np.zeros(0, dtype=np.int64)], 0
    for part in Texts.of(pc.utf8_lower(column.cast(pa.large_string()))).slices():
        parts = [np.zeros(0, dtype=np.int64)]
        starts, ends = part.pieces(SPACE)
        owner = part.owner(starts)
        first, last = _trimmed(part, starts, ends)
        # Full stops and the like after a word are no part of it.
        stops = np.concatenate([[0], np.cumsum(~STOP[part.data])])
        spelled = np.flatnonzero(~STOP[part.data])
        tail = np.where(stops[ends] > stops[starts], spelled[np.maximum(stops[ends], 1) - 1] + 1 if len(spelled) else starts, starts)
        odd = np.flatnonzero(_disguised(part, starts, tail))
        read = lambda a, b: part.data[a:b].tobytes().decode()
        restored = [(owner[k], model.restore(read(starts[k], tail[k]))) for k in odd]
        # A sign alone has nothing left without its edges, but may stand for a letter.
        left, right = np.where(last > first, first, starts), np.where(last > first, last, ends)
        for a, b in _spaced(part, owner, left, right):
            run = " ".join(read(left[k], right[k]) for k in range(a, b)).lower()
            restored += [(owner[a], word) for word in model.restore(run).split()]
        plain = np.ones(len(starts), dtype=bool)
        plain[odd] = False
        again = Texts.of(pa.array([w for _, w in restored], pa.string()))
        for texts, own, a, b in ((part, owner[plain], first[plain], last[plain]),
                                 (again, np.array([k for k, _ in restored], dtype=np.int64), again.offsets[:-1], again.offsets[1:])):
            some = b > a
            a, b, own = a[some], b[some], own[some]
            for kind, end in enumerate([b, *(np.minimum(b, a + n) for n in BEGINNINGS)]):
                bucket = (texts.hashes(a, end) >> np.uint64(48)).astype(np.int64) * 4 + kind
                parts.append((own + done) * BUCKETS + bucket)
        found.append(np.unique(np.concatenate(parts)))
        done += len(part)
    owner, bucket = np.divmod(np.concatenate(found), BUCKETS)
    return Rows(bucket, np.ones(len(bucket)), owner, len(column))


def _calibrate(margin: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and intercept that turn margins into log-odds, by Newton's method with Platt's softened targets."""
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x, fit = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - chance))
        fit += step / max(1.0, np.abs(step).max())
    return float(fit[0]), float(fit[1])


def _sparse_weights(rows: Rows, labels: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Weights of a logistic regression with an absolute penalty, by accelerated proximal gradients.

    Both classes weigh the same, however many rows they have.  A feature's value is how much likelier one class is to
    have it than the other, on a logarithmic scale, so that telling words need few examples.
    """
    used, column = np.unique(rows.features, return_inverse=True)
    weight = ahead = np.zeros(len(used))
    intercept, pace = 0.0, 1.0
    importance = np.where(labels > 0, 0.5 / max(1.0, labels.sum()), 0.5 / max(1.0, (1 - labels).sum()))
    rates = [np.bincount(column, (labels == kind)[rows.owner], minlength=len(used)) for kind in (0, 1)]
    rates = [(rate + 0.5) / ((labels == kind).sum() + 1) for kind, rate in enumerate(rates)]
    value = np.abs(np.log(rates[1] / rates[0]))
    # Common words would dictate the step for all; each weight's own step follows how often its feature occurs.
    share = np.sqrt(np.bincount(column, importance[rows.owner], minlength=len(used))) * value
    pace_of = 4.0 / (np.maximum(share, 1e-9) * max(1.0, np.bincount(rows.owner, share[column]).max(initial=1.0)))
    for _ in range(steps):
        margin = rows.sums((ahead * value)[column]) + intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance
        moved = ahead - pace_of * np.bincount(column, error[rows.owner], minlength=len(used)) * value
        new = np.sign(moved) * np.maximum(np.abs(moved) - pace_of * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weight, pace = new + (pace - 1) / faster * (new - weight), new, faster
        intercept -= float(error.sum())
    weight = weight * value
    weights = np.zeros(BUCKETS)
    weights[used] = weight
    return weights


def fit_sparse_logistic(rows: Rows, labels: np.ndarray, penalty: float = 1e-2, steps: int = 100,
                        folds: int = 4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a sparse logistic regression.

    The penalty picks the few telling words but shrinks their weights.  The scale is set by what models of the other
    folds say about each row, since rows that a model has learned from look clearer to it than new ones.
    """
    margin, number = np.zeros(rows.count), np.arange(rows.count)
    for fold in range(folds):
        own, rest = np.flatnonzero(number % folds == fold), np.flatnonzero(number % folds != fold)
        mine = rows.some(own)
        margin[own] = mine.sums(_sparse_weights(rows.some(rest), labels[rest], penalty, steps)[mine.features])
    slope, intercept = _calibrate(margin, labels)
    return (slope * _sparse_weights(rows, labels, penalty, steps)).astype(np.float32), intercept


@dataclass
class ToxicityModel:
    characters: CharacterModel
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1, higher for toxic texts; some hundred texts' features are held at a time."""
        margins = [np.zeros(0)]
        for first in range(0, len(texts), SCORED_AT_ONCE):
            rows = features(texts.slice(first, SCORED_AT_ONCE), self.characters)
            margins.append(rows.sums(self.weights[rows.features]))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(margins) + self.intercept, -30, 30)))


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500) -> ToxicityModel:
    """Fits the character model on the words of all documents and the classifier on a bounded sample.

    The sample has at most ``rows_per_class`` labelled documents of either kind.
    """
    characters = CharacterModel.fit_corpus(docs)
    sample = labelled_sample(spark, docs, labels, "toxic", rows_per_class)
    return ToxicityModel(characters, *fit_sparse_logistic(*collect_rows(sample, lambda texts: features(texts, characters))))
