"""Periodic runs: stretches of a text that say the same words over and over, and the text with each said once.

A run is a longest stretch of words with a smallest period q (words q apart are identical) that is at least four
periods and six words long.  Texts are read from left to right with one match length for every active lag: a word that
equals the one q before it lengthens the diagonal of lag q, and a diagonal that ends long enough is a run.

Only earlier occurrences that can lie on such a diagonal are followed.  For phrases of 1, 2, 4, ... words, a run whose
period is at most the phrase and more than half of it repeats every phrase inside it at exactly its period, and no
nearer.  So a word opens or lengthens one lag for each phrase length at most: the nearest earlier occurrence of the
phrase that begins there, if that is near enough.  Nothing is lost, and common words cost no more than rare ones.

Null and empty texts have no runs.  Rows are judged one by one, so repeated rows get the same runs, and other columns
don't matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.llm.text import SPACE, Texts, mix

LEAST_WORDS, LEAST_PERIODS = 6, 4
SCHEMA = "runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string"


def near_occurrences(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, lag and phrase length of earlier occurrences that may lie on the diagonal of a run, in word order.

    ``words`` are hashes and ``owner`` is each word's text, in ascending order.
    """
    text_end = np.searchsorted(owner, owner, "right")
    longest = int(np.max(text_end - np.arange(len(words)), initial=0))
    phrases, at, size = mix(words ^ mix(owner.astype(np.uint64))), np.arange(len(words)), 1
    found = [np.zeros((3, 0), dtype=np.int64)]
    while len(at) and LEAST_PERIODS * (size // 2 + 1) <= longest:
        order = np.argsort(phrases[at], kind="stable")
        keys, places = phrases[at][order], at[order]
        again = keys[1:] == keys[:-1]
        lag = places[1:] - places[:-1]
        near = np.flatnonzero(again & (lag <= size) & (2 * lag > size))
        found.append(np.stack([places[near + 1], lag[near], np.full(len(near), size)]))
        # A longer phrase can only recur where this one does.
        recurs = np.zeros(len(at), dtype=bool)
        recurs[1:] |= again
        recurs[:-1] |= again
        at = np.sort(places[recurs])
        at = at[at + 2 * size <= text_end[at]]
        phrases[:len(phrases) - size] = mix(phrases[:len(phrases) - size] * np.uint64(0xD1342543DE82EF95) + phrases[size:])
        size *= 2
    word, lag, size = np.concatenate(found, axis=1)
    order = np.argsort(word, kind="stable")
    return word[order], lag[order], size[order]


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and then period; one row each, starts counted over all words."""
    runs: list[tuple[int, int, int]] = []
    active: dict[int, tuple[int, int, int]] = {}  # lag -> first word matched, last phrase matched, its length

    def end(lag: int) -> None:
        first, last, size = active.pop(lag)
        start, length = first - lag, last - first + size + lag
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((start, length, lag))

    for word, lag, size in zip(*(x.tolist() for x in near_occurrences(words, owner))):
        if lag in active and active[lag][1] == word - 1:
            active[lag] = (active[lag][0], word, size)
            continue
        for over in [k for k, (_, last, _) in active.items() if last < word - 1]:
            end(over)
        active[lag] = (word, word, size)
    for lag in list(active):
        end(lag)
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def said_again(runs: np.ndarray, count: int) -> np.ndarray:
    """Flags the words that lie in a run after its first period."""
    edges = np.zeros(count + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def _joined(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """These words of one text, with one space between them."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[starts] = 1
    inside[ends + 1] -= 1  # each word takes the white space after it along
    spaced = np.append(np.where(SPACE[text], np.uint8(0x20), text), np.uint8(0x20))
    return spaced[np.cumsum(inside[:-1], dtype=np.int8) > 0][:-1].tobytes()


def _measure(texts: Texts) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The runs with starts counted within their text, how many each text has, and the collapsed texts."""
    starts, ends = texts.pieces(SPACE)
    owner = texts.owner(starts)
    runs = find_runs(texts.hashes(starts, ends), owner)
    kept = ~said_again(runs, len(starts))
    first_word = np.searchsorted(owner, np.arange(len(texts) + 1))
    starts, ends, edges = starts[kept], ends[kept], np.concatenate([[0], np.cumsum(kept)])[first_word].tolist()
    at = texts.offsets.tolist()
    collapsed = [_joined(texts.data[a:b], starts[i:j] - a, ends[i:j] - a) for a, b, i, j in zip(at, at[1:], edges, edges[1:])]
    of = owner[runs[:, 0]] if len(runs) else np.zeros(0, dtype=np.int64)
    return runs - np.stack([first_word[of], 0 * of, 0 * of], axis=1), np.bincount(of, minlength=len(texts)), collapsed


def periodic_runs(text: str | Column) -> Column:
    """A struct for each whole text: its ``runs`` (start, length, period, in words) and the text ``collapsed``.

    The collapsed text has the words outside runs and the first period of every run, joined by single spaces.
    """

    @F.arrow_udf(SCHEMA)
    def column(values: pa.Array) -> pa.Array:
        parts = [_measure(part) for part in Texts.of(values).slices()]
        runs = np.concatenate([np.zeros((0, 3), np.int64), *(p[0] for p in parts)])
        edges = np.cumsum([0, *(n for p in parts for n in p[1].tolist())])
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows),
            pa.array([c for p in parts for c in p[2]], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return column(text)
