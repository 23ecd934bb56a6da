"""Quality rules on repetition: how much of a text lies in n-grams and lines that it repeats.

Gathered web text that says the same thing again and again (templates, listings, generated filler) teaches a
model to loop.  For several lengths n the rolling hashes of all n-word windows of a text are compared, and the
characters inside windows that repeat an earlier one are counted once each; lines are compared the same way.
A text is kept if every such share of its characters stays within its limit.

Null and empty texts have no words and are rejected by the word count.  Rows are judged one by one, so repeated
rows get the same verdict, and other columns don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.llm.text import SPACE, Texts, mix

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[ord("\n")] = True
BASE_WINDOW = 5


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the verdict; the shares are those published for the MassiveText filters."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    # Window length in words -> largest share of characters that may lie in repeated windows.
    max_ngram_share: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    max_line_share: float = 0.20


FIELDS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "line_share": "double", "ngram_shares": "array<double>",
    "base_failed": "boolean", "kept": "boolean",
}


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _later(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that are equal to an earlier one."""
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def _covered_words(windows: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Flags the words in windows of so many words found twice or more in their text: in all of them, in later ones."""
    found = [np.zeros(0, dtype=np.int64)] * 2
    n = len(owner) - length + 1
    if n > 1:
        whole = np.flatnonzero(owner[:n] == owner[length - 1:])
        keys = mix(windows[whole] ^ mix(owner[whole].astype(np.uint64)))
        again = _repeated(keys)
        found = [whole[again], whole[again][_later(keys[again])]]
    covered = []
    for at in found:
        inside = np.zeros(len(owner) + 1, dtype=np.int32)
        inside[at] += 1  # positions are distinct, so plain indexing adds once
        inside[at + length] -= 1
        covered.append(np.cumsum(inside[:-1]) > 0)
    return covered[0], covered[1]


def measure(texts: Texts, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The fields of the verdict for each text."""
    n = len(texts)
    starts, ends = texts.pieces(SPACE)
    owner = texts.owner(starts)
    per_text = lambda of, weights=None: np.bincount(of, weights, minlength=n)
    letters = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=letters[1:])
    chars = letters[ends] - letters[starts]
    words, all_chars = per_text(owner), per_text(owner, chars)
    hashes = texts.hashes(starts, ends)

    shares, repeat_words, windows = [], np.zeros(n), hashes.copy()
    for length in range(2, max(rules.max_ngram_share, default=BASE_WINDOW) + 1):
        windows = windows[:-1] * np.uint64(0xD1342543DE82EF95) + hashes[length - 1:] if len(windows) else windows
        if length == BASE_WINDOW or length in rules.max_ngram_share:
            inside, later = _covered_words(windows, owner, length)
            if length == BASE_WINDOW:
                repeat_words = per_text(owner[inside])
            if length in rules.max_ngram_share:
                shares.append(per_text(owner[later], chars[later]) / np.maximum(all_chars, 1))

    lines, line_ends = texts.pieces(NEWLINE)
    first_word = np.searchsorted(starts, lines)
    filled = first_word < np.searchsorted(starts, line_ends)
    lines, line_ends = lines[filled], line_ends[filled]
    line_owner = texts.owner(lines)
    keys = mix(texts.hashes(lines, line_ends) ^ mix(line_owner.astype(np.uint64)))
    again = _later(keys)
    line_chars = letters[line_ends] - letters[lines]
    line_share = per_text(line_owner[again], line_chars[again]) / np.maximum(
        per_text(line_owner, line_chars), 1)

    failed = (words < rules.min_words) | (100 * repeat_words > rules.max_repeated_word_percent * words)
    kept = ~failed & (line_share <= rules.max_line_share)
    for share, most in zip(shares, (rules.max_ngram_share[k] for k in sorted(rules.max_ngram_share)), strict=True):
        kept &= share <= most
    return {
        "n_words": words, "word_chars": all_chars, "n_symbols": texts.count(np.flatnonzero(SYMBOLS[texts.data])),
        "n_dup_lines": per_text(line_owner[again]), "n_repeat_words": repeat_words, "line_share": line_share,
        "ngram_shares": np.stack(shares, axis=1) if shares else np.zeros((n, 0)), "base_failed": failed, "kept": kept,
    }


def _arrow(name: str, values: np.ndarray) -> pa.Array:
    if FIELDS[name] == "array<double>":
        at = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32) if values.shape[1] else np.zeros(
            len(values) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(at), pa.array(values.ravel()))
    return pa.array(values.astype(np.int64) if FIELDS[name] == "bigint" else values)


def repetition(text: str | Column, rules: RepetitionRules | None = None) -> Column:
    """A struct of counts, shares and the verdict ``kept`` for each whole text."""
    rules = rules or RepetitionRules()

    @F.arrow_udf(", ".join(f"{k}: {v}" for k, v in FIELDS.items()))
    def judge(column: pa.Array) -> pa.Array:
        parts = [measure(part, rules) for part in Texts.of(column).slices()]
        parts = parts or [measure(Texts.of(column), rules)]
        columns = {k: np.concatenate([p[k] for p in parts]) for k in FIELDS}
        return pa.StructArray.from_arrays([_arrow(k, v) for k, v in columns.items()], list(columns))

    return judge(text)
