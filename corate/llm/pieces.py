"""Cuts texts into the pieces that byte-level tokenizers encode one by one, and remembers the ids of each piece.

The pieces are those of the pattern that byte-level tokenizers share: a contraction such as 'll, or letters, digits or
other signs with at most one space before them, or white space.  They are found with array operations on the bytes of
many texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from corate.llm.text import Texts

LETTER, NUMBER, SPACE, SIGN = 1, 2, 3, 4
# Pieces remembered, and the bits of the number of slots to find them by.
REMEMBERED_PIECES, SLOT_BITS = 500_000, 20
APOSTROPHE = ord("'")
# Ends of contractions, which are pieces of their own with the apostrophe before them.
CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


class Splitter:
    """Finds the pieces; what kind of character a rare one is, is asked of the tokenizer's own splitter.

    ``pieces_of`` cuts one short text.  It decides about every character outside ASCII, so the kinds are those of the
    Unicode version that the tokenizer knows.
    """

    def __init__(self, pieces_of: Callable[[str], list]) -> None:
        self.pieces_of = pieces_of
        self.kinds = np.zeros(0x110000, dtype=np.uint8)
        self._learn(np.arange(128))

    def _learn(self, codes: np.ndarray) -> None:
        for code in codes.tolist():
            joins = [kind for kind, other in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")) if len(self.pieces_of(other + chr(code))) == 1]
            self.kinds[code] = joins[0] if joins else SPACE

    def _characters(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position and the kind of every character."""
        if data.max(initial=0) < 0x80:
            return np.arange(len(data)), self.kinds[data]
        at = np.flatnonzero((data & 0xC0) != 0x80)
        code = data[at].astype(np.int32)
        wide = np.flatnonzero(code >= 0x80)
        lead, more = code[wide], np.append(data, np.zeros(3, np.uint8))
        after = [more[at[wide] + k].astype(np.int32) & 0x3F for k in (1, 2, 3)]
        code[wide] = np.where(lead < 0xE0, (lead & 0x1F) << 6 | after[0], np.where(
            lead < 0xF0, (lead & 0x0F) << 12 | after[0] << 6 | after[1],
            (lead & 0x07) << 18 | after[0] << 12 | after[1] << 6 | after[2]))
        kind = self.kinds[code]
        if not kind.all():
            self._learn(np.unique(code[kind == 0]))
            kind = self.kinds[code]
        return at, kind

    def split(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pieces begin; ``edges`` are the positions at which texts begin, in ascending order."""
        if not len(data):
            return np.zeros(0, dtype=np.int64)
        at, kind = self._characters(data)
        edge = np.zeros(len(at) + 1, dtype=bool)
        edge[np.searchsorted(at, edges)] = True
        edge[[0, -1]] = True
        begins = edge.copy()
        begins[1:-1] |= kind[1:] != kind[:-1]
        # The last white space before something else is a piece of its own, or joins it if it is a space.
        after = np.flatnonzero(begins[1:-1] & ~edge[1:-1] & (kind[:-1] == SPACE)) + 1
        begins[after - 1] = True
        begins[after[data[at[after - 1]] == 0x20]] = False
        quote = np.flatnonzero(begins[:-1] & (data[at] == APOSTROPHE))
        quote = quote[(quote + 1 < len(at)) & ~edge[quote + 1]]
        quote = quote[kind[np.minimum(quote + 1, len(at) - 1)] == LETTER]
        letters = np.append(data, np.zeros(3, np.uint8))
        for end in CONTRACTIONS:
            fits = quote
            for k, letter in enumerate(end):
                fits = fits[(letters[at[fits] + 1 + k] == letter) & ~edge[fits + 1 + k]]
            begins[fits + 1] = False
            begins[fits + 1 + len(end)] = True
        return at[begins[:-1]]


class KeyPlaces:
    """Places of 64-bit keys other than 0, in a table of slots: a key lies in its own slot or the next free one."""

    def __init__(self) -> None:
        self.held, self.places = np.zeros(1 << SLOT_BITS, dtype=np.uint64), np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        self.count = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for those that are new."""
        slots = self._slots(keys)
        places = self.places[slots]
        other = np.flatnonzero(self.held[slots] != keys)
        while len(other := other[places[other] >= 0]):
            slots[other] = (slots[other] + 1) % len(self.held)
            places[other] = self.places[slots[other]]
            other = other[self.held[slots[other]] != keys[other]]
        return places

    def add(self, keys: np.ndarray) -> None:
        """Gives new keys, each once, the next places."""
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.places[slots[left]] < 0]
            self.held[slots[free]] = keys[free]
            self.places[slots[free]] = self.count + free
            left = left[self.held[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) % len(self.held)
        self.count += len(keys)


class PieceEncoder:
    """Encodes texts piece by piece; only pieces not seen lately are passed on to ``tokenize``.

    ``tokenize`` returns the ids of some pieces, one after the other, and how many each has.  ``added`` are strings that
    have an id of their own wherever they occur.
    """

    def __init__(self, splitter: Splitter, tokenize: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 added: dict[bytes, int]) -> None:
        if any(re.search(rb"\s", a) for a in added):
            raise ValueError("added tokens with white space are not supported")
        self.splitter, self.tokenize, self.added = splitter, tokenize, added
        self.pattern = re.compile(b"|".join(re.escape(a) for a in sorted(added, key=len, reverse=True))) if added else None
        self._forget()

    def _forget(self) -> None:
        self.known = KeyPlaces()
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        own = np.array([p in self.added for p in pieces], dtype=bool)
        ids, count = self.tokenize([p for p in pieces if p not in self.added])
        ids = np.append(ids, [self.added[pieces[k]] for k in np.flatnonzero(own)]).astype(np.uint32)
        count = np.append(count, np.ones(own.sum())).astype(np.int64)
        self.known.add(np.append(keys[~own], keys[own]))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
        self.count, self.ids = np.append(self.count, count), np.append(self.ids, ids)

    def _find(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each piece among the known ones."""
        at = self.known.find(keys)
        fresh, where = np.unique(keys[at < 0], return_index=True)
        if not len(fresh):
            return at
        where = np.flatnonzero(at < 0)[where]
        if self.known.count and self.known.count + len(fresh) > REMEMBERED_PIECES:
            self._forget()
            fresh, where = np.unique(keys, return_index=True)
        self._learn(fresh, [data[a:b].tobytes() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
        return self.known.find(keys)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin, with the end of the last."""
        found, sizes = [np.zeros(0, dtype=np.uint32)], np.zeros(len(texts), dtype=np.int64)
        for a, b in texts.windows():
            data = texts.data[a:b]
            edges = texts.offsets[slice(*np.searchsorted(texts.offsets, [a, b]))] - a
            spans = np.array([m.span() for m in self.pattern.finditer(data)] if self.pattern else [], dtype=np.int64).reshape(-1, 2)
            spans = spans[np.searchsorted(edges, spans[:, 0], "right") == np.searchsorted(edges, spans[:, 1] - 1, "right")]
            starts = self.splitter.split(data, np.sort(np.append(edges, spans)) if len(spans) else edges)
            if len(spans):
                starts = starts[np.searchsorted(spans[:, 0], starts, "left") == np.searchsorted(spans[:, 1], starts, "right")]
            ends = np.append(starts[1:], len(data))
            at = self._find(Texts(data, np.array([0, len(data)])).hashes(starts, ends), data, starts, ends)
            count = self.count[at]
            before = np.cumsum(count) - count
            found.append(self.ids[np.repeat(self.first[at] - before, count) + np.arange(int(count.sum()))])
            sizes += np.bincount(texts.owner(starts + a), count, minlength=len(texts)).astype(np.int64)
        return np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)])
