"""Words of whole text columns, found and hashed on the UTF-8 bytes of Arrow arrays.

Everything works on many texts at once: a text column is one byte buffer, a word is a pair of positions in
it, and a prefix sum of weighted bytes gives the hash of any stretch of bytes by one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; arrays of eight bytes a character are made for each slice.
SLICE_BYTES = 2 << 20
HASHED_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their high bits can deal them out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for the bytes hashed at once."""
    up, down = (np.full(HASHED_BYTES + 1, x, dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Texts:
    """Some texts as one buffer: text i is data[offsets[i]:offsets[i + 1]]; null is an empty text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.fill_null("").cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        return cls(whole[at[0]:at[-1]], at - at[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, most: int = SLICE_BYTES) -> Iterator[Texts]:
        """Runs of whole texts of at most so many bytes each; a longer text comes alone."""
        first = 0
        while first < len(self):
            last = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + most, "right")) - 1)
            at = self.offsets[first:last + 1]
            yield Texts(self.data[at[0]:at[-1]], at - at[0])
            first = last

    def windows(self, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
        """First and last position of stretches of about so many bytes that end before white space or with a text.

        So long texts are cut, but no word and no white space is.
        """
        first = 0
        while first < len(self.data):
            last, size = min(first + most, len(self.data)), most
            edge = int(self.offsets[np.searchsorted(self.offsets, last, "right") - 1])
            while edge <= first and last < len(self.data):
                part = self.data[first:last + 1]
                cuts = np.flatnonzero(SPACE[part[1:]] & (part[:-1] > 0x20) & (part[:-1] < 0x80))
                later = self.offsets[np.searchsorted(self.offsets, first, "right"):]
                edge = first + 1 + int(cuts[-1]) if len(cuts) else int(later[0]) if later[0] <= last else first
                size *= 2
                last = min(first + size, len(self.data))
            last = edge if edge > first else last
            yield first, last
            first = last

    def lowered(self) -> Texts:
        """With A to Z in lower case and all else as it is."""
        return Texts(LOWER[self.data], self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position belongs to."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner(positions), minlength=len(self))

    def pieces(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest stretch without separator bytes (a table of 256 flags) in one text."""
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = ~separator[self.data]
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        last = inside[:-1] & ~inside[1:]
        edges = self.offsets[1:-1][(self.offsets[1:-1] > 0) & (self.offsets[1:-1] < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each stretch, the same in every buffer and process.

        Starts and ends must be in ascending order.  A long buffer is summed up slice by slice.
        """
        up, down = _powers()
        edges = {"starts": (starts, np.zeros(len(starts), np.uint64)), "ends": (ends, np.zeros(len(ends), np.uint64))}
        unscale = np.zeros(len(starts), dtype=np.uint64)
        before, scale, inverse = np.uint64(0), np.ones(1, np.uint64), np.ones(1, np.uint64)
        for first in range(0, len(self.data) + 1, HASHED_BYTES):
            part = self.data[first:first + HASHED_BYTES]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
            sums = sums * scale + before
            for name, (at, found) in edges.items():
                a, b = np.searchsorted(at, [first, first + HASHED_BYTES])
                found[a:b] = sums[at[a:b] - first]
                if name == "starts":
                    unscale[a:b] = down[at[a:b] - first] * inverse
            before, scale, inverse = sums[-1], scale * up[-1], inverse * down[-1]
        return mix((edges["ends"][1] - edges["starts"][1]) * unscale)
