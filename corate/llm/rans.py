"""Range asymmetric numeral coding of whole numbers with a static frequency table.

One table serves many blocks.  A block deals its numbers to parallel lanes, each with a coder state of its own, and
the lanes share one stream of 32-bit words; a step codes one number in every lane with array operations.
Checkpoints keep the states and the stream position at regular steps, so a block can be decoded from any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)  # states stay in [2^31, 2^63) between steps
WORD_BITS = np.uint64(32)
MAX_LANES = 1024
CHECKPOINT_STEPS = 256
DENSE = 1 << 24  # numbers below it are counted and looked up in plain arrays


@dataclass
class Table:
    """Frequencies that add up to 2^SCALE_BITS, for the numbers that occur."""

    symbols: np.ndarray
    frequencies: np.ndarray

    def __post_init__(self) -> None:
        self.begins = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def fit(cls, values: np.ndarray) -> Table:
        """Frequencies in proportion to the counts, at least 1 for every number that occurs."""
        if int(values.max(initial=0)) < DENSE:
            every = np.bincount(values)
            symbols = np.flatnonzero(every)
            counts = every[symbols]
        else:
            symbols, counts = np.unique(values, return_counts=True)
        room = (1 << SCALE_BITS) - len(symbols)
        if room < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} distinct numbers")
        frequencies = 1 + counts * room // max(1, int(counts.sum()))
        if len(symbols):
            frequencies[np.argmax(counts)] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(symbols.astype(np.uint32), frequencies.astype(np.uint64))

    def index(self, values: np.ndarray) -> np.ndarray:
        """The place of each value among the symbols."""
        if int(self.symbols[-1:].max(initial=0)) >= DENSE:
            return np.searchsorted(self.symbols, values)
        places = np.zeros(int(self.symbols[-1:].max(initial=0)) + 1, dtype=np.int32)
        places[self.symbols] = np.arange(len(self.symbols))
        return places[values]

    def slots(self) -> np.ndarray:
        """The index of the symbol that owns each of the 2^SCALE_BITS slots."""
        return np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.frequencies.astype(np.int64))


@dataclass
class Block:
    count: int
    words: np.ndarray  # uint32 stream
    states: np.ndarray  # uint64, one row of lane states per checkpoint
    positions: np.ndarray  # words read before each checkpoint

    @property
    def lanes(self) -> int:
        return self.states.shape[1]


def encode(values: np.ndarray, table: Table) -> Block:
    lanes = int(np.clip(len(values) // CHECKPOINT_STEPS, 1, MAX_LANES))
    which = table.index(values)
    frequency, begin = table.frequencies[which], table.begins[which]
    limit = frequency << np.uint64(63 - SCALE_BITS)
    states = np.full(lanes, LOWEST)
    steps = -(-len(values) // lanes)
    out: list[np.ndarray] = []
    kept = [states.copy()] if not steps else []
    for step in range(steps - 1, -1, -1):
        at = slice(step * lanes, min((step + 1) * lanes, len(values)))
        x = states[:at.stop - at.start]
        full = x >= limit[at]
        out.append(x[full].astype(np.uint32))
        x[full] >>= WORD_BITS
        whole, part = np.divmod(x, frequency[at])
        x[:] = (whole << np.uint64(SCALE_BITS)) + part + begin[at]
        if step % CHECKPOINT_STEPS == 0:
            kept.append(states.copy())
    out.reverse()
    read = np.cumsum([0, *(len(w) for w in out)])
    return Block(len(values), np.concatenate([np.zeros(0, np.uint32), *out]), np.stack(kept[::-1]),
                 read[0:max(1, steps):CHECKPOINT_STEPS])


def decode(block: Block, table: Table, slots: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """The numbers from a checkpoint to the end of the block; ``slots`` is ``table.slots()``."""
    first, lanes = checkpoint * CHECKPOINT_STEPS * block.lanes, block.lanes
    states, read = block.states[checkpoint].copy(), int(block.positions[checkpoint])
    found = np.empty(max(0, block.count - first), dtype=np.uint32)
    for start in range(0, len(found), lanes):
        x = states[:min(lanes, len(found) - start)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        which = slots[slot]
        found[start:start + lanes] = which
        x[:] = table.frequencies[which] * (x >> np.uint64(SCALE_BITS)) + slot - table.begins[which]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << WORD_BITS) | block.words[read:read + len(low)]
        read += len(low)
    return table.symbols[found]
