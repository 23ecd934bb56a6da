"""Byte-pair encoding and decoding of text columns with the vocabulary and merges of a tokenizer file.

Texts are cut into pieces, and the distinct new pieces of a batch are merged together: their symbols lie in one flat
array, and in each round every piece merges its pairs of lowest rank, which are found by binary search over the sorted
keys of all mergeable pairs.  Pieces without such a pair leave the array, so a long piece doesn't hold up the short ones.

Null and empty texts have no ids, and no ids are an empty text.  Strings of added tokens have their own id wherever they
occur, and decoding returns them.  Repeated rows get the same ids, and other columns don't matter.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.llm.pieces import PieceEncoder, Splitter
from corate.llm.text import Texts

NEVER = np.iinfo(np.int64).max
DECODED_IDS = 1 << 17  # ids decoded at once


def byte_signs() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    signs = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}
    return [signs[b] for b in range(256)]


class BytePairs:
    """The merges and tokens of a byte-level tokenizer."""

    def __init__(self, path: str) -> None:
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, cutter = parts["model"], parts["pre_tokenizer"] or {}
        odd = [t["content"] for t in parts["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
        if (model["type"], cutter.get("type"), cutter.get("add_prefix_space"), parts["normalizer"]) != ("BPE", "ByteLevel", False, None) or odd:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary, signs = model["vocab"], byte_signs()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], dtype=np.int64).reshape(-1, 3)
        keys = ids[:, 0] << 32 | ids[:, 1]
        self.rank = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank], ids[self.rank, 2]
        # Where two merges make the same token, a merge can open one of lower rank, which then comes first.
        self.one_by_one = len(np.unique(self.merged)) < len(self.merged)
        # The lowest rank of a pair that holds what each merge makes.
        use = np.full(max(vocabulary.values(), default=0) + 1, NEVER)
        np.minimum.at(use, ids[:, :2].T.ravel(), np.tile(np.arange(len(ids)), 2))
        self.next_rank = use[self.merged]
        self.byte_ids = np.array([vocabulary[s] for s in signs], dtype=np.int64)
        added = {t["content"].encode(): t["id"] for t in parts["added_tokens"]}
        byte_of = {s: b for b, s in enumerate(signs)}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        tokens |= {i: t for t, i in added.items()}
        self.token_size = np.array([len(tokens.get(k, b"")) for k in range(max(tokens) + 1)], dtype=np.int64)
        self.token_first = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens.get(k, b"") for k in range(max(tokens) + 1)), dtype=np.uint8)
        cut = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.encoder = PieceEncoder(Splitter(cut), self.merge, added)

    def _mergeable(self, rank: np.ndarray, limit: np.ndarray, lowest: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Places of pairs that merge in this round: the lowest of each piece, and others that nothing can forestall.

        No pair that this round makes ranks under ``limit``, so of the pairs under it, one merges if those beside it rank
        higher.  In a row of one symbol all pairs overlap and rank the same; from the left, every other one merges.
        """
        if self.one_by_one:
            left = np.flatnonzero((rank == lowest) & (rank < NEVER))
            return left[np.unique(owner[left], return_index=True)[1]]
        place = np.arange(len(rank))
        before = np.append(NEVER, rank[:-1])
        row = np.maximum.accumulate(np.where(rank != before, place, 0))
        free = (rank < limit) & ((place - row) % 2 == 0) & (np.append(rank[1:], NEVER) >= rank)
        return np.flatnonzero(free & ((before[row] > rank) | (row == 0)))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, one after the other, and how many each has."""
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.append(np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1), 0)
            known = np.append((self.keys[at[:-1]] == pair) & (owner[1:] == owner[:-1]), False)
            rank = np.where(known, self.rank[at], NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            of_piece = lambda values: np.repeat(np.minimum.reduceat(values, first), np.diff(np.append(first, len(owner))))
            lowest = of_piece(rank)
            left = self._mergeable(rank, of_piece(np.where(known, self.next_rank[at], NEVER)), lowest, owner)
            symbols[left] = self.merged[at[left]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[left + 1] = False
            over = stays & (lowest == NEVER)
            done.append((owner[over], symbols[over]))
            stays &= ~over
            symbols, owner = symbols[stays], owner[stays]
        owner, ids = (np.concatenate([np.zeros(0, np.int64), *(d[k] for d in done)]) for k in (0, 1))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[str]:
        """The texts of ids that lie one after the other; ``edges`` says where each text's begin, with the last end."""
        data, at, done = bytearray(), np.zeros(len(edges), dtype=np.int64), 0
        for first in range(0, len(ids) + 1, DECODED_IDS):
            part = ids[first:first + DECODED_IDS]
            size = self.token_size[part]
            ends = np.append(0, np.cumsum(size))
            data += self.token_bytes[np.repeat(self.token_first[part] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
            here = slice(*np.searchsorted(edges, [first, first + DECODED_IDS]))
            at[here] = done + ends[edges[here] - first]
            done += int(ends[-1])
        return [data[a:b].decode(errors="replace") for a, b in zip(at.tolist(), at[1:].tolist())]


@lru_cache(maxsize=1)
def _pairs(path: str) -> BytePairs:
    return BytePairs(path)


def _encoded(values: pa.Array, tokenizer: str) -> pa.ListArray:
    ids, edges = _pairs(tokenizer).encoder.encode(Texts.of(values))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32)))


def _decoded(values: pa.ListArray, tokenizer: str) -> pa.Array:
    counts = values.value_lengths().fill_null(0).to_numpy()
    return pa.array(_pairs(tokenizer).decode(values.flatten().to_numpy(), np.append(0, np.cumsum(counts))), pa.string())


def encode(text: str | Column, tokenizer: str) -> Column:
    """The token ids of each whole text; ``tokenizer`` is the path of the tokenizer file."""
    return F.arrow_udf(lambda values: _encoded(values, tokenizer), "array<int>")(text)


def decode(ids: str | Column, tokenizer: str) -> Column:
    """The text of each array of token ids."""
    return F.arrow_udf(lambda values: _decoded(values, tokenizer), "string")(ids)


def round_trip(text: str | Column, tokenizer: str) -> Column:
    """The token ids of each whole text and the text that they decode to, as ``ids`` and ``decoded``.

    Both come from one pass, where ``decode`` of ``encode`` beside the ids themselves would encode twice.
    """

    @F.arrow_udf("ids: array<int>, decoded: string")
    def column(values: pa.Array) -> pa.Array:
        ids = _encoded(values, tokenizer)
        return pa.StructArray.from_arrays([ids, _decoded(ids, tokenizer)], ["ids", "decoded"])

    return column(text)
