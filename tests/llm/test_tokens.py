"""Piece splitting and byte-pair encoding against the tokenizers library, on made-up texts of odd characters."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corate.llm import bpe, jobs
from corate.llm.pieces import KeyPlaces
from corate.llm.text import Texts
from corate.llm.token_files import TextEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: letters, marks, numerals, contractions and every kind of white space in random order."""
    signs = [*"aZé한一নि", *"07٣½²Ⅷ", "'", "'s", "'LL", "'ll", "'re", "'d", "_", "-", "€", "😀", "͸",
             *" \t\n\r\x0b\x1c\x1f\x85\xa0 ​　", " ", " ", "<|endoftext|>", "<|endof", "text|>", "aaaa", "the "]
    draw = random.Random(7)
    made = ["".join(draw.choices(signs[:draw.randint(2, len(signs))], k=draw.randint(0, 40))) for _ in range(3000)]
    long = "".join(draw.choices("abcdefgh", k=20_000))
    return [*made, "", "x" * 100_000, long, " ".join(made) * 20]


def test_encodes_like_the_library(texts):
    library, pairs = Tokenizer.from_file(FILE), bpe.BytePairs(FILE)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    column = pa.array(texts)
    ids, edges = pairs.encoder.encode(Texts.of(column))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == want
    assert pairs.decode(ids, edges) == texts
    by_library, counts = TextEncoder(FILE).encode(column)
    assert np.array_equal(by_library, ids) and np.array_equal(counts, np.diff(edges))


def test_merging_pair_by_pair_gives_the_same(texts):
    pairs = bpe.BytePairs(FILE)
    pieces = [t.encode() for t in texts[:500] if t]
    ids, counts = pairs.merge(pieces)
    pairs.one_by_one = True
    slow, slow_counts = pairs.merge(pieces)
    assert np.array_equal(ids, slow) and np.array_equal(counts, slow_counts)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_key_places():
    table = KeyPlaces()
    keys = np.unique(np.random.default_rng(2).integers(1, 2**64, 5000, dtype=np.uint64) | np.uint64(0xFFFFF << 44))  # crowded slots
    table.add(keys[::2])
    found = table.find(keys)
    assert found[::2].tolist() == list(range(len(keys[::2]))) and (found[1::2] == -1).all()


def test_columns_take_nulls_and_repeats(spark):
    rows = [(1, "a b", 5), (1, "a b", 5), (2, None, 0), (None, "", 1), (4, "don't <|endoftext|>", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    coded = docs.select("doc_id", bpe.encode("text", FILE).alias("ids"))
    library = Tokenizer.from_file(FILE)
    assert [r.ids for r in coded.collect()] == [library.encode(t or "").ids for _, t, _ in rows]
    assert [r[0] for r in coded.select(bpe.decode("ids", FILE)).collect()] == [t or "" for _, t, _ in rows]
    both = docs.select(bpe.round_trip("text", FILE).alias("both")).select("both.*").collect()
    assert [tuple(r) for r in both] == [(library.encode(t or "").ids, t or "") for _, t, _ in rows]
    assert coded.where("doc_id > 9").count() == 0
