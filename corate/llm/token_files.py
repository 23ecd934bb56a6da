"""Writes texts as token ids in compact binary files, in ascending doc_id order, and reads them back.

A file is a Parquet table of segments.  A segment holds a few million ids of consecutive documents: one static
frequency table and blocks of whole documents that share it.  Blocks are coded by ``rans`` and independent of each
other, each with its checkpoints and a CRC-32 of its ids, so readers decode them in parallel and notice damage.
Spark commits the files, so a lost task leaves no half-written segment.

Null and empty texts are the end id alone.  Rows without an id come first; rows with equal ids are ordered by
their text's hash.  Other columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm import rans
from corate.llm.pieces import PieceEncoder, Splitter
from corate.llm.text import Texts
from corate.session import stage

END_ID = 0
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 4 << 20
BLOCK = ("doc_ids: array<bigint>, lengths: array<bigint>, ids_crc32: bigint, count: bigint, words: binary, "
         "states: binary, positions: binary, lanes: int")
SCHEMA = f"part int, segment int, n_ids bigint, symbols binary, frequencies binary, blocks array<struct<{BLOCK}>>"


class TextEncoder:
    """Encodes texts with a tokenizer file; a byte-level tokenizer's pieces are remembered between texts.

    A byte-level tokenizer encodes each piece that its split pattern finds on its own, so ids are looked up by piece
    and only new pieces are tokenized.  With other tokenizers, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        cutter, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder()
        plain = isinstance(cutter, pre_tokenizers.ByteLevel) and not cutter.add_prefix_space and self.tokenizer.normalizer is None
        plain = plain and not any(t.single_word or t.lstrip or t.rstrip or re.search(r"\s", t.content) for t in added.values())
        self.pieces = PieceEncoder(Splitter(cutter.pre_tokenize_str), self._tokenize,
                                   {t.content.encode(): k for k, t in added.items()}) if plain else None

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32), np.array([len(f) for f in found], dtype=np.int64)

    def _tokenize(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces, tokenized together: a line break between two is always a piece of its own."""
        texts = [p.decode() for p in pieces]
        blank = np.array([t.isspace() for t in texts], dtype=bool)
        (end,), _ = self._whole(["\n"])
        ids, _ = self._whole(["".join(t + "\n" for t, b in zip(texts, blank) if not b)])
        stops = np.flatnonzero(ids == end)
        spaces, widths = self._whole([t for t, b in zip(texts, blank) if b])
        count = np.zeros(len(texts), dtype=np.int64)
        count[~blank], count[blank] = np.diff(stops, prepend=-1) - 1, widths
        found = np.zeros(int(count.sum()), dtype=np.uint32)
        from_blank = np.repeat(blank, count)
        found[~from_blank], found[from_blank] = np.delete(ids, stops), spaces
        return found, count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        if self.pieces is None:
            return self._whole([t or "" for t in texts.to_pylist()])
        ids, edges = self.pieces.encode(Texts.of(texts))
        return ids, np.diff(edges)


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@dataclass
class Documents:
    """The ids of some documents, one after the other, with the end id of each."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, encoder: TextEncoder, rows: pa.RecordBatch) -> Documents:
        ids, count = encoder.encode(rows.column(1))
        return cls(rows.column(0).to_pylist(), count + 1, np.insert(ids, np.cumsum(count), END_ID))

    @classmethod
    def joined(cls, parts: list[Documents]) -> Documents:
        return cls([k for p in parts for k in p.doc_ids], np.concatenate([p.lengths for p in parts]),
                   np.concatenate([p.ids for p in parts]))


def _block(docs: Documents, first: int, last: int, table: rans.Table) -> dict:
    ends = np.append(0, np.cumsum(docs.lengths))
    ids = docs.ids[ends[first]:ends[last]]
    coded = rans.encode(ids, table)
    return {"doc_ids": docs.doc_ids[first:last], "lengths": docs.lengths[first:last].tolist(),
            "ids_crc32": zlib.crc32(ids.tobytes()), "count": coded.count, "words": coded.words.tobytes(),
            "states": coded.states.tobytes(), "positions": coded.positions.tobytes(), "lanes": coded.lanes}


def _segment(part: int, number: int, docs: Documents) -> dict:
    table = rans.Table.fit(docs.ids)
    own = (np.cumsum(docs.lengths) - 1) // BLOCK_IDS
    edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
    return {"part": part, "segment": number, "n_ids": len(docs.ids), "symbols": table.symbols.tobytes(),
            "frequencies": table.frequencies.astype("<u4").tobytes(),
            "blocks": [_block(docs, a, b, table) for a, b in zip(edges, edges[1:])]}


def _write_segments(tokenizer: str, schema: pa.Schema):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[Documents] = []
        for rows in (batch.slice(first, 2048) for batch in batches for first in range(0, batch.num_rows, 2048)):
            held.append(Documents.of(encoder, rows))
            if sum(len(d.ids) for d in held) >= SEGMENT_IDS:
                yield pa.RecordBatch.from_pylist([_segment(part, number, Documents.joined(held))], schema)
                held, number = [], number + 1
        if held:
            yield pa.RecordBatch.from_pylist([_segment(part, number, Documents.joined(held))], schema)

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenizes the whole ``text`` of every row and writes the ids to a new folder."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
    dealt.mapInArrow(_write_segments(tokenizer, schema), SCHEMA).write.mode("errorifexists").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
        table = rans.Table(np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["frequencies"], "<u4").astype(np.uint64))
        slots, before = table.slots(), 0
        for b in row["blocks"]:
            coded = rans.Block(b["count"], np.frombuffer(b["words"], np.uint32),
                               np.frombuffer(b["states"], np.uint64).reshape(-1, b["lanes"]),
                               np.frombuffer(b["positions"], np.int64))
            ids = rans.decode(coded, table, slots)
            if zlib.crc32(ids.tobytes()) != b["ids_crc32"]:
                raise ValueError(f"part {row['part']}, segment {row['segment']}: a block's checksum differs")
            lengths = np.array(b["lengths"])
            ends = np.cumsum(lengths)
            n = len(lengths)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(n, row["part"], np.int32)), "segment": pa.array(np.full(n, row["segment"], np.int32)),
                "offset": pa.array(before + ends - lengths), "doc_id": pa.array(b["doc_ids"], pa.int64()),
                "ids": pa.Array.from_buffers(pa.large_binary(), n, [
                    None, pa.py_buffer(4 * np.append(0, ends).astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())})
            before += int(ends[-1])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, little-endian 32-bit numbers."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = lambda window, size: F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", earlier(Window.orderBy("part"), "part_ids").alias("part_start"))
    begins = files.select("part", "segment", earlier(Window.partitionBy("part").orderBy("segment"), "n_ids").alias("inner"))
    begins = begins.join(parts, "part").select("part", "segment", (F.col("inner") + F.col("part_start")).alias("begin"))
    docs = files.mapInArrow(_decode, "part int, segment int, offset bigint, doc_id bigint, ids binary")
    return docs.join(stage(spark, begins, "segment_starts"), ["part", "segment"]).select(
        "doc_id", (F.col("begin") + F.col("offset")).alias("start"), "ids")
