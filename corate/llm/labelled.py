"""A bounded sample of labelled documents to fit a classifier on, and sparse rows of hashed features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.session import stage


@dataclass
class Rows:
    """Feature numbers and values of several rows, one after the other."""

    features: np.ndarray
    values: np.ndarray
    owner: np.ndarray
    count: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per row the sum of weights, given one per entry."""
        return np.bincount(self.owner, weights, minlength=self.count)

    def some(self, chosen: np.ndarray) -> Rows:
        """The chosen rows, numbered anew in ascending order of their old numbers."""
        flags = np.zeros(self.count, dtype=bool)
        flags[chosen] = True
        mine = flags[self.owner]
        return Rows(self.features[mine], self.values[mine], (np.cumsum(flags) - 1)[self.owner[mine]], int(flags.sum()))


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most so many labelled ids per class, picked by the hash of the id."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id"), F.col(label).cast("int").alias("label")).distinct()
    pick = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
    chosen = stage(spark, pick(0).union(pick(1)), "labelled_ids")
    return stage(spark, docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"), "labelled_texts")


def collect_rows(sample: DataFrame, extract: Callable[[pa.Array], Rows]) -> tuple[Rows, np.ndarray]:
    """Features and labels of the sample, extracted where its rows lie; their number is bounded by the sample's."""

    @F.arrow_udf("struct<features: array<int>, entries: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = extract(texts)
        at = pa.array(np.searchsorted(rows.owner, np.arange(rows.count + 1)).astype(np.int32))
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(at, pa.array(rows.features.astype(np.int32))),
            pa.ListArray.from_arrays(at, pa.array(rows.values.astype(np.float32)))], ["features", "entries"])

    table = sample.select(features("text").alias("x"), "label").select("x.*", "label").toArrow().combine_chunks()
    part = lambda name: table[name].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float32()))
    lengths = np.array([len(x) for x in part("features")], dtype=np.int64)
    rows = Rows(part("features").flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                part("entries").flatten().to_numpy(zero_copy_only=False).astype(np.float64),
                np.repeat(np.arange(len(lengths)), lengths), len(lengths))
    return rows, table["label"].to_numpy().astype(np.float64)


def score_column(text: str | Column, score: Callable[[pa.Array], np.ndarray]) -> Column:
    """A column of scores computed from whole texts."""

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts).astype(np.float64))

    return column(text)
