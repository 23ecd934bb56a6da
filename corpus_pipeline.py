"""Prepares a training corpus: the stages in order, each a function (spark, docs, tables_dir) -> DataFrame.

Every stage works on what the one before it kept, which is written as Parquet and read again in between, so a
failed stage can be repeated alone.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corate.llm.jobs import BENCHMARK, DOCUMENTS, SIMHASH_DISTANCE, SIMHASH_SHINGLE, TOKENIZER
from corate.llm.mixing import mix
from corate.llm.phrase_index import decontaminate
from corate.llm.repetition import repetition
from corate.llm.simhash import keep_one_of_each
from corate.llm.token_files import read_token_files, write_token_files
from corate.session import scratch_path, stage
from corate.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves."""
    return docs.where(repetition("text")["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(spark, docs, SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more lies in passages of the benchmark."""
    return decontaminate(spark, docs, read_table(spark, tables_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and thins out documents until the sources have their target weights."""
    return mix(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and lists where each document lies in them."""
    path = scratch_path(spark, "corpus_tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path).selectExpr("doc_id", "start", "cast(length(ids) / 4 as bigint) AS n_tokens")


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the contents of the token files."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for name, step in STAGES[:-1]:
        docs = stage(spark, step(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
