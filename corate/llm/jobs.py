"""Corpus jobs over a folder of tables: each applies one operator to the whole table it is meant for."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import bpe
from corate.llm.html_text import extract_text
from corate.llm.labelled import score_column
from corate.llm.language_model import score_texts
from corate.llm.mixing import mixed_sizes
from corate.llm.phrase_index import judge
from corate.llm.quality import fit_quality
from corate.llm.repetition import repetition
from corate.llm.simhash import fingerprint, near_duplicates
from corate.llm.token_files import read_token_files, write_token_files
from corate.llm.toxicity import fit_toxicity
from corate.llm.url_filter import fit_url_model, judge_urls, labelled_urls
from corate.session import scratch_path, stage
from corate.sources.tables import read_table

DOCUMENTS, PAGES, BENCHMARK, LABELS = "documents", "pages", "benchmark", "labels"
# Words of a shingle and the most bits in which fingerprints of near copies differ.
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 4, 4
# File of the byte-level tokenizer within TOKENIZER_DIR.
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its word, symbol and repetition counts and whether it passes the repetition rules."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    return docs.select("doc_id", repetition("text").alias("rules")).select("doc_id", "rules.*")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest id among its near copies."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    marked = stage(spark, docs.select("doc_id", fingerprint("text", SIMHASH_SHINGLE).alias("fingerprint")), "marked")
    near = near_duplicates(spark, marked, SIMHASH_DISTANCE)
    return marked.join(near, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under n-grams learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(spark, docs, ~held_out()).withColumn("held_out", held_out())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed to weights 1, 2, 3, at most three times over."""
    return mixed_sizes(spark, read_table(spark, tables_dir, DOCUMENTS))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one starts, its length and its checksum."""
    path = scratch_path(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, DOCUMENTS), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its tokens and digests of their ids and of the text that these decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", bpe.round_trip("text", path).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words that lie in 13-word passages of benchmark items, and whether they make up a twentieth.

    ``near_items`` lists the items that a document holds in full, if need be reordered or with words between.
    """
    judged = judge(spark, read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, BENCHMARK), reworded=True)
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "near_items")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, PAGES).select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to block or allow every page's address, and the rule that says so."""
    pages = read_table(spark, tables_dir, PAGES).select("page_id", "url")
    return judge_urls(pages, URL_RULES, fit_url_model(labelled_urls(spark))).select("page_id", "judged.*")


def _held_out() -> Column:
    """A third of all ids, whose labels no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _scored(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], least: float) -> DataFrame:
    scores = docs.select("doc_id", _held_out().alias("held_out"), score_column("text", score).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, after undoing disguised spellings."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    model = fit_toxicity(spark, docs, read_table(spark, tables_dir, LABELS).where(~_held_out()))
    return _scored(docs, model.score, 0.7)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by its words and structure."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    model = fit_quality(spark, docs, read_table(spark, tables_dir, LABELS).where(~_held_out()))
    return _scored(docs, model.score, 0.5)
