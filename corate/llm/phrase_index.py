"""Finds passages of a test set in a corpus with a positional inverted index.

The index holds a posting (word, document, position) for every occurrence of a word that the test set uses, in
files dealt out like the documents, so building it moves no text.  A phrase is looked up from its rarest words:
a posting minus the word's offset in the phrase says where the phrase would begin, and only alignments on which the
two rarest words of a window agree are compared word by word.  A word that fills a third of the corpus is never
looked up unless a phrase has nothing rarer.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A to Z in lower case.  Null and empty
texts have no words: such documents have no hits and such items never occur.  Repeated documents are judged alike,
repeated items count once, and an item without an id marks words but isn't listed.  Only doc_id and text, item_id
and text are read, so further columns can't clash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.session import stage

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOC = ["doc_id", "doc_key"]
ITEM = ["item_id", "item_key"]
# Positions of a text within which nearby words are looked up together.
STRETCH = 64


def words(text: str | Column) -> Column:
    """The words of a text in order; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _keyed(rows: DataFrame, names: list[str]) -> DataFrame:
    """id, a key of the text and the text; the pair tells apart rows that share an id but not a text."""
    return rows.select(F.col(names[0]), F.xxhash64(F.isnull(names[0]), "text").alias(names[1]), "text")


def _same(a: DataFrame, b: DataFrame, names: list[str]) -> Column:
    """Rows of one text and id, where a null id equals itself."""
    return (a[names[1]] == b[names[1]]) & a[names[0]].eqNullSafe(b[names[0]])


def test_items(benchmark: DataFrame) -> DataFrame:
    """The distinct items with words."""
    items = _keyed(benchmark, ITEM).select(*ITEM, words("text").alias("words"))
    return items.where(F.size("words") > 0).dropDuplicates(ITEM)


def build_index(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Postings ``word``, ``doc_id``, ``doc_key``, ``position`` of all occurrences of the items' words."""
    wanted = stage(spark, items.select(F.explode("words").alias("word")).distinct(), "test_words")
    postings = _keyed(docs, DOC).select(*DOC, F.posexplode(words("text")).alias("position", "word"))
    return stage(spark, postings.join(wanted, "word", "left_semi"), "postings")


def _rarest(index: DataFrame, items: DataFrame, length: int, most: int) -> DataFrame:
    """For every window of an item its rarest words: ``word`` and its ``offset`` in the item, each once."""
    counts = index.groupBy("word").count()
    placed = items.select(*ITEM, F.size("words").alias("n"), F.posexplode("words").alias("offset", "word")).join(
        counts, "word", "left").withColumn("found", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word"))
    ahead = Window.partitionBy(*ITEM).orderBy("offset").rowsBetween(0, length - 1)
    windows = placed.withColumn("window", F.collect_list("found").over(ahead))
    whole = windows.where((F.size("window") == length) | (F.col("offset") == 0))
    return whole.select(*ITEM, F.explode(F.slice(F.array_sort("window"), 1, most)).alias("rare")).select(
        *ITEM, "rare.offset", "rare.word").distinct()


def phrase_matches(spark: SparkSession, docs: DataFrame, index: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Exact matches of any ``length`` consecutive words of an item, or of a whole shorter item.

    One row per document, item and alignment: ``begins`` lists the document positions at which a matching
    window begins, ``span`` is its length in words and ``n_words`` the document's.
    """
    rare = stage(spark, _rarest(index, items, length, 2), "rare_words")
    aligned = index.join(rare, "word").groupBy(*DOC, *ITEM, (F.col("position") - F.col("offset")).alias("shift")).agg(
        F.count("*").alias("agreeing"))
    parts = items.select(*ITEM, F.col("words").alias("phrase"), F.least(F.size("words"), F.lit(length)).alias("span"))
    likely = aligned.join(parts, _same(aligned, parts, ITEM)).where(F.col("agreeing") >= F.least(F.lit(2), F.col("span")))
    likely = stage(spark, likely.select(*DOC, parts["item_id"], "shift", "phrase", "span"), "alignments")
    # The documents to read again are few, and their keys alone make a small table to pick them by.
    wanted = stage(spark, likely.select(*DOC).distinct(), "aligned_documents")
    texts = _keyed(docs, DOC)
    texts = texts.join(wanted, _same(texts, wanted, DOC), "left_semi").select(*DOC, words("text").alias("words"))
    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("phrase"), F.size("words") - F.col("shift")) - F.col("span")
    window = lambda of, at: F.slice(of, at + 1, F.col("span"))
    begins = F.filter(F.sequence(first, last), lambda k: window("words", k + F.col("shift")) == window("phrase", k))
    matches = texts.join(likely, _same(texts, likely, DOC)).where(first <= last).select(
        texts["doc_id"], texts["doc_key"], F.size("words").cast("bigint").alias("n_words"), "item_id", "span",
        F.transform(begins, lambda k: k + F.col("shift")).alias("begins"))
    return matches.where(F.size("begins") > 0)


def proximity_matches(index: DataFrame, items: DataFrame, within: int | Column) -> DataFrame:
    """Documents that hold all distinct words of an item, in any order, within so many positions of its rarest word.

    One row per document, item and position of the rarest word.  ``within`` may be computed from an item's ``words``.
    The common words are only looked up where the two rarest are near each other.
    """
    spark = index.sparkSession
    within = within if isinstance(within, Column) else F.lit(within)
    terms = items.select(*ITEM, within.cast("int").alias("within"), F.size(F.array_distinct("words")).alias("n"),
                         F.explode(F.array_distinct("words")).alias("word"))
    found = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")
    rare = terms.join(index.groupBy("word").count(), "word", "left").groupBy(*ITEM, "within", "n").agg(
        F.slice(F.array_sort(F.collect_list(found)), 1, 2).alias("rare")).where(F.col("rare")[0]["count"] > 0)
    rare = stage(spark, rare.select(*ITEM, "within", "n", F.element_at("rare", 1)["word"].alias("word"),
                                    F.element_at("rare", -1)["word"].alias("next")), "rarest_words")
    # A struct of id and key also equals itself where the id is null.
    placed = index.select(F.struct(*DOC).alias("doc"), "word", "position", F.floor(F.col("position") / STRETCH).alias("stretch"))
    ends = [F.floor((F.col("anchor") + side * F.col("within")) / STRETCH) for side in (-1, 1)]
    near = lambda a, b, word: ((a["doc"] == b["doc"]) & (a[word] == b["word"]) & (a["stretch"] == b["stretch"])
                               & (F.abs(b["position"] - a["anchor"]) <= a["within"]))
    anchors = placed.drop("stretch").join(rare, "word").select("doc", *ITEM, "within", "n", "next", F.col("position").alias("anchor"))
    anchors = anchors.withColumn("stretch", F.explode(F.sequence(*ends)))
    seconds = placed.join(rare.select(F.col("next").alias("word")).distinct(), "word", "left_semi")
    likely = stage(spark, anchors.join(seconds, near(anchors, seconds, "next"), "left_semi").select(
        "doc", *ITEM, "within", "n", "anchor").distinct(), "near_pairs")
    nearby = placed.join(likely.select("doc").distinct(), "doc", "left_semi")
    wanted = likely.withColumn("stretch", F.explode(F.sequence(*ends))).join(terms.select(*ITEM, "word"), ITEM)
    return wanted.join(nearby, near(wanted, nearby, "word")).groupBy(wanted["doc"], *ITEM, "n", "anchor").agg(
        F.countDistinct(wanted["word"]).alias("found")).where("found = n").select("doc.*", *ITEM, "anchor")


def index_for(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index of the words of a benchmark, and its items."""
    items = stage(spark, test_items(benchmark), "test_items")
    return build_index(spark, docs, items), items


def contamination(spark: SparkSession, docs: DataFrame, index: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Per document with a match: ``n_words``, ``n_hit`` of them in matching windows, and the ``items`` these come from."""
    matches = stage(spark, phrase_matches(spark, docs, index, items, length).distinct(), "matches")
    spans = F.flatten(F.transform("begins", lambda k: F.sequence(k, k + F.col("span") - 1)))
    hits = matches.select(*DOC, F.explode(F.array_distinct(spans)).alias("position")).distinct().groupBy(*DOC).agg(
        F.count("*").alias("n_hit"))
    found = matches.groupBy(*DOC).agg(F.first("n_words").alias("n_words"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    return stage(spark, hits.join(found, _same(hits, found, DOC)).select(
        hits["doc_id"], hits["doc_key"], "n_words", "n_hit", F.array_sort("items").alias("items")), "contamination")


def is_contaminated(min_percent: int) -> Column:
    """Whether hits make up at least so many hundredths of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def judge(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, length: int = 13, min_percent: int = 5,
          reworded: bool = False) -> DataFrame:
    """Per document its words, hit words, items and whether it is contaminated.

    With ``reworded``, ``near_items`` lists the items of which all words stand close together, in any order and with up
    to half as many others between them.  These don't count as hits.
    """
    index, items = index_for(spark, docs, benchmark)
    found = contamination(spark, docs, index, items, length).drop("n_words")
    counted = _keyed(docs, DOC).select(*DOC, F.size(words("text")).cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    judged = counted.join(found, _same(counted, found, DOC), "left").select(
        counted["doc_id"], counted["doc_key"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items")).withColumn("contaminated", is_contaminated(min_percent))
    if not reworded:
        return judged.drop("doc_key")
    near = proximity_matches(index, items, F.ceil(1.5 * F.size("words"))).groupBy(*DOC).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("near_items"))
    near = stage(spark, near, "near_items")
    return judged.join(near, _same(judged, near, DOC), "left").select(
        judged["doc_id"], "n_words", "n_hit", "items", "contaminated", F.coalesce("near_items", none).alias("near_items"))


def decontaminate(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, length: int = 13,
                  min_percent: int = 5) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    found = contamination(spark, docs, *index_for(spark, docs, benchmark), length).where(is_contaminated(min_percent))
    found = stage(spark, found.select(*DOC), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.isnull("doc_id"), "text").alias("doc_key"))
    return rows.join(found, _same(rows, found, DOC), "left_anti").select("row.*")
