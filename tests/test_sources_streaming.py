"""Sinks, raw-text parsing, ingestion reruns and change-feed restarts."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F
from corate.plans import files
from corate.plans.inputs import clean_train
from corate.sources import rating_text
from corate.sources.tables import FEED, read_table


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"corate-{prefix}-")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_header_lines_are_dropped_wherever_they_occur(spark):
    # Made-up raw lines covering the dirty forms of the rating files.
    lines = _lines(spark, [
        ("train/a.csv", 1, "\ufeffuser_id, business_id, stars"), ("train/a.csv", 2, "u1,b1,4.0"),
        ("train/a.csv", 3, "user_id, business_id, stars"), ("train/a.csv", 4, ""), ("train/a.csv", 5, "u2, b2, 3.0\r"),
        ("train/a.csv", 6, "u3,b3,five"), ("train/a.csv", 7, "u4,b4,4,5"), ("train/a.csv", 8, "u5,b5"),
        ("train/a.csv", 9, "u6,b6,7.0"), ("train/a.csv", 10, "u7,b7,NaN"), ("train/a.csv", 11, ",b8,2.0"),
        ("val/b.csv", 1, "u1,b1,4"),
    ])
    parsed = {(r.file, r.line_no): (r.user_id, r.business_id, r.stars)
              for r in rating_text.read_ratings(lines).collect()}
    assert parsed == {("train/a.csv", 2): ("u1", "b1", 4.0), ("train/a.csv", 5): ("u2", "b2", 3.0),
                      ("train/a.csv", 9): ("u6", "b6", 7.0), ("train/a.csv", 11): ("", "b8", 2.0),
                      ("val/b.csv", 1): ("u1", "b1", 4.0)}
    valid = {(r.file, r.line_no, r.side) for r in rating_text.valid_ratings(lines).collect()}
    assert valid == {("train/a.csv", 2, "train"), ("train/a.csv", 5, "train"), ("val/b.csv", 1, "val")}
    reasons = {r.line_no: r.reason for r in rating_text.validate_lines(lines).where("reason IS NOT NULL").collect()}
    assert reasons == {6: "unreadable stars", 7: "wrong field count", 8: "wrong field count",
                       9: "stars out of range", 10: "unreadable stars", 11: "empty id"}


def test_ingest_rerun_adds_no_line_twice(spark, small_dir):
    out = _fresh("ingest")
    lines = read_table(spark, small_dir, "rating_lines")
    first = rating_text.ingest(spark, lines, f"{out}/ratings", f"{out}/quarantine").count()
    second = rating_text.ingest(spark, lines, f"{out}/ratings", f"{out}/quarantine").count()
    assert first == second == rating_text.valid_ratings(lines).count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == q.select("file", "line_no").distinct().count() > 0


def test_similar_pairs_file_round_trip_header_and_order(spark, tables_dir):
    out = _fresh("pairs")
    back = files.write_similar_pairs(spark, tables_dir, out_dir=out)
    parts = sorted(glob.glob(os.path.join(out, "similar_pairs", "part-*")))
    text = [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
    headers = [t for t in text if t.startswith("business_id_1")]
    assert headers == text[:1] == ["business_id_1, business_id_2, similarity"]
    data = [t.split(",") for t in text if not t.startswith("business_id_1")]
    assert all(len(d) == 3 for d in data)
    firsts = [d[0] for d in data]
    assert firsts == sorted(firsts, key=lambda s: s.encode("utf-8"))
    from corate.operators.jaccard import exact_jaccard_pairs
    want = {(r.business_id_1, r.business_id_2, r.similarity)
            for r in exact_jaccard_pairs(clean_train(spark, tables_dir)).collect()}
    assert {(r.business_id_1, r.business_id_2, r.similarity) for r in back.collect()} == want


def _split_feed(spark, small_dir, n_parts):
    """Write the feed as n parquet files in arrival order, in a fresh folder."""
    folder = _fresh("feed")
    feed = read_table(spark, small_dir, FEED)
    ordered = feed.withColumn("_part", F.ntile(n_parts).over(Window.orderBy("arrival_time", "event_id")))
    for k in range(1, n_parts + 1):
        ordered.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/stage/part{k}")
    return folder, feed.schema
