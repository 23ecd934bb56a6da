"""Rows are numbered and summed up in ranges also where a session leaves the number of shuffle partitions to Spark."""

from __future__ import annotations

from datetime import datetime

import pytest

from corate.operators.ids import global_rank, running_totals
from corate.plans import  similarity


@pytest.fixture
def unset_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_global_rank(spark, unset_partitions):
    ids = spark.createDataFrame([("b",), ("a",), ("c",)], "id string")
    assert {r.id: r.idx for r in global_rank(ids, ["id"]).collect()} == {"a": 0, "b": 1, "c": 2}


def test_running_totals(spark, unset_partitions):
    rows = spark.createDataFrame([("g", 1, 5), ("g", 2, 7), ("h", 1, 3)], "g string, k int, v int")
    assert {(r.g, r.k): r.v_before for r in running_totals(rows, ["g"], ["k"], ["v"]).collect()} == {("g", 1): 0, ("g", 2): 5, ("h", 1): 0}


@pytest.fixture(scope="module")
def few_ratings(spark, tmp_path_factory):
    """Made-up ratings of five businesses, two of them with the same raters, as tables, raw lines and a feed."""
    rows = [(f"u{u}", f"b{b}", float(1 + (u * b) % 5)) for u in range(8) for b in range(5) if b < 2 or (u + b) % 3]
    train, held_out = [r for k, r in enumerate(rows) if k % 7], rows[::7]
    lines = [(f"{name}/ratings-00000.csv", k, ",".join(map(str, r))) for name, part in (("train", train), ("val", held_out)) for k, r in enumerate(part)]
    changes = [(f"e{k}", *r, "rate", datetime(2024, 1, 1 + k), datetime(2024, 1, 1 + k)) for k, r in enumerate(train[:20])]
    rating = "user_id string, business_id string, stars double"
    folder = str(tmp_path_factory.mktemp("few_ratings"))
    for name, part, schema in (("train_ratings", train, rating), ("holdout_ratings", held_out, rating),
                               ("rating_lines", lines, "file string, line_no long, line string"),
                               ("rating_feed", changes, f"event_id string, {rating}, action string, event_time timestamp, arrival_time timestamp")):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
