"""Recommendation lists and merged businesses against direct computation on made-up, skewed ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corate.operators import  ids
from corate.operators.components import connected_components
from corate.plans import twins

SCHEMA = "user_id string, business_id string, stars double"


def skewed_rows() -> list[tuple[str, str, float]]:
    """Made-up ratings: business b00 has every user, and user heavy has rated almost everything."""
    draw = random.Random(8)
    rows = {(f"u{u}", "b00"): float(draw.randint(1, 5)) for u in range(60)}
    rows |= {("heavy", f"b{b:02}"): float(draw.randint(1, 5)) for b in range(28)}
    rows |= {(f"u{draw.randrange(60)}", f"b{draw.randrange(30):02}"): float(draw.randint(1, 5)) for _ in range(400)}
    return [(u, b, s) for (u, b), s in rows.items()]


def test_components(spark):
    chain = [(f"c{k:04}", f"c{k + 1:04}") for k in range(1000)]
    star = [(f"s{k}", "s") for k in range(300)]
    odd = [("x", "x"), ("b", "a"), ("a", "b"), ("b", "é"), ("Z", "é"), (None, "a")]
    links = chain + star + odd
    random.Random(3).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()
    want = {f"c{k:04}": "c0000" for k in range(1, 1001)} | {f"s{k}": "s" for k in range(300)} | {"a": "Z", "b": "Z", "é": "Z"}
    assert {r.id: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_merged_ratings_keep_their_number(spark):
    rows = [("u1", "a", 1.0), ("u1", "b", 4.0), ("u1", "c", 4.0), ("u2", "a", 2.0), ("u2", "b", 2.0), ("u2", "c", 3.0), ("u3", "d", 5.0)]
    labels = [(1, "c ", "b"), (2, "b", "a"), (3, "a", "d"), (4, "b", "b"), (5, "b", "a")]
    clean = spark.createDataFrame(rows, SCHEMA)
    survivors = twins.surviving_ids(spark.createDataFrame(labels, "label_id int, business_id_1 string, business_id_2 string"), clean)
    assert {tuple(r) for r in survivors.collect()} == {("b", "a"), ("c", "a")}
    got = {(r.user_id, r.business_id): (r.stars, r.n_merged) for r in twins.merge_ratings(clean, survivors).collect()}
    assert got == {("u1", "a"): (3.0, 3), ("u2", "a"): (pytest.approx(7 / 3), 3), ("u3", "d"): (5.0, 1)}
