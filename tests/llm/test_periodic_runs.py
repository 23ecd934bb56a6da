"""Periodic runs against a brute-force search of every period, on made-up words."""

from __future__ import annotations

import random

from corate.llm.periodic_runs import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, end)) for q in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up() -> list[str | None]:
    draw = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a"]
    for k in range(600):
        letters = "ab" if k % 2 else "abcé"
        words = draw.choices(letters, k=draw.randint(0, 40))
        if k % 3 == 0:
            cycle = draw.choices(letters, k=draw.randint(1, 9))
            words[5:5] = (cycle * 9)[:draw.randint(1, 9 * len(cycle))]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words * draw.choice([1, 1, 1, 4])))
    return [*texts, "over and over " * 20_000, texts[-1]]


def test_runs_and_collapsed_texts(spark):
    texts = made_up()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = docs.select("doc_id", periodic_runs("text").alias("found")).collect()
    for row in got:
        words = (texts[row.doc_id] or "").split()
        if len(words) > 1000:
            assert [tuple(r) for r in row.found.runs] == [(0, 60_000, 3)] and row.found.collapsed == "over and over"
            continue
        runs = all_runs(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.found.runs] == runs
        assert row.found.collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    assert docs.where("doc_id < 0").select(periodic_runs("text")).count() == 0
