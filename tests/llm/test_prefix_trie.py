"""The prefix trie against one built in memory, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from corate.llm.prefix_trie import build_trie, ends_digest


def made_up() -> dict[int, list[tuple[str, str]]]:
    """Invented chats: shared beginnings, many copies of one, chats without turns, and one that holds half of all turns."""
    draw = random.Random(4)
    chats = {k: [(draw.choice(["user", ""]), draw.choice(["hi", "hé", ""])) for _ in range(draw.randint(0, 7))] for k in range(1, 120)}
    chats |= {k: [("user", "hello"), ("bot", "hello"), ("user", "bye")] for k in range(200, 240)}
    return chats | {150: [("user", str(k // 40)) for k in range(300)], 151: [("user", str(k // 40)) for k in range(260)]}


def trie_of(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for chat, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(chat)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n], len(ends[n]),
                   min(ends[n], default=-1)) for n, m in members.items())


@pytest.mark.parametrize("most_bits", [25, 4])
def test_trie(spark, most_bits):
    chats = made_up()
    rows = [(c, k or None, role or None, text or None, 1) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no chat", 1))
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,), (7,)], "conv_id int")
    trie = build_trie(spark, turns, ids, most_bits)
    assert sorted(tuple(-1 if x is None else x for x in r) for r in trie.nodes.collect()) == trie_of(chats)
    copies = {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digest(trie.ends).collect()}
    assert copies[200, 3] == hashlib.sha256(",".join(map(str, range(200, 240))).encode()).hexdigest()
    assert set(copies) == {r[:2] for r in trie_of(chats) if r[7] > 1}


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert build_trie(spark, none, none.select("conv_id")).nodes.count() == 0
    some = spark.createDataFrame([(5,), (3,)], "conv_id int")
    trie = build_trie(spark, none, some)
    assert [tuple(r) for r in trie.nodes.collect()] == [(3, 0, None, 2, 0, 1, 0, 2, 3)]
    assert ends_digest(trie.ends).collect()[0].ends_sha256 == hashlib.sha256(b"3,5").hexdigest()
