"""Operators against brute force on small made-up rows: nulls, empty and long texts, repeats, clashing columns."""

from __future__ import annotations

import binascii
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import jobs, rans
from corate.llm.html_text import main_text
from corate.llm.language_model import score_texts
from corate.llm.mixing import mix, mixed_sizes, source_targets
from corate.llm.phrase_index import build_index, decontaminate, judge, proximity_matches, test_items as items_of
from corate.llm.repetition import repetition
from corate.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_sets
from corate.llm.token_files import TextEncoder, read_token_files, write_token_files
from corate.session import scratch_path, stage

WORD = r"[^\x20\x09-\x0D]+"
lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")


def rows() -> list[tuple]:
    """Invented texts with exact and near copies, repeated lines, odd characters, and columns named like internal ones."""
    pick = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)] + ["the", "É", "Über", "a|b", "100%"]
    texts = [None, "", " \n\t", "one", "The the THE", "tiny Text here"]
    for _ in range(25):
        words = pick.choices(vocabulary, k=pick.randint(12, 90))
        texts += [" ".join(words), " ".join([*words, "end"]), "\n".join([" ".join(words[:9])] * 3)]
    texts += [texts[8], texts[8], " ".join(pick.choices(vocabulary, k=6000))]
    found = [(k, t, pick.choice(["s1", "s2", "s3", None]), f"x{k}", k % 3) for k, t in enumerate(texts)]
    return [*found, found[9], (None, "a text without an id but with more than ten words in it", "s1", "y", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return stage(spark, spark.createDataFrame(rows(), "doc_id bigint, text string, source string, row string, size int"), "made_up")


def collected(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_repetition_counts(docs):
    def count(text):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))

    got = docs.select("doc_id", repetition("text").alias("r")).select(
        "doc_id", "r.n_words", "r.word_chars", "r.n_symbols", "r.n_dup_lines", "r.n_repeat_words")
    assert collected(got) == sorted(((r[0], *count(r[1])) for r in rows()), key=repr)
    verdicts = {r[0]: r[1] for r in docs.select("doc_id", repetition("text")["kept"]).collect()}
    assert verdicts[6] and not verdicts[0] and not verdicts[8]  # plain, null, one line three times


def test_near_sets_equal_all_pairs():
    random_bits = np.random.default_rng(3)
    prints = np.unique(random_bits.integers(0, 2**63, 60, dtype=np.uint64)[random_bits.integers(0, 60, 900)]
                       ^ (np.uint64(1) << random_bits.integers(0, 64, 900).astype(np.uint64)))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    reach = near
    while not np.array_equal(wider := (reach.astype(int) @ reach.astype(int)) > 0, reach):
        reach = wider
    for tile in (7, 64, 5000):
        child, root = near_sets(prints, 2, tile)
        top = dict(zip(child.tolist(), root.tolist()))
        sets = np.array([top.get(p, p) for p in prints.tolist()], dtype=np.uint64)
        assert np.array_equal(sets[:, None] == sets[None], reach)


def test_simhash_components(spark, docs):
    marked = stage(spark, docs.select("doc_id", fingerprint("text", 4).alias("fingerprint")), "test_marked")
    prints = [(r.doc_id, r.fingerprint % 2**64) for r in marked.collect()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, prints):
        least[g] = min(x for x in (least.get(g), doc_id) if x is not None) if (least.get(g), doc_id) != (None, None) else None
    got = marked.join(near_duplicates(spark, marked, 4), "fingerprint").select("doc_id", "component_id")
    assert collected(got) == sorted(((p[0], least[g]) for g, p in zip(group, prints)), key=repr)
    kept = keep_one_of_each(spark, docs, 4, 4)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_language_model(spark, docs):
    train = lambda k: k is None or k % 7 != 2
    texts = [(r[0], ["<", *re.findall(WORD, lower(r[1])), "<"]) for r in rows()]
    one, two = Counter(), Counter()
    for k, words in texts:
        if train(k):
            one.update(words[1:])
            two.update(zip(words, words[1:]))
    total, types = sum(one.values()), len(one)
    chance = lambda w: (one[w] + 1) / (total + types + 1)
    want = sorted(((k, len(w) - 1, sum(one[x] > 0 for x in w[1:]), total, round(sum(math.log10(chance(x)) for x in w[1:]), 4),
                    round(sum(math.log10((two[a, x] + 9 * chance(x)) / (one[a] + 9)) for a, x in zip(w, w[1:])), 4))
                   for k, w in texts), key=repr)
    from pyspark.sql import functions as F
    flag = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    got = score_texts(spark, docs, flag, 2, 9.0).collect()
    assert sorted(((*tuple(r)[:4], round(r[4], 4), round(r[5], 4)) for r in got), key=repr) == want
    longer = score_texts(spark, docs, flag, 3, 9.0).agg(F.sum("score")).first()[0]
    assert sum(r[5] for r in got) < longer < 0  # three-word contexts know the copies better


def test_contamination(spark, docs):
    long = next(r[1] for r in rows() if r[1] and len(r[1].split()) > 40)
    passages = [(1, " ".join(long.split()[3:30])), (1, " ".join(long.split()[3:30])), (2, "tiny text"), (3, None), (None, "ONE"), (4, "?!")]
    benchmark = spark.createDataFrame(passages, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    want = []
    for doc_id, text, *_ in rows():
        words, hit, items = split(text), set(), set()
        for item, phrase in passages:
            phrase = split(phrase)
            n = min(13, len(phrase))
            for k in range(len(phrase) - n + 1) if n else ():
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == phrase[k:k + n]:
                        hit.update(range(j, j + n))
                        items |= {str(item)} - {"None"}
        want.append((doc_id, len(words), len(hit), sorted(items), len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert collected(judge(spark, docs, benchmark)) == sorted(want, key=repr)
    kept = decontaminate(spark, docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not w[4] for w in want)
    items = items_of(benchmark)
    near = proximity_matches(build_index(spark, docs, items), items.where("item_id = 2"), 3)
    assert [r.doc_id for r in near.collect()] == [5]


def test_reworded_passages_are_listed(spark):
    passage = [f"w{k}" for k in range(20)]
    filler = ["other"] * 200
    texts = [passage, passage[::-1], [x for w in passage for x in ((w, "new") if w in passage[::3] else (w,))],
             passage[:10] + filler + passage[10:], passage[:19], filler + passage[10:] + passage[:10]]
    docs = spark.createDataFrame([(k or None, " ".join(t)) for k, t in enumerate(texts)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, "w3 unseen")], "item_id int, text string")
    got = {r.doc_id: (r.n_hit, r.near_items) for r in judge(spark, docs, benchmark, reworded=True).collect()}
    assert got == {None: (20, ["7"]), 1: (0, ["7"]), 2: (0, ["7"]), 3: (0, []), 4: (19, []), 5: (0, ["7"])}


def test_mixing(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 40)], "source string, size bigint")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1 over 1550 words: a and null stop at 30 and 120, the rest is shared 2 to 3.
    assert got["a"] == 30 and got[None] == 120 and got["b"] == pytest.approx(560) and got["c"] == pytest.approx(840)
    first, again = (collected(mixed_sizes(spark, docs)) for _ in range(2))
    assert first == again and len(first) == len(rows()) and all(r[4] <= 3 * r[1] for r in first)
    mixed = mix(spark, docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(WORD, r.text or "")) for r in mixed.collect()) == sum(r[4] for r in first)


@pytest.mark.parametrize("count", [0, 1, 255, 256, 700, 300_000])
def test_coder_round_trip(count):
    values = np.random.default_rng(count).zipf(1.3, count).clip(0, 60_000).astype(np.uint32)
    table = rans.Table.fit(values)
    block = rans.encode(values, table)
    for k in range(len(block.states)):
        assert np.array_equal(rans.decode(block, table, table.slots(), k), values[k * rans.CHECKPOINT_STEPS * block.lanes:])


def test_token_files(spark, docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain = Tokenizer.from_file(file)
    ids = lambda t: plain.encode(t or "", add_special_tokens=False).ids
    odd = ["a  b\n\n c", "½²Ⅷ一ा é_!'s'll", "\x1c \x85\xa0x", "<|endoftext|> x", "\U00013fb6泟", "1٣ 𝟘😀"]
    assert TextEncoder(file).encode(pa.array(odd))[0].tolist() == [k for t in odd for k in ids(t)]
    path = scratch_path(spark, "test_tokens")
    write_token_files(docs, path, file)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows()), key=lambda k: -1 if k is None else k)
    at, texts = 0, {r[0]: r[1] for r in rows()}
    for r in got:
        want = [*ids(texts[r.doc_id]), 0]
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == want
        at += len(want)


def test_main_text():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div>
    <div class="content"><h2>Title  here</h2><p>First long paragraph with <a href=x>a link</a> and more words to read.
    <ul><li>one<li>two</ul><div class=comments><p>A long reader comment that goes on and on and on for many characters.</p>
    </div><p>Second paragraph &amp; the end of the story, also long enough.</div><div><a href=1>More</a></div>
    <form>Sign up</form><script>var t = "</p>";</script><footer>c</footer>"""
    assert main_text(page).split("\n") == [
        "Title here", "First long paragraph with a link and more words to read.", "one", "two",
        "Second paragraph & the end of the story, also long enough."]
    assert [main_text(x) for x in ("", "<p></p>", "plain", "<p>a<!-- b")] == ["", "", "plain", "a"]


def test_main_text_beside_the_densest_article():
    first, second = ("<p>" + "A long sentence of the story that goes on. " * n + "</p>" for n in (9, 5))
    links = "<ul>" + "<li><a href=x>Another story to read</a></li>" * 4 + "</ul>"
    page = f"<body><main><h1>Title</h1><article>{first * 4}</article>{links}<article>{second * 2}<p>The end.</p></article></main>Imprint"
    lines = main_text(page).split("\n")
    assert lines[0] == "Title" and lines[-1] == "The end." and len(lines) == 8
    wrapped = f"<main>By a writer<div>{first * 3}</div>{links}<div>Last words.</div></main>"
    lines = main_text(wrapped).split("\n")
    assert lines[0] == "By a writer" and lines[-1] == "Last words." and len(lines) == 5


def test_names_do_not_hide_the_text():
    story = "<p>" + "A long sentence of the story that goes on. " * 9 + "</p>"
    article = f"""<article>{story}<h2 id="related-work">Related work</h2>{story}<section id="social-history"><h3>Past</h3>{story}
    </section><section id="cookies">{story}</section><div class="social-links">Tell others</div></article>"""
    teaser = '<div class="related"><article><p>Teaser of another story</p></article></div>'
    for holder in ("layout has-sidebar", "sidebar", "page-banner"):
        lines = main_text(f'<div class="{holder}">{article}</div>{teaser}').split("\n")
        assert len(lines) == 6 and lines[1] == "Related work" and lines[3] == "Past"
    nested = f'<div class="sidebar"><div class="banner">{article}</div></div>'
    assert len(main_text(nested).split("\n")) == 6
    comments = f'<div id="comments">{"<article><p>A reader says so.</p></article>" * 50}</div>'
    assert main_text(f"<div>{story * 3}</div>{comments}").count("\n") == 2


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    from pyspark.sql import functions as F
    for frame in (none.select(repetition("text")), keep_one_of_each(spark, none, 4, 4), mix(spark, none),
                  judge(spark, none, benchmark), score_texts(spark, none, F.lit(True))):
        assert frame.count() == 0
    assert decontaminate(spark, docs, benchmark).count() == len(rows())
    path = scratch_path(spark, "test_no_tokens")
    write_token_files(none, path, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    assert read_token_files(spark, path).count() == 0


def test_main_word_of_a_name_decides():
    story = "<p>" + "A long sentence of the story that goes on. " * 9 + "</p>"
    names = ("reader-comments", "user-comments", "article-comments", "comment-thread", "newsletter-signup", "sponsored-content",
             "adsbygoogle", "gdpr-notice")
    for name in names:
        aside = f'<div class="{name}"><p>Something else that is long enough to look like a part of the story itself.</p></div>'
        assert main_text(f"<article>{story}{aside}{story}</article>").count("\n") == 1, name
        assert main_text(f"<div>{story}{story}</div>{aside}").count("\n") == 1, name
    kept = "".join(f'<div class="{name}">{story}</div>' for name in ("social-history", "related-work", "with-comments", "cookie-recipes"))
    assert main_text(f"<article>{story}{kept}</article>").count("\n") == 4
