"""Classifiers by their accuracy on documents held out of training, and on small made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import jobs
from corate.llm.quality import N_FEATURES, FactorisationMachine, features
from corate.llm.toxicity import CharacterModel, fit_toxicity
from corate.llm.toxicity import features as toxic_features
from corate.llm.url_filter import fit_url_model, judge_urls, labelled_urls


@pytest.mark.parametrize("job, label, right", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, tables_dir, job, label, right):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").dropDuplicates(["doc_id"])
    rows = job(spark, tables_dir).join(labels, "doc_id").where("held_out").select("predicted", label, "score").collect()
    assert np.mean([r[0] == r[1] for r in rows]) >= right
    assert all(0 <= r.score <= 1 for r in rows)
    found = [r[0] for r in rows if r[1] == 1]
    print(f"{label}: {sum(found)} of {len(found)} found")


def test_disguised_words_are_restored():
    # Words made up for the test, spelled in ways that word lists miss.
    model = CharacterModel.fit(["stupid", "loser", "garden", "window", "paper", "summer", "letter"])
    assert [model.restore(w) for w in ("$tup1d", "l0ser", "stuuupid", "g.a.r.d.e.n", "summer")] == [
        "stupid", "loser", "stupid", "garden", "summer"]


def test_letters_set_apart_are_read_as_words():
    # Sentences made up for the test, spelled in ways that word lists miss.
    model = CharacterModel.fit(["a", "you", "idiot", "blöd", "so", "garden", "window", "paper", "summer", "letter"])
    words = {"a i d i o t": "a idiot", "you are y o u i d i o t !": "you are you idiot", "b l ö d": "blöd", "s o": "so",
             "you 1 d 1 0 t": "you idiot", "1 2 3 4": "1 2 3 4"}
    spaced, plain = (toxic_features(pa.array(list(texts)), model) for texts in (words, words.values()))
    for k in range(len(words)):
        assert set(plain.features[plain.owner == k]) <= set(spaced.features[spaced.owner == k])
    assert not np.isin(toxic_features(pa.array(["aidiot"]), model).features, spaced.features[spaced.owner == 0]).any()


def test_signs_at_the_edges_are_read_as_letters():
    # Words made up for the test, spelled in ways that word lists miss.
    model = CharacterModel.fit(["ass", "asshole", "garden", "window", "paper", "summer", "letter"])
    read = lambda word: set(toxic_features(pa.array([word]), model).features)
    assert read("a$$") == read("@$$!") == read("ass") and read("@$$hole,") == read("asshole")
    assert read("2024") != read(model.restore("2024")) and not read("***") and read("paper.") == read("paper")


def test_capitals_of_all_alphabets_count_as_small_letters():
    model = CharacterModel.fit(["blöd"])
    capitals, small = (toxic_features(pa.array([text]), model) for text in ("BLÖD ÉTÉ", "blöd été"))
    assert np.array_equal(capitals.features, small.features)


def test_words_of_unlabelled_documents_are_known(spark):
    # Texts made up for the test: the labelled ones hold the word in disguise only.
    texts = ["such a c1own", "a c|own again", "fine weather", "good paper"] + ["the clown came", "a clown went"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (3, 0)], "doc_id int, toxic int")
    characters = fit_toxicity(spark, docs, labels).characters
    assert [characters.restore(w) for w in ("c1own", "c|own")] == ["clown", "clown"]
    assert characters.count("clown") == 6 and characters.count("weath") == 1
    empty = fit_toxicity(spark, docs.where("doc_id < 0"), labels).characters
    assert empty.count("clown") == 0


def test_pairs_in_linear_time():
    machine = FactorisationMachine(0.5, np.arange(N_FEATURES) / N_FEATURES,
                                   np.random.default_rng(1).normal(size=(3, N_FEATURES)))
    rows = features(pa.array(["One two, THREE 4 two!", None, ""]))
    for k, margin in enumerate(machine.margin(rows)):
        at, x = rows.features[rows.owner == k], rows.values[rows.owner == k]
        pairs = (machine.vectors[:, at] * x).T @ (machine.vectors[:, at] * x)
        assert margin == pytest.approx(0.5 + (machine.weights[at] * x).sum() + np.triu(pairs, 1).sum())


def test_url_rules_and_model(spark):
    urls = ["http://A.example.NET/en/1?x", "http://example.net/de", "https://b.example.com/de/#t", "s://q.org/fr/", "http://x.net",
            "nothing", None, "http://casino-night.example.org/en/12", "http://weather.example.org/en/12?u=a://b/c"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, host string")
    got = judge_urls(pages, jobs.URL_RULES, fit_url_model(labelled_urls(spark)))
    assert got.columns == ["page_id", "url", "host", "judged"]
    found = [tuple(r.judged) for r in sorted(got.collect(), key=lambda r: r.page_id)]
    assert found[:4] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
                         ("b.example.com", "/de/", "example.com/de/", "block"), ("q.org", "/fr/", "org/fr/", "allow")]
    assert [f[:3] for f in found[4:7]] == [("x.net", "", None), ("", "", None), ("", "", None)]
    assert found[7:] == [("casino-night.example.org", "/en/12", None, "block"), ("weather.example.org", "/en/12", None, "allow")]


# Addresses unlike those the model learns from: well-known harmless sites, and hosts made up for the test.
HARMLESS = """wikipedia.org github.com nasa.gov bbc.co.uk python.org stackoverflow.com nytimes.com theguardian.com harvard.edu who.int
lemonde.fr spiegel.de elpais.com mozilla.org apache.org kernel.org arxiv.org jstor.org amazon.com ikea.com toyota.com siemens.com airbus.com
renfe.es imdb.com gutenberg.org loc.gov nhs.uk allrecipes.com chess.com duolingo.com openstreetmap.org""".split()
UNWANTED = """royal-casino-club.com onlinepokerroom.net bestbettingtips.io jackpotcity.example megaslots.biz sportsbets24.com freexxxmovies.net
hotadultvideos.com localescorts.net cheapviagraonline.com buy-pills-now.com replicawatches.shop spamlinks.info adserver7.net trackingpixel.io
bulkspammer.com casino-bonus-codes.co porntube.biz dailylotterywin.com steroidsdirect.com adultchatrooms.net pokerstarsclub.org
paydayloansfast.com gamblinghall.eu popunderads.com nudecams.tv sexdatingnow.com clicktracker.net slotsmania.com luckyroulette.org""".split()


def test_urls_unlike_the_labelled_ones(spark):
    model = fit_url_model(labelled_urls(spark))
    for form in ("https://{}", "http://www.{}/en/1", "https://{}/some/page.html?x=1"):
        rows = [(form.format(h), verdict) for hosts, verdict in ((HARMLESS, "allow"), (UNWANTED, "block")) for h in hosts]
        got = judge_urls(spark.createDataFrame(rows, "url string, want string"), {}, model).collect()
        for verdict in ("allow", "block"):
            assert np.mean([r.judged.verdict == verdict for r in got if r.want == verdict]) >= (0.95 if verdict == "allow" else 0.8)
        assert np.mean([r.judged.verdict == r.want for r in got]) >= 0.9
    odd = judge_urls(spark.createDataFrame([(None,), ("",), ("no address",)], "url string"), {}, model)
    assert [tuple(r.judged) for r in odd.collect()] == [("", "", None, "allow")] * 3
