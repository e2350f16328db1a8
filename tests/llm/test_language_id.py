import itertools
import random

import numpy as np
from pyspark.sql import functions as F
from texts import documents, odd_documents

from carewise.llm.language_id import keep_languages, learn_languages, tag_languages
from carewise.llm.word_crf import chain_marginals, word_features

WORDS = {"en": "the cat and this house with thing".split(), "fr": "le chat et cette maison avec chose".split()}


def corpus(spark, n=120):
    rng = random.Random(1)
    langs = {i: ("en", "fr")[i % 2] for i in range(n)}
    return documents(spark, [" ".join(rng.choices(WORDS[langs[i]], k=30)) for i in range(n)], langs=langs)


def test_marginals_match_summing_over_all_paths():
    rng = np.random.default_rng(2)
    lengths, labels = [1, 4, 6, 3], 3
    scores, moves = rng.normal(size=(sum(lengths), labels)), rng.normal(size=(labels, labels))
    first = np.zeros(sum(lengths), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    got, *_ = chain_marginals(scores, moves, first)
    at = 0
    for n in lengths:
        want = np.zeros((n, labels))
        for path in itertools.product(range(labels), repeat=n):
            weight = np.exp(sum(scores[at + i, x] for i, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            want[np.arange(n), path] += weight
        assert np.allclose(got[at : at + n], want / want.sum(axis=1, keepdims=True))
        at += n


def test_learned_languages_and_switches(spark):
    tagger = learn_languages(corpus(spark))
    mixed = " ".join(WORDS["en"] * 3) + ". " + " ".join(WORDS["fr"])
    rows = {r.doc_id: r for r in tag_languages(documents(spark, ["the cat", "avec le chat", mixed, "12 !", None]), tagger).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["en", "fr", "en", "und", "und"]
    cut = len(" ".join(WORDS["en"] * 3))
    assert rows[2].parts == f"en:0:{cut},fr:{cut + 2}:{len(mixed)}" and rows[0].parts == ""
    assert 0.6 < rows[2].score < 0.9 and rows[3].score == 0
    kept = keep_languages(documents(spark, ["the cat", mixed, "12 !", None]), tagger, 0.9).collect()
    assert [r.text for r in kept] == ["the cat"]


def test_only_texts_without_a_letter_are_dropped(spark):
    docs = documents(spark, ["the cat", "le chat and this", "xyz", "12 !", None], langs={0: None, 1: None, 2: "en"})
    left = {r.doc_id: r.lang for r in keep_languages(docs, learn_languages(corpus(spark))).collect()}
    assert sorted(left) == [0, 1, 2] and left[0] == left[2] == "en" and left[1] in WORDS
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = keep_languages(unlabelled, learn_languages(unlabelled)).collect()
    assert {(r.doc_id, r.lang) for r in left} == {(0, None), (1, None), (2, None)}


def test_rare_languages_are_learned(spark):
    texts = ["the cat and this house"] * 3000 + ["le chat et cette maison"] * 2
    docs = documents(spark, texts, langs={3000: "fr", 3001: "fr"})
    assert learn_languages(docs, sample_documents=50).labels == ["en", "fr"]


def test_every_letter_counts(spark):
    assert word_features("a" * 70 + "b") != word_features("a" * 70 + "c")
    # Made-up texts without spaces: the last part, in other letters, is longer than the first.
    docs = documents(spark, ["абвг" * 50] * 30 + ["δεζη" * 50] * 30, langs={i: "xy"[i // 30] for i in range(60)})
    tagger = learn_languages(docs)
    (row,) = tag_languages(documents(spark, ["абвг" * 20 + "δεζη" * 50]), tagger).collect()
    assert row.lang_pred == "y" and row.parts == "x:0:80,y:80:280"


def test_whole_texts_are_learned(spark):
    start = "one and the same beginning " * 40
    docs = documents(spark, [start + "red green blue " * 9] * 30 + [start + "rot blau gelb " * 9] * 30, langs={i: "ed"[i // 30] for i in range(60)})
    rows = tag_languages(documents(spark, ["green blue", "gelb rot"]), learn_languages(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in rows} == {0: "e", 1: "d"}


def test_odd_rows(spark):
    tagger = learn_languages(corpus(spark, 20))
    docs = odd_documents(spark).selectExpr("*", "1 AS score", "2 AS parts")
    rows = tag_languages(docs, tagger).collect()
    assert len(rows) == 8 and sum(r.lang_pred == "und" for r in rows) == 3
    assert keep_languages(docs, tagger, 0.0).count() == 5
    assert tag_languages(docs.limit(0), tagger).collect() == []
    unlearned = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in tag_languages(docs, unlearned).collect()} == {"und"}
