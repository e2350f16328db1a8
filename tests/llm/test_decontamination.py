import random
import re

import numpy as np
import pytest
from texts import documents, odd_documents

from carewise.llm.decontamination import find_passages, remove_passages
from carewise.llm.fm_index import FMIndex

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, window):
    """Compare every window of every item with every place of the text."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            part = w[at : at + window]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(x for x in found if x is not None)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 3000)
    symbols[0] = 0
    index = FMIndex(symbols, 4, sample_rate=5)
    for length in (1, 2, 5):
        phrases = np.unique(rng.integers(1, 4, (60, length)), axis=0)
        which, low, high = index.search(phrases)
        found = {int(w): sorted(index.locate(np.arange(a, b)).tolist()) for w, a, b in zip(which, low, high, strict=True)}
        for i, phrase in enumerate(phrases):
            places = [p for p in range(3000 - length + 1) if (symbols[p : p + length] == phrase).all()]
            assert found.get(i, []) == places


def cases():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "c", "été", "x1"])
    items = [(str(i), " ".join(word() for _ in range(rng.choice([0, 1, 2, 3, 6, 9])))) for i in range(12)]
    items += [("3", "a b c a b"), (None, "c c b b"), ("n", None)]
    texts = [", ".join(word().upper() for _ in range(rng.choice([0, 1, 5, 40, 80]))) for _ in range(40)]
    return items, texts


def test_matches_brute_force(spark):
    items, texts = cases()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_passages(documents(spark, texts), benchmark, window=4).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == overlap(texts[r.doc_id], items, 4)
        assert sum(b - a for a, b in zip(r.spans[::2], r.spans[1::2], strict=True)) == r.n_hit


def test_blocks_of_a_large_benchmark_add_up(spark, monkeypatch):
    items, texts = cases()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = find_passages(documents(spark, texts), benchmark, window=4).collect()
    monkeypatch.setattr("carewise.llm.decontamination.BLOCK_BYTES", 60)
    assert sorted(find_passages(documents(spark, texts), benchmark, window=4).collect()) == sorted(whole)


def test_cut_leaves_the_rest(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    texts = [f"Before: it. {passage.title()}! After it.", passage, "clean text stays", None, ""]
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    left = {r.doc_id: r.text for r in remove_passages(documents(spark, texts), benchmark).collect()}
    assert left == {0: "Before: it. ! After it.", 2: "clean text stays", 3: None, 4: ""}


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([("q", "lorem ipsum dolor " * 4), ("e", "")], "item_id string, text string")
    found = find_passages(odd_documents(spark), benchmark).collect()
    assert len(found) == 8 and [r.n_hit for r in found if r.n_hit] == [60_000]
    nothing = find_passages(odd_documents(spark), benchmark.limit(0)).collect()
    assert {(r.n_hit, len(r["items"])) for r in nothing} == {(0, 0)}
    assert find_passages(odd_documents(spark).limit(0), benchmark).collect() == []


@pytest.mark.parametrize("copies", [200])
def test_many_copies_of_a_passage(spark, copies):
    passage = " ".join(f"w{i}" for i in range(60))
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    found = find_passages(documents(spark, [f"start {passage} end"] * copies), benchmark).collect()
    assert {(r.n_words, r.n_hit, tuple(r["items"])) for r in found} == {(62, 60, ("1",))}
