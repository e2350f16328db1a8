import random
import re

from texts import documents, odd_documents

from carewise.llm.quality import judge_quality, measure, posteriors


def plain_measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(repeated),
    )


def test_measures_match_brute_force():
    rng = random.Random(3)
    parts = ["a", "b", "é#", "c|", " ", "\n", "\t", " ", " ", "dd "]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        assert measure(text)[:6] == plain_measure(text)


def test_disagreeing_rules_are_weighed():
    good = posteriors({(1, 1, 1): 900, (0, 0, 1): 60, (1, 1, None): 30, (None, None, None): 10})
    assert good[1, 1, 1] > 0.95 and good[0, 0, 1] < 0.05 and good[1, 1, None] > 0.9
    assert posteriors({}) == {}


def test_verdicts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(3, 9)))
    prose = [" ".join(word() for _ in range(80)) + ".\n" + " ".join(word() for _ in range(40)) for _ in range(60)]
    junk = [" ".join(word() + "%%%&&&" for _ in range(100)) for _ in range(5)]
    rows = {r.doc_id: r for r in judge_quality(documents(spark, [*prose, *junk, "too short", "a b c " * 50])).collect()}
    assert [i for i, r in rows.items() if r.kept] == [i for i in rows if i < 60]
    assert rows[65].base_failed and rows[66].base_failed and not rows[62].base_failed


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS kept", "2 AS n_words")
    rows = judge_quality(docs).collect()
    assert len(rows) == 8 and not any(r.kept for r in rows) and all(r.base_failed for r in rows)
    assert judge_quality(docs.limit(0)).collect() == []
