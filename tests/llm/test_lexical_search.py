"""The dual-tree search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carewise.llm import lexical_search
from carewise.llm.lexical_search import search_documents
from texts import documents, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def all_scores(docs, items, k):
    """(item, rank, document, score), every document being scored for every item."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    held = {}
    for item, text in items:
        held.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in held.items():
        scores = []
        for doc, c in counts:
            length = 10 + (90 * sum(c.values()) * n // total if total else 0)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in wanted & c.keys()
            )
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def found(docs, wanted, k=10):
    return sorted((tuple(r) for r in search_documents(docs, wanted, k).collect()), key=str)


@pytest.mark.parametrize("block_bytes, chunk_cells", [(1 << 18, 1 << 21), (400, 3000)])
def test_matches_scoring_all_pairs(spark, monkeypatch, block_bytes, chunk_cells):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CHUNK_CELLS", chunk_cells)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]

    def text(n):
        return " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(n))

    texts = [text(rng.randint(1, 60)) for _ in range(700)]
    texts += texts[:30]  # copies have equal scores and rank by id
    wanted = [(i, text(rng.randint(1, 15))) for i in range(45)]
    assert found(documents(spark, texts), items(spark, wanted), 7) == all_scores(list(enumerate(texts)), wanted, 7)


def test_odd_documents_and_items(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    wanted = [(1, "the same ROW"), (1, "twice"), (2, None), (3, "?!"), (None, "a row without an id"), (4, "中文 ipsum"), (4, "中文 ipsum")]
    clashing = docs.withColumns({"item_id": F.lit("x"), "rank": F.lit(0), "score": F.lit(0)})
    assert found(clashing, items(spark, wanted)) == all_scores(rows, wanted, 10)


def test_nothing_to_search(spark):
    docs = odd_documents(spark)
    empty = search_documents(docs, items(spark, [(1, None)]))
    assert empty.columns == ["item_id", "rank", "doc_id", "score"] and empty.count() == 0
    assert found(docs.limit(0), items(spark, [(1, "row")])) == []
