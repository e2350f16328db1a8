import os
import random
from pathlib import Path

import pytest
from texts import documents, odd_documents

from carewise.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_counts_equal_whole_text_encoding(model):
    counter = TokenCounter(model)
    assert counter.by_word and len(counter.whole) > 20_000
    rng = random.Random(7)
    parts = ["the", "The", " ", "  ", "\n", "\t", "\r\n", "é", "中文", "\U0001f600", "▁", "<s>", "</s>", "<0x0A>", "1234"]
    parts += ["unbelievable", " ", "x" * 90, "don't", "{\r", "\x00", "​", "<unk>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(2000)]
    assert [counter.count(t) for t in texts] == [len(counter.processor.encode(t)) for t in texts]


def test_forgetting_words_changes_nothing(model, monkeypatch):
    monkeypatch.setattr("carewise.llm.token_counts.REMEMBERED_WORDS", 1)
    counter = TokenCounter(model)
    texts = ["zyxel qwrtz", "zyxel plmok qwrtz"] * 3
    assert [counter.count(t) for t in texts] == [len(counter.processor.encode(t)) for t in texts]


def test_odd_rows(spark, model):
    docs = odd_documents(spark).selectExpr("*", "'x' AS n_tokens", "1 AS id")
    counter = TokenCounter(model)
    got = {(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, model).collect()}
    want = {(r.doc_id, len((r.text or "").encode()), len(counter.processor.encode(r.text or ""))) for r in docs.collect()}
    assert got == want
    assert count_tokens(documents(spark, []), model).collect() == []
