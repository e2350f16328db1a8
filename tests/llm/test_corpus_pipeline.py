import os
import random
import sys

from texts import SCHEMA

sys.path.insert(0, os.path.join(os.path.dirname(__file__), "..", ".."))

import corpus_pipeline

ENGLISH = "the of and with this that house water people under little every other again".split()


def test_stages_take_effect(spark, tmp_path):
    """The secret in these texts is made up for the test."""
    rng = random.Random(11)
    prose = lambda n: " ".join(rng.choices(ENGLISH, k=n))
    question = "which river runs past the old mill and then turns north again"
    texts = [prose(120) for _ in range(12)]
    texts += [texts[0], f"{prose(60)} {question} {prose(60)}", f"{prose(80)} password=abc123def456", "123 456", None]
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == [*range(12), 13, 14]
    assert "river" not in left[13].text and left[13].n_chars == len(left[13].text)
    assert left[14].text.endswith(" [secret]")
    assert all(left[i].text == texts[i] for i in range(12))
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(left) and all(0 < r.taken <= 3 * r.size for r in mixed)
