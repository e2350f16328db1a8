import random

from texts import documents, odd_documents

from carewise.llm.toxicity import learn_toxicity, score_toxicity


def test_document_labels_teach_which_sentence_is_to_blame(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    sentence = lambda *extra: " ".join(rng.sample([word() for _ in range(6)] + list(extra), 6 + len(extra)))
    texts, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        parts = [sentence() for _ in range(rng.randrange(1, 12))]
        if toxic:
            parts[rng.randrange(len(parts))] = sentence(rng.choice(["nastily", "vilest"]))
        texts.append(". ".join(parts))
        labels.append((i, int(toxic)))
    docs = documents(spark, texts)
    model = learn_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = sum((rows[i].score >= 0.5) == bool(y) for i, y in labels[300:])
    assert right >= 97
    blamed = [texts[i][rows[i].sentences[0] : rows[i].sentences[1]] for i, y in labels[300:] if y and rows[i].sentences]
    assert len(blamed) >= 17 and all("nastily" in b or "vilest" in b for b in blamed)

    odd = odd_documents(spark).selectExpr("*", "1 AS score")
    scored = score_toxicity(odd, model).collect()
    assert len(scored) == 8 and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in scored if r.doc_id in (1, 2, 3)} == {0.0}
    assert score_toxicity(odd.limit(0), model).collect() == []
    unlabelled = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score < 0.5 for r in score_toxicity(odd, unlabelled).filter("doc_id = 4").collect()} == {True}


def test_rare_toxic_labels_are_learned(spark):
    """One toxic document in a hundred; a sample in proportion would hold six of them."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [". ".join(" ".join(word() for _ in range(5)) + (" vilest" if i % 100 == part else "") for part in (0, 200)) for i in range(6000)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(6000)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, sample_documents=600)
    new = documents(spark, ["abcd efgh. Of all the vilest", "abcd efgh. Of all the finest"])
    scores = dict(score_toxicity(new, model).select("doc_id", "score").collect())
    assert scores[0] > 0.8 and scores[1] < 0.2, scores
