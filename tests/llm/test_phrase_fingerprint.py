"""Phrase fingerprints against a plain parse and exact shares of common phrases."""

import random

from pyspark.sql import functions as F

from carewise.llm.phrase_fingerprint import fingerprint_texts, fingerprints, likeness, phrase_hashes, phrases
from texts import documents, odd_documents


def plain_phrases(data: bytes) -> set[bytes]:
    known, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in known:
            known.add(data[start:end])
            start = end
    return known


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(n))


def test_phrases_and_their_hashes_match_a_plain_parse():
    texts = [b"", b"a", b"aaaaaaaa", b"abracadabra abracadabra", words(1, 400).encode(), "été 中文 été".encode()]
    parsed = [phrases(t) for t in texts]
    plain = [plain_phrases(t) for t in texts]
    assert [len(p) for p in parsed] == [len(p) for p in plain]
    hashes = phrase_hashes(parsed)
    # Equal phrases of different texts have equal hashes, and different ones have different hashes.
    assert len(set(hashes.tolist())) == len(set().union(*plain))


def test_likeness_estimates_the_share_of_common_phrases(spark):
    base = words(1, 900)
    others = [base, base[: len(base) // 2] + words(2, 450), words(3, 900), ""]
    made = fingerprint_texts(documents(spark, [base, *others]))
    first = made.filter("doc_id = 0").select(F.col("fingerprint").alias("base"))
    got = dict(made.filter("doc_id > 0").crossJoin(first).select("doc_id", likeness("base", "fingerprint")).collect())
    known = plain_phrases(base.encode())
    for number, text in enumerate(others, 1):
        other = plain_phrases(text.encode())
        assert abs(got[number] - len(known & other) / len(known | other)) < 0.1
    assert got[1] == 1 and got[4] == 0


def test_odd_texts(spark):
    docs = odd_documents(spark).withColumn("fingerprint", F.lit(1)).withColumn("__text", F.lit("x"))
    rows = fingerprint_texts(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: bytes(r.fingerprint) for r in rows}
    assert by_id[1] == by_id[2] == fingerprints([None])[0]
    assert by_id[4] == fingerprints(["twice the same row"])[0]
    assert fingerprint_texts(docs.limit(0)).count() == 0
    same = fingerprint_texts(docs.filter("doc_id = 1")).select(likeness("fingerprint", "fingerprint")).first()[0]
    assert same == 1
