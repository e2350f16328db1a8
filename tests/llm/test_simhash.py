import random

import pytest
from texts import documents, odd_documents
from xxhash import xxh64_intdigest

from carewise.llm.components import connected_components
from carewise.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member of each node's component, by repeated merging."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_fingerprint_matches_counting_bit_by_bit():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É two\tthree", "a b c d"]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (3, 4, 255, 257, 800)]
    for text in texts:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(4)}
    for _ in range(60):
        value = rng.choice(sorted(prints))
        for _ in range(rng.choice([1, 2, 3, 4])):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for a in signed for b in signed if a < b and (a ^ b).bit_count() <= distance
            or a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
    links = close_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), distance).collect()
    assert groups(signed, links) == groups(signed, near)
    assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in links)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = groups({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in expected.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_and_kept_documents(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(900)]
    near = base[:450] + ["changed"] + base[451:]
    texts = [" ".join(base), "something else entirely, and short", " ".join(near), " ".join(base), "", None]
    rows = near_duplicate_groups(documents(spark, texts, first_id=10), max_distance=6).collect()
    assert {r.doc_id: r.component_id for r in rows} == {10: 10, 11: 11, 12: 10, 13: 10, 14: 14, 15: 14}
    kept = drop_near_duplicates(documents(spark, texts, first_id=10), max_distance=6)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(10, texts[0]), (11, texts[1]), (14, "")]


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS fingerprint", "2 AS id", "'c' AS component_id")
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == 8
    assert {r.component_id for r in rows if r.fingerprint == 0} == {1}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [
        (False, 1), (False, 4), (False, 5), (False, 6), (True, None)
    ]
    assert near_duplicate_groups(docs.limit(0)).collect() == drop_near_duplicates(docs.limit(0)).collect() == []
