import re

import pytest
from texts import documents, odd_documents

from carewise.llm.mixing import mix_sources, source_targets


def filled(sizes, weights, most):
    """Clamp and share again until no source is above its cap."""
    total, names = sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        rest, share = total - sum(fixed.values()), sum(weight[s] for s in free)
        over = [s for s in free if rest * weight[s] / share > most * sizes[s]]
        if not over:
            return fixed | {s: rest * weight[s] / share for s in free}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1000, "c": 500},
        {"a": 1, "b": 2, "c": 3, "d": 4000, "é": 10, None: 900},
        {"a": 5, "b": 5, "c": 5, "d": 5},
        {"a": 0, "b": 7},
        {"only": 12},
    ],
)
def test_targets_match_repeated_clamping(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(filled(sizes, (5, 2, 1), 3))


def test_each_source_is_taken_to_its_target(spark):
    texts = [" ".join(["w"] * (1 + 37 * i % 91)) for i in range(300)]
    sources = ["big" if i % 3 else f"s{i % 7}" for i in range(300)]
    mixed = mix_sources(documents(spark, texts, sources)).collect()
    assert [r.size for r in sorted(mixed, key=lambda r: r.doc_id)] == [len(t.split()) for t in texts]
    for source in set(sources):
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target + 1e-9)
        low = int(own[0].target / own[0].source_size)
        assert all(low * r.size <= r.taken <= min(3, low + 1) * r.size for r in own)
    again = mix_sources(documents(spark, texts, sources).repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed))


def test_odd_rows_and_clashing_names(spark):
    docs = odd_documents(spark).selectExpr("*", "'x' AS size", "1 AS prefix", "2 AS position", "3 AS need")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == 8
    for r in mixed:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r.size
    assert {r.prefix for r in mixed} == {1}
    assert mix_sources(docs.limit(0)).collect() == []
