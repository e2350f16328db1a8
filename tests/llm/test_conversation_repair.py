"""Repairs of conversations against a plain search of the cheapest edits. All turns are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carewise.llm import conversation_repair
from carewise.llm.conversation_repair import COMPLETE, cheapest_edits, join_routes, plan_repairs, repair_turns, routes, transcript_digests

SCHEMA = "conv_id long, turn int, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_search(turns: str) -> tuple[int, str]:
    """Least (cost, edits), worked out from the last turn to the first."""
    never = (10**9, "")
    best = {role: (0, "") if role in ("", "a") else never for role in FOLLOWS}
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            turn, after = turns[at], best
            best = {}
            for role, follows in FOLLOWS.items():
                options = [(after[role][0] + 4, "D" + after[role][1])]
                extra = 3 if turn.isupper() else 0
                for new in follows if turn != "x" else "":
                    if new != "s":
                        options.append((after[new][0] + 3 + extra, "R" + after[new][1]))
                    if new == turn.lower():
                        options.append((after[new][0] + extra, "K" + after[new][1]))
                best[role] = min(options)
        for _ in FOLLOWS:
            for role, follows in FOLLOWS.items():
                inserted = best[follows[-1]]
                best[role] = min(best[role], (inserted[0] + 3, "I" + inserted[1]))
    return best[""]


def test_cheapest_edits_and_joined_pieces_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        turns = "".join(rng.choices("suaoSUAOxuaua", k=rng.randint(0, 11)))
        expected = plain_search(turns)
        assert cheapest_edits(turns, 0, COMPLETE) == expected
        size = rng.randint(1, 4)
        pieces = [turns[i : i + size] for i in range(0, len(turns), size)]
        if pieces:
            assert join_routes([routes(p, i == 0, len(p) < size) for i, p in enumerate(pieces)]) == expected


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    texts = {}
    for r in repair_turns(turns, plans).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = dict(transcript_digests(turns, plans).collect())
    for conv, digest in digests.items():
        lines = "\n".join(f"{role}:{text}" for role, text in texts.get(conv, []))
        assert digest == hashlib.sha256(lines.encode()).hexdigest()
    return {r.conv_id: r for r in plans.collect()}, texts


@pytest.mark.parametrize("segment", [2048, 2])
def test_faults_and_repairs(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    plans, texts = repaired(
        spark,
        [
            (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
            (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", " \n"), (2, 5, "assistant", "Three"),
            (3, 0, "user", "Hello!"), (3, 0, "user", "Hello!"), (3, 1, "assistant", "Hello!"),
            (4, 7, "tool", ""),
            (5, 0, "assistant", "Alone."),
        ],
    )
    assert tuple(plans[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert (plans[2].gaps, plans[2].blank, plans[2].truncated, plans[2].illegal) == (2, 1, 1, 2)
    assert (plans[2].cost, plans[2].edits) == (10, "KIKDK")
    assert texts[2] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three")]
    assert (plans[3].duplicate, plans[3].edits) == (1, "KDK")
    assert (plans[4].edits, 4 in texts) == ("D", False)
    assert (plans[5].cost, plans[5].edits) == (3, "IK")


def test_odd_turns(spark):
    long_text = "word " * 50_000 + "."
    rows = [
        (None, None, None, None), (None, 0, "user", "No id."), (1, None, "user", "First."), (1, 1, "assistant", None),
        (1, 1, "assistant", "Last."), (1, 1, "assistant", "Last."), (2, 5, "user", long_text), (2, 6, None, long_text),
    ]
    plans, texts = repaired(spark, rows)
    assert texts[1] == [("user", "First."), ("assistant", "Last.")] and plans[1].edits == "KDKD"
    assert plans[None].blank == 1 and texts[None] == [("user", "No id."), ("assistant", "")]
    assert texts[2] == [("user", long_text), ("assistant", long_text)]
    turns = spark.createDataFrame(rows, SCHEMA)
    clashing = turns.withColumns({c: F.lit("x") for c in ("conv", "edits", "digest", "place")})
    assert clashing.transform(plan_repairs).count() == 3
    assert plan_repairs(turns.limit(0)).count() == 0
    assert repair_turns(turns.limit(0), plan_repairs(turns.limit(0))).count() == 0
