"""All addresses, numbers and ids here are made up for the tests."""

import random
import re

from texts import documents, odd_documents

from carewise.llm.pii import confirmed_patterns, find_by_form, find_personal_data, identifiers


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def by_pattern(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_forms_match_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", "+1", "+", " ", "255", "256", "0", "12", "4111 1111 1111 1111", "(555) 010-9999", "é", "_"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert find_by_form(text) == by_pattern(text), text
    assert find_by_form("9" * 100_000 + "a" * 100_000) == []


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    texts = [f"Please write: reach me{i} at user{i}@mail.example.com today" for i in range(3)]
    texts += [f"my contact id user{i}@mail.example.com thanks" for i in range(8)]
    texts += ["my contact id HX-20391 thanks", "the invoice total 20391 was paid", "nothing here"]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    at = texts[11].index("HX")
    assert rows[11].spans == f"context:{at}:{at + 8}" and rows[11].n_email == 0
    assert rows[12].spans == rows[13].spans == ""
    assert rows[4].spans.startswith("email:14:")


def test_identifiers_of_any_length_and_form_are_found_after_a_confirmed_pattern(spark):
    odd = ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "jsmith_ab", "K7" * 22, "ab4c", "12-34-56"]
    texts = [f"my contact id user{i}@mail.example.com thanks" for i in range(20)]
    texts += [f"my contact id {x}. Thanks" for x in odd] + [f"the invoice total 9{x}. Thanks" for x in odd]
    texts += ["my contact id please", "my contact id 7 thanks", f"{'a' * 50}x id 555123", f"{'a' * 50}y id 555123"]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    for i, x in enumerate(odd, 20):
        assert [s for s in rows[i].spans.split(",") if s.startswith("context")] == [f"context:14:{14 + len(x)}"], x
    assert all("context" not in rows[i].spans for i in range(26, len(texts)))
    long = [identifiers(t, [])[0][0] for t in texts[-2:]]
    assert long[0] != long[1]


def test_groups_end_at_punctuation_and_words(spark):
    def found(text):
        return [text[a:b] for _, _, a, b, *_ in identifiers(text, [])]

    assert found("from 2010 2011, 2012 and 2013 AB CD 2014") == ["2010 2011", "2012", "2013", "2014"]
    assert found("4455 6677") == ["4455 6677"] and found("1 2") == [] and found("_____ ?7777") == ["_____", "7777"]


def test_patterns_are_confirmed_through_long_chains(spark):
    rows = [("step 0", f"mail{i}", True) for i in range(5)]
    for k in range(6):
        rows += [(f"step {k}", f"seed{i}", True) for i in range(3)]
        rows += [(f"step {k + x}", f"id{k}-{i}", False) for i in range(5) for x in (0, 1)]
    links = spark.createDataFrame(rows, "pattern string, identifier string, known boolean")
    assert {r.pattern for r in confirmed_patterns(links).collect()} == {f"step {k}" for k in range(7)}


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS spans", "2 AS row")
    rows = find_personal_data(docs).collect()
    assert len(rows) == 8 and {r.spans for r in rows} == {""}
    assert find_personal_data(docs.limit(0)).collect() == []
