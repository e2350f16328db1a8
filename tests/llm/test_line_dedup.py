import random

from texts import documents, odd_documents

from carewise.llm.line_dedup import remove_repeated_passages, repeated_passages


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randrange(2, 9))) for _ in range(n))


def test_shared_passages_are_found_wherever_they_begin(spark):
    rng = random.Random(9)
    passage = prose(rng, 90)
    line = prose(rng, 40)
    texts = [f"{prose(rng, 30)} {passage} {prose(rng, 25)}" for _ in range(4)]
    texts += [f"{prose(rng, 20)}\n{line}\n{prose(rng, 20)}" for _ in range(3)]
    texts += [prose(rng, 200) for _ in range(5)]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert sorted(found) == [1, 2, 3, 5, 6]
    for i in (1, 2, 3):
        part = texts[i][found[i].start : found[i].end]
        assert part.strip() in passage and len(part) > 0.6 * len(passage) and found[i].first_doc_id == 0
    assert texts[5][found[5].start : found[5].end] == line and found[5].first_doc_id == 4
    left = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert left[0].text == texts[0] and left[0].removed is None
    assert left[5].text == texts[5].replace(line, "")
    assert [tuple(s) for s in left[5].removed] == [(found[5].start, found[5].end)]


def test_every_passage_of_just_over_fifty_words_is_found(spark):
    rng = random.Random(11)
    common = prose(rng, 60).split()  # a small vocabulary, so that short word sequences recur by chance

    def text(n):
        return " ".join(rng.choices(common, k=n))

    passages = [text(51) for _ in range(60)]
    first = [f"{text(40)} {p} {text(40)}" for p in passages]
    later = [f"{text(rng.randrange(60))} {p} {text(rng.randrange(60))}" for p in passages]
    clean = [text(150) for _ in range(60)]
    rows = repeated_passages(documents(spark, first + later + clean)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(60 + i, i) for i in range(60)}
    covered = [(first + later)[r.doc_id][r.start : r.end] for r in rows]
    assert sum(map(len, covered)) > 0.7 * sum(map(len, passages))


def test_punctuation_and_space_between_lines_do_not_end_a_passage(spark):
    rng = random.Random(12)
    for between in (".\r\n", ".\n\n", "!!\n", "\n        ", "\n  * ", "\n# "):
        passage = between.join(prose(rng, 5) for _ in range(12))
        texts = [f"{prose(rng, 20)}\n{passage}\n{prose(rng, 20)}" for _ in range(2)]
        (row,) = repeated_passages(documents(spark, texts)).collect()
        assert (row.doc_id, row.first_doc_id, texts[1][row.start : row.end]) == (1, 0, passage)


def test_a_passage_is_found_whoever_holds_its_single_lines(spark):
    rng = random.Random(13)
    lines = [prose(rng, 6) for _ in range(10)]
    passage = "\n".join(lines)
    scattered = "\n".join(f"{x}\n{prose(rng, 6)}" for x in lines[::2])
    texts = ["", scattered, prose(rng, 30), f"{prose(rng, 9)}\n{passage}", f"{prose(rng, 6)}\n{passage}\n{prose(rng, 6)}"]
    # Lines of document 1 that follow each other only here are no passage.
    texts.append("\n".join([lines[0], lines[4], lines[8], lines[2], lines[6]]))
    (row,) = repeated_passages(documents(spark, texts)).collect()
    assert (row.doc_id, row.first_doc_id, texts[4][row.start : row.end]) == (4, 3, passage)


def test_texts_that_share_an_id_lose_their_own_passages_only(spark):
    rng = random.Random(14)
    line, other = prose(rng, 40), prose(rng, 120)
    rows = documents(spark, [line, f"{prose(rng, 20)}\n{line}"]).union(documents(spark, [other], first_id=1))
    left = {r.text: r.removed for r in remove_repeated_passages(rows).collect()}
    assert len(left) == 3 and left[line] is None and left[other] is None
    assert sum(spans is not None for spans in left.values()) == 1


def test_texts_of_one_repeated_word(spark):
    rows = repeated_passages(documents(spark, ["again " * 80, "a few words first " + "again " * 70])).collect()
    assert {r.doc_id for r in rows} == {0, 1}


def test_case_and_punctuation_do_not_matter(spark):
    text = prose(random.Random(10), 60)
    rows = repeated_passages(documents(spark, [text, text.upper().replace(" ", ", "), f"{text}\n{text}"])).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(1, 0), (2, 0)}


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS digest", "2 AS start")
    # The very long text is three words over and over, so all but its beginning repeats within it.
    (row,) = repeated_passages(docs).collect()
    assert (row.doc_id, row.first_doc_id) == (5, 5) and row.start < 60 and row.end > 359_900
    assert remove_repeated_passages(docs).count() == 8
    assert repeated_passages(docs.limit(0)).collect() == remove_repeated_passages(docs.limit(0)).collect() == []
