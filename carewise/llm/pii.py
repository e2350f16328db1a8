"""Find personal data: by its form, and by contexts in which such data keeps appearing.

Mail addresses, IP addresses, card numbers and phone numbers are found by form.
They also serve as seeds: the two words before a known identifier make a
pattern, and a pattern that mostly precedes known identifiers vouches for the
others it precedes, such as account numbers or user names that no form describes.
Those count as known in the next step, which may confirm further patterns. The
table of patterns and identifiers is scored in Spark; texts are read once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import join_spans, map_texts, sha256_hex, written

KINDS = {"email": 0, "ip": 1, "card": 2, "phone": 3, "context": 4}
BASE_KINDS = ("email", "ip", "card", "phone")
MIN_KNOWN = 5  # different known identifiers that a pattern needs
MIN_SHARE = 0.6  # of the identifiers that it precedes, so many must be known

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match by form always begins where digits begin, so no other start needs to be tried.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_EDGES = ".,;:!?()[]{}<>\"'"
_CODED = re.compile(r"[0-9_]")  # what an identifier has and a plain word has not
MIN_LENGTH = 4  # of an identifier found by context; shorter numbers are mostly counts


def _emails(text: str) -> list[tuple[int, int]]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return out


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    short = digits.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def find_by_form(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters; each kind is searched independently of the others."""
    if not text:
        return []
    spans = [("email", *s) for s in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m.groups()))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _coded_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int, bool]]:
    """(pattern, start, end, known) of the known spans and of all other words with a digit or an underscore.

    Neighbouring groups of digits and capitals make one span, as in account
    numbers; one group of capitals alone may stand between two others.
    """
    out, before, after, spans, at = [], ("", ""), ("", ""), sorted(known, key=lambda s: s[1:]), 0
    reach, spelled = -2, False  # where the last group ends if another may follow, and whether it is capitals alone
    for m in _TOKEN.finditer(text):
        while at < len(spans) and spans[at][2] <= m.start():
            at += 1
        if at < len(spans) and spans[at][1] < m.end():
            if spans[at][1] >= m.start():
                out.append((" ".join(before), *spans[at][1:], True))
                before = (before[1], "#")
            reach = -2
            continue
        coded = _CODED.search(m[0])
        if not coded and reach < 0:
            before = (before[1], m[0].lower())
            continue
        word = m[0].strip(_EDGES)
        start = m.start() + m[0].find(word)
        group = word.isascii() and word.isalnum() and word == word.upper()
        follows = group and start == m.start() == reach + 1 and text[reach] == " "
        open_end = group and start + len(word) == m.end()
        if not coded:
            reach = m.end() if follows and open_end and not spelled else -2
            before, spelled = (before[1], m[0].lower()), True
            continue
        if follows:
            out[-1] = (*out[-1][:2], start + len(word), False)
        else:
            out.append((" ".join(before), start, start + len(word), False))
            after = (before[1], "#")
        before, spelled, reach = after, False, m.end() if open_end else -2
    return out


def identifiers(text: str | None, known: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int, bool, bool]]:
    """(pattern, identifier, start, end, known, telling) of everything that could identify someone.

    Those are the known spans and, outside them, numbers, codes and names with a
    digit or an underscore, of whatever length from ``MIN_LENGTH`` on. The pattern
    is made of the two words before. Telling are those that hardly recur by
    chance: only they speak for or against a pattern.
    """
    if not text or not (known or _CODED.search(text)):
        return []
    out = []
    for pattern, start, end, sure in _coded_spans(text, known):
        value = text[start:end]
        if sure or len(value) >= MIN_LENGTH:
            telling = sure or (len(value) > MIN_LENGTH and ("_" in value or len(_DIGIT.findall(value)) >= 3))
            out.append((pattern, value, start, end, sure, telling))
    return out


def confirmed_patterns(links: DataFrame) -> DataFrame:
    """Patterns that mostly precede known identifiers.

    ``links`` has a row per ``pattern`` and ``identifier``, ``known`` if it was
    found by form. Each round scores all patterns by the identifiers known so
    far, and then counts those of the confirmed ones as known, too, until no
    identifier is new.
    """
    links = written(links.groupBy("pattern", "identifier").agg(F.max("known").alias("known")), "pii-links")
    while True:
        scored = links.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("known").alias("n_known"))
        good = (F.col("n_known") >= MIN_KNOWN) & (F.col("n_known") >= MIN_SHARE * F.col("n")) & F.col("pattern").rlike("[^# ]")
        confirmed = written(scored.filter(good).select("pattern"), "pii-patterns")
        if confirmed.isEmpty():
            return confirmed
        found = links.join(confirmed, "pattern", "left_semi").filter(~F.col("known")).select("identifier").distinct()
        found = written(found.withColumn("found", F.lit(True)), "pii-found")
        if found.isEmpty():
            return confirmed
        links = written(
            links.join(found, "identifier", "left").select(
                "pattern", "identifier", (F.col("known") | F.coalesce("found", F.lit(False))).alias("known")
            ),
            "pii-links",
        )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans``.

    ``spans`` lists all findings as ``kind:start:end`` by start and then kind,
    those by context last; ``base_sha256`` digests the list of those found by
    form. Null and empty texts have none. Repeated rows stay. Other columns are
    not read.
    """
    token = "struct<pattern string, identifier string, start int, end int, known boolean, telling boolean>"

    def describe(text):
        base = find_by_form(text)
        listed = join_spans(base, KINDS)
        counts = (sum(s[0] == kind for s in base) for kind in BASE_KINDS)
        names = ("pattern", "identifier", "start", "end", "known", "telling")
        tokens = [dict(zip(names, t, strict=True)) for t in identifiers(text, base)]
        return *counts, sha256_hex(listed), listed, tokens

    columns = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = map_texts(
        source,
        "text",
        lambda: lambda texts: list(zip(*map(describe, texts), strict=True)) or [[]] * 7,
        f"{columns}, base_sha256 string, spans string, tokens array<{token}>",
        keep=("id",),
    )
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "pii-documents")
    tokens = found.select("row", F.explode("tokens").alias("t")).select("row", "t.*")
    patterns = confirmed_patterns(tokens.filter("telling").select("pattern", "identifier", "known"))
    added = (
        tokens.filter(~F.col("known"))
        .join(patterns, "pattern", "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.concat_ws(":", F.lit("context"), "start", "end")).alias("added"))
    )
    # Both lists in one, by start and then by the kind's rank.
    rank = F.create_map(*(F.lit(x) for item in KINDS.items() for x in item))
    every = F.concat(F.filter(F.split("spans", ","), lambda s: s != ""), F.col("added"))
    keyed = F.transform(
        every,
        lambda s: F.struct(
            F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"),
            F.element_at(rank, F.split_part(s, F.lit(":"), F.lit(1))).alias("rank"),
            s.alias("span"),
        ),
    )
    joined = F.array_join(F.transform(F.array_sort(keyed), lambda s: s["span"]), ",")
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_col),
        *(f"n_{kind}" for kind in BASE_KINDS),
        "base_sha256",
        F.when(F.col("added").isNull(), F.col("spans")).otherwise(joined).alias("spans"),
    )
