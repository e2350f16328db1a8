"""Tell the language of every word, and from that the language of each document.

A conditional random field labels the words of a text in sequence, so words
that two languages share take the language of their surroundings, and texts
that switch languages are divided where they switch. It learns from documents
with a known language: their texts, cut into stretches that are joined across
languages, serve as texts that switch.
"""

from __future__ import annotations

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import map_texts
from carewise.llm.word_crf import WordTagger, fit_tagger

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 3000  # documents that the model is fitted to, at most twice as many
LEAST_DOCUMENTS = 20  # of each language
STRETCH_WORDS = 60  # in the pieces that their texts are cut into
BATCH_WORDS = 1 << 18  # words tagged at once; only bounds a task's memory
# Text written without spaces counts by its length, as words of 40 letters.
_WORD = re.compile(r"[^\W\d_]{1,40}")


def _sample_by_language(known: DataFrame, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``known``, chosen by a hash of their id.

    Half of them are shared out by the languages' sizes and half equally, with
    ``LEAST_DOCUMENTS`` of each language at least; rarer ones are taken whole.
    """
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    if total <= rows:
        return known
    wanted = {x: max(LEAST_DOCUMENTS, rows * (n / total + 1 / len(sizes)) / 2) for x, n in sizes.items()}
    bounds = [(x, int((1 << 53) * min(1, wanted[x] / n))) for x, n in sizes.items()]
    bounds = known.sparkSession.createDataFrame(bounds, "lang string, bound long")
    position = F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit((1 << 53) - 1))
    chosen = known.join(F.broadcast(bounds), "lang").filter(position < F.col("bound"))
    return chosen.select(*known.columns).limit(2 * int(sum(wanted.values())))


def learn_languages(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang",
) -> WordTagger:
    """Fit to the whole texts of about ``sample_documents`` documents; those without a language don't count.

    Every language is in the sample, see ``_sample_by_language``.
    """
    known = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")
    ).filter("lang IS NOT NULL")

    rows = []
    for lang, text in sorted((r["lang"], r["text"] or "") for r in _sample_by_language(known, sample_documents, seed=4).collect()):
        words = _WORD.findall(text)
        rows += [(lang, words[at : at + STRETCH_WORDS]) for at in range(0, max(1, len(words)), STRETCH_WORDS)]
    rng = random.Random(4)
    rng.shuffle(rows)
    sequences = []
    while rows:
        words, labels = [], []
        for lang, stretch in [rows.pop() for _ in range(min(len(rows), rng.choice([1, 2, 3])))]:
            words += stretch
            labels += [lang] * len(stretch)
        sequences.append((words, labels))
    return fit_tagger(sequences)


class _Describer:
    """Finds language, share and parts for lists of texts."""

    def __init__(self, tagger: WordTagger):
        self.tagger = tagger

    def _describe(self, text: str | None, chances: np.ndarray) -> tuple[str, float, str]:
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, ""
        labels, shares, best = self.tagger.labels, chances.mean(axis=0), chances.argmax(axis=1)
        changes, parts = np.flatnonzero(np.diff(best)) + 1, ""
        if len(changes):
            spans = [m.span() for m in _WORD.finditer(text)]
            bounds = [0, *changes.tolist(), len(best)]
            parts = ",".join(f"{labels[best[a]]}:{spans[a][0]}:{spans[b - 1][1]}" for a, b in pairwise(bounds))
        top = int(shares.argmax())
        return labels[top], min(1.0, float(shares[top])), parts

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float, str]]:
        rows, at = [], 0
        while at < len(texts):
            words, size, start = [], 0, at
            while at < len(texts) and size < BATCH_WORDS:
                words.append(_WORD.findall(texts[at] or ""))
                size += len(words[-1])
                at += 1
            rows += map(self._describe, texts[start:at], self.tagger.tag(words))
        return rows


def _shared(docs: DataFrame, tagger: WordTagger) -> Broadcast:
    parts = tagger.labels, tagger.weights.astype(np.float32), tagger.transitions
    return docs.sparkSession.sparkContext.broadcast(parts)


def tag_languages(docs: DataFrame, tagger: WordTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``lang_pred``, its share ``score`` of the words, and ``parts``.

    ``lang_pred`` is the language that most words are in, by summed
    probabilities. ``parts`` divides texts in several languages, as
    ``language:start:end`` in characters; it is empty for texts in one. A null
    text, or one without a letter, is ``und`` with score 0. Other columns are
    not read.
    """
    shared = _shared(docs, tagger)

    def prepare():
        describe = _Describer(WordTagger(*shared.value))
        return lambda texts: list(zip(*describe(texts), strict=True)) or [[]] * 3

    return map_texts(docs, text_col, prepare, "lang_pred string, score double, parts string", keep=(id_col,))


def keep_languages(
    docs: DataFrame, tagger: WordTagger, min_share: float = 0.0, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` without those that have no letter, or no language with ``min_share`` of the words.

    Where ``lang_col`` is null, it gets the language that most words are in. If
    the tagger knows no language, it stays null.
    """
    shared, at, lang_at = _shared(docs, tagger), docs.columns.index(text_col), docs.columns.index(lang_col)

    def keep(batches):
        describe = _Describer(WordTagger(*shared.value))
        for batch in batches:
            found = describe(batch.column(at).to_pylist())
            columns = list(batch.columns)
            labels = pa.array([None if x == UNDETERMINED else x for x, _, _ in found], columns[lang_at].type)
            columns[lang_at] = pc.coalesce(columns[lang_at], labels)
            kept = pa.array([s > 0 and s >= min_share for _, s, _ in found], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(kept)

    return docs.mapInArrow(keep, docs.schema)
