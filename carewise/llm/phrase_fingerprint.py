"""Fingerprints of texts by their Lempel-Ziv phrases, compared for compression-like similarity.

A text is parsed from left to right into phrases, each the shortest run of
bytes that is not a phrase yet. Texts that a compressor would shrink together
share many phrases, wherever these stand. The share of common phrases is
estimated from minimum hashes: phrases are dealt to slots by their hash, and a
fingerprint holds the smallest hash of each slot.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewise.llm.common import map_texts

SLOTS = 256  # two bytes each; likenesses are off by about 0.03
GROUP_CHARS = 1 << 20  # texts whose phrases are hashed together; only bounds a task's memory
_EMPTY = 0xFFFF  # a slot without a phrase
_BASE = np.uint64(0x9E3779B97F4A7C15)


def phrases(data: bytes) -> np.ndarray:
    """The phrases of ``data``, each as 256 times the number of the phrase that it extends, plus the byte added.

    Phrases are numbered from 1; 0 is the empty one. What is left at the end is
    a phrase already.
    """
    numbers: dict[int, int] = {}
    get, at, next_number = numbers.get, 0, 0
    for byte in data:
        key = at + byte
        at = get(key)
        if at is None:
            next_number += 256
            numbers[key] = next_number
            at = 0
    return np.fromiter(numbers, np.int64, len(numbers))


def phrase_hashes(parsed: Sequence[np.ndarray]) -> np.ndarray:
    """64-bit hashes of the bytes of all phrases of several texts, in one array.

    A phrase's hash is a polynomial in its bytes. Each step doubles the length
    that is hashed, so the longest phrase sets the number of steps.
    """
    keys = np.concatenate([np.empty(0, np.int64), *parsed])
    sizes = [len(p) for p in parsed]
    before = np.repeat(np.cumsum([0, *sizes[:-1]], dtype=np.int64), sizes) if sizes else np.empty(0, np.int64)
    rest = np.zeros(len(keys) + 1, np.int64)  # the phrase still to be hashed in front; row 0 is the empty phrase
    rest[1:] = np.where(keys >> 8, (keys >> 8) + before, 0)
    hashes = np.zeros(len(keys) + 1, np.uint64)
    hashes[1:] = (keys & 255) + 1
    power = np.full(len(keys) + 1, _BASE)
    power[0] = 1
    while rest.any():
        hashes = hashes[rest] * power + hashes
        power = power * power[rest]
        rest = rest[rest]
    return _scatter(hashes[1:])


def _scatter(x: np.ndarray) -> np.ndarray:
    """Spread the differences between numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(texts: Sequence[str | None]) -> list[bytes]:
    """The fingerprint of each text; a null text counts as an empty one."""
    made, group, size = [], [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            made += _fingerprints(group)
            group, size = [], 0
    return made + _fingerprints(group)


def _fingerprints(texts: Sequence[str | None]) -> list[bytes]:
    parsed = [phrases(t.encode()) if t else np.empty(0, np.int64) for t in texts]
    hashes = phrase_hashes(parsed)
    text = np.repeat(np.arange(len(parsed)), [len(p) for p in parsed])
    slots = np.full(len(parsed) * SLOTS, _EMPTY, np.uint16)
    values = np.minimum(hashes & np.uint64(0xFFFF), np.uint64(_EMPTY - 1)).astype(np.uint16)
    np.minimum.at(slots, text * SLOTS + (hashes >> np.uint64(32)).astype(np.int64) % SLOTS, values)
    return [row.tobytes() for row in slots.reshape(-1, SLOTS).astype("<u2")]


def fingerprint_texts(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",), name: str = "fingerprint"
) -> DataFrame:
    """The columns in ``keep`` and each text's fingerprint, in a binary column ``name``.

    Equal texts have equal fingerprints; null and empty texts have that of no
    phrases. Rows stay as they are, repeated ones too, and other columns are
    not read. A task's memory grows with the phrases of one batch of texts.
    """
    return map_texts(docs, text_col, lambda: lambda texts: [fingerprints(texts)], f"`{name}` binary", keep)


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(s), "<u2").reshape(-1, SLOTS) for s in (a, b))
    used = ((left != _EMPTY) | (right != _EMPTY)).sum(axis=1)
    same = ((left == right) & (left != _EMPTY)).sum(axis=1)
    return pd.Series(np.where(used, same / np.maximum(used, 1), 1.0))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of phrases, 0 to 1, that the texts of two fingerprints have in common.

    Two texts without phrases are alike (1), one without and one with are not (0).
    """
    return F.pandas_udf(_likeness, "double")(a, b)
