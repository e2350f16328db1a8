"""Near duplicates by SimHash: documents whose fingerprints differ in a few bits.

Fingerprints at most ``d`` bits apart are found by meeting in the middle: every
distinct fingerprint emits all variants within half the distance, and two close
ones share a variant. All fingerprints that meet at a variant lie within the
distance of the smallest one there, so each is linked to that one only; no
pairs within a group are formed, and no link between groups is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.llm.common import map_texts, written
from carewise.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_CHUNK = 1 << 16  # shingles counted at once
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the XXH64 hashes of all word shingles, repeats included, as a signed number.

    Letters A-Z count as a-z; words are separated by ASCII white space. Fewer
    words than a shingle make one shingle; no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    ends = ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK], strict=True)
        ones += _bit_counts(np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8"))
    bits = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
    blocks = len(hashes) // 255  # sums of 255 bits fit a byte
    head = bits[: blocks * 255 * 64].reshape(255, blocks * 64).sum(axis=0, dtype=np.uint8)
    return head.reshape(-1, 64).sum(axis=0, dtype=np.int64) + bits[blocks * 255 * 64 :].reshape(-1, 64).sum(
        axis=0, dtype=np.int64
    )


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``id_hash``, ``text_hash`` and ``fingerprint`` of every document, as a written table."""
    keyed = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.xxhash64(F.col(f"`{id_col}`")).alias("id_hash"),
        F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"),
        F.col(f"`{text_col}`").alias("text"),
    )

    def prepare():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    made = map_texts(keyed, "text", prepare, "fingerprint long", keep=("id", "id_hash", "text_hash"))
    return written(made, "fingerprints")


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits of each other.

    For an odd distance one side of a pair lies nearer to their shared variant;
    only such fingerprints are linked to.
    """
    near, far = ball(max_distance // 2), ball((max_distance + 1) // 2)
    distinct = prints.select("fingerprint").distinct()
    emitted = distinct.select("fingerprint", F.explode(F.lit(near)).alias("mask"), F.lit(True).alias("near"))
    if len(far) > len(near):
        emitted = emitted.unionByName(
            distinct.select("fingerprint", F.explode(F.lit(far[len(near) :])).alias("mask"), F.lit(False).alias("near"))
        )
    variants = emitted.select("fingerprint", "near", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    # At most as many fingerprints as the ball has masks can meet at one variant.
    lowest = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    links = variants.select(F.col("fingerprint").alias("a"), lowest.alias("b")).filter("a <> b")
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """Per distinct fingerprint, ``first``: the smallest (id, text_hash) of the group that it is linked to."""
    # Null ids come last, so that a group with any id is named by one.
    own = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "id_hash", "text_hash")).alias("first")
    classes = written(prints.groupBy("fingerprint").agg(own), "fingerprint-classes")
    roots = connected_components(close_links(classes, max_distance))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = members.join(classes, members.node == classes.fingerprint)
    firsts = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    named = members.join(firsts, "root").select(F.col("node").alias("fingerprint"), "group_first")
    return written(
        classes.join(named, "fingerprint", "left").select(
            "fingerprint", F.coalesce("group_first", "first").alias("first")
        ),
        "fingerprint-groups",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its ``fingerprint`` and ``component_id``, the smallest id among all documents linked to it.

    Links go from document to document, however many steps. Null and blank
    texts have fingerprint 0 and are linked like any other. A component without
    any id has a null ``component_id``. Repeated rows stay. Other columns are
    not read.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col)
    return prints.join(_groups(prints, max_distance), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Of repeated rows of that document one stays. All columns are kept.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col)
    first = _groups(prints, max_distance).select("first.id_hash", "first.text_hash").distinct()
    chosen = written(first.withColumnsRenamed({"id_hash": "__id_hash", "text_hash": "__text_hash"}), "kept-documents")
    keys = ["__id_hash", "__text_hash"]
    keyed = docs.withColumns(
        {"__id_hash": F.xxhash64(F.col(f"`{id_col}`")), "__text_hash": F.xxhash64(F.col(f"`{text_col}`"))}
    )
    one = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return keyed.join(chosen, keys, "left_semi").withColumn("__copy", one).filter("__copy = 1").select(docs.columns)
