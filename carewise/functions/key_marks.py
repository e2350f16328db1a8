"""Picking the records of wanted keys out of a large table without moving the table.

Where a step concerns the records of few keys, such as children with an
adoption or child-years reported twice, joining or grouping the whole table
would send every column of every record between machines. Instead, each
wanted key sets one bit of a bit set of fixed size, which every task gets, and
records are kept by their key's bit. That keeps every record of a wanted key
and, as keys may share a bit, few others: the step itself stays exact by
joining or grouping what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the set: at most a million words of 64, whatever the number of keys.
BITS = 2**26

# Where all keys of a large table are compared, they are dealt into this many parts, so that a task holds few of them.
PARTS = 200


def key_hashes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One hash per row, ``_key``, equal for equal keys (nulls count as equal)."""
    return rows.select(F.xxhash64(*keys).alias("_key"))


def repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hashes of the keys that two or more rows have.

    Most keys are alone, so counting them before they are dealt would hold a
    task's whole share of the table in memory and save nothing. A task holds
    each of its hashes once, however many rows have it.
    """
    dealt = key_hashes(rows, keys).repartition(PARTS, "_key")
    return dealt.groupBy("_key").agg(F.count("*").alias("_n")).filter("_n > 1").select("_key")


def with_mark(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_marked``: true for all rows of the ``wanted`` key hashes and, by chance, for few others."""
    bit = F.col("_key").bitwiseAND(F.lit(BITS - 1))
    words = (
        wanted.select(bit.alias("_bit"))
        .groupBy(F.shiftright("_bit", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_bit & 63 AS INT))")).alias("_bits"))
    )
    placed = rows.withColumn("_bit", F.xxhash64(*keys).bitwiseAND(F.lit(BITS - 1)))
    found = placed.join(F.broadcast(words), F.shiftright("_bit", 6) == F.col("_word"), "left")
    marked = F.coalesce(F.getbit("_bits", F.expr("CAST(_bit & 63 AS INT)")) == 1, F.lit(False))
    return found.select(*rows.columns, marked.alias("_marked"))


def marked_rows(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """All rows of the ``wanted`` key hashes and, by chance, few others."""
    return with_mark(rows, keys, wanted).filter("_marked").drop("_marked")
