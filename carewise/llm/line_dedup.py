"""Remove passages that an earlier document already holds, by hashing units of lines.

Lines are the units; longer ones are divided further before pairs of words whose
hash is the least among their neighbours, so the parts depend on nearby words alone and
a passage is recognised wherever it begins within a line. Such parts have more
than ``NEIGHBOURS`` words, too many to recur by chance, unless the text itself
repeats within fewer. Units are compared without case, punctuation
and white space. Units that occur more than once are then compared in
stretches, as many in a row as make up the least length of a passage. Globally, the document with the smallest id keeps a stretch;
all later occurrences are repeats. So a passage is found if one earlier document
holds it as a whole, whoever else holds single lines of it, and common lines that
merely follow each other stay.

Only digests and offsets are shuffled. They are counted with partial
aggregation, so a line that most documents share does not meet in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.llm.common import merged, written
from carewise.llm.decontamination import _FOLD

MIN_CHARS = 100
NEIGHBOURS = 3  # words on each side; a part of a line has about twice as many


def _cuts(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Whether a part begins at each word: no word of its line within ``NEIGHBOURS`` has a lower hash.

    Words near the ends of a line begin no part.
    """
    n = len(hashes)
    least = np.zeros(n, bool)
    inner = slice(NEIGHBOURS, n - NEIGHBOURS)
    here = hashes[inner]
    if not len(here):
        return least
    least[inner] = line[: n - 2 * NEIGHBOURS] == line[2 * NEIGHBOURS :]
    for step in range(1, NEIGHBOURS + 1):
        least[inner] &= here <= hashes[NEIGHBOURS - step : n - NEIGHBOURS - step]
        least[inner] &= here <= hashes[NEIGHBOURS + step : n - NEIGHBOURS + step]
    return least


def line_units(text: str | None) -> Iterator[tuple[int, int, int, int]]:
    """(digest, start, end, size) of each unit; a unit ends where the next one on its line begins.

    ``size`` counts the characters of its words, and one more for each word.
    """
    from xxhash import xxh64_intdigest

    if not text:
        return
    raw = text.encode()
    folded = raw.translate(_FOLD)
    words = folded.split()
    if not words:
        return
    data = np.frombuffer(raw, np.uint8)
    spaces = np.concatenate(([True], np.frombuffer(folded, np.uint8) == 0x20, [True]))
    starts = np.flatnonzero(spaces[:-1] & ~spaces[1:])
    ends = np.flatnonzero(~spaces[:-1] & spaces[1:])
    line = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    new_line = np.diff(line, append=-1) != 0
    following = np.where(new_line, np.uint64(0), np.roll(hashes, -1))
    # An odd factor spreads the sum over the upper bits, wrapping at 64.
    cuts = _cuts((hashes * np.uint64(3) + following) * np.uint64(0x9E3779B97F4A7C15), line)
    last = np.flatnonzero(np.append(cuts[1:], False) | new_line)
    first = np.concatenate(([0], last[:-1] + 1))
    # Positions in characters: bytes that continue a character don't count.
    chars = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
    begin = chars[starts[first]]
    end = np.where(new_line[last], chars[ends[last]], np.append(begin[1:], 0))
    sizes = np.add.reduceat(chars[ends] - chars[starts] + 1, first)
    # Words joined by one space each: byte offsets of every word in that line.
    plain = b" ".join(words)
    stop = np.cumsum(ends - starts + 1)
    begins = stop[first] - (ends - starts + 1)[first]
    columns = (begins, stop[last] - 1, begin, end, sizes)
    for a, b, x, y, size in zip(*(c.tolist() for c in columns), strict=True):
        yield xxh64_intdigest(plain[a:b]), x, y, size


def _units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``number``, ``digest``, ``start``, ``end``, ``size`` of every unit; ``again`` if the document already had it.

    ``number`` counts the units of a text in order, from a start of its own.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).filter("id IS NOT NULL")

    def run(batches):
        for batch in batches:
            rows, numbers, digests, starts, ends, sizes, again = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                seen = set()
                origin = zlib.crc32((text or "").encode()) << 30
                for number, (digest, start, end, size) in enumerate(line_units(text), origin):
                    rows.append(row)
                    numbers.append(number)
                    digests.append(digest)
                    starts.append(start)
                    ends.append(end)
                    sizes.append(size)
                    again.append(digest in seen)
                    seen.add(digest)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int64()),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()),
                    pa.array(sizes, pa.int32()),
                    pa.array(again, pa.bool_()),
                ],
                names=["id", "number", "digest", "start", "end", "size", "again"],
            )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, number long, digest long, start int, end int, size int, again boolean")


def _stretch_bounds(number: np.ndarray, size: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of all stretches of one document's units, in order.

    Those are runs of consecutive units that have ``min_chars`` characters, but
    not without their first or last unit.
    """
    n = len(number)
    at = np.arange(n)
    total = np.concatenate(([0], np.cumsum(size)))
    block = np.cumsum(np.diff(number, prepend=number[0]) > 1)
    # A word's size has one more for the space after it, which the last word doesn't need.
    ahead = np.searchsorted(total, total[:-1] + min_chars + 1) - 1
    back = np.searchsorted(total, total[1:] - min_chars - 1, side="right") - 1
    first = np.concatenate((at[ahead < n], back[back >= 0]))
    last = np.concatenate((ahead[ahead < n], at[back >= 0]))
    whole = block[first] == block[last]
    bounds = np.unique(first[whole] * n + last[whole])
    return bounds // n, bounds % n


def _short_bounds(
    number: np.ndarray, start: np.ndarray, end: np.ndarray, size: np.ndarray, repeated: np.ndarray, same: np.ndarray,
    min_chars: int,
) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of repeats that have ``min_chars`` characters only with their punctuation and space.

    Their units are consecutive and kept by the ``same`` document as the one before.
    """
    goes_on = same & repeated & np.append(False, repeated[:-1]) & (np.diff(number, prepend=number[0]) == 1)
    first = np.flatnonzero(~goes_on)
    last = np.append(first[1:], len(number)) - 1
    short = repeated[first] & (end[last] - start[first] >= min_chars) & (np.add.reduceat(size, first) <= min_chars)
    return first[short], last[short]


def _stretches(shared: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``digest``, ``first``, ``last`` (numbers), ``start``, ``end`` and ``again`` of all stretches of units.

    Only short repeats have a ``first_id`` already.
    """
    id_type = shared.schema["id"].dataType.simpleString()
    columns = ["number", "digest", "start", "end", "size", "repeated"]

    def describe(ids: pa.Array, firsts: pa.Array, units: list[np.ndarray]) -> pa.RecordBatch:
        """Stretches of one document."""
        from xxhash import xxh64_intdigest

        # Rows that repeat the same document have the same numbers.
        once = np.diff(units[0], prepend=-1) != 0
        number, digest, start, end, size, repeated, same = (c[once] for c in units)
        a, b = _stretch_bounds(number, size, min_chars)
        short, short_end = _short_bounds(number, start, end, size, repeated, same, min_chars)
        kept_by = pa.array([None] * len(a) + np.flatnonzero(once)[short].tolist(), pa.int64())
        a, b = np.append(a, short), np.append(b, short_end)
        raw = digest.tobytes()
        digests = [xxh64_intdigest(raw[8 * x : 8 * y + 8]) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
        digests = np.array(digests, np.uint64).view(np.int64)
        again = np.ones(len(a), bool)
        again[np.unique(digests, return_index=True)[1]] = False
        return pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(np.zeros(len(a), np.int64))),
                *map(pa.array, (digests, number[a], number[b], start[a], end[b], again)),
                firsts.take(kept_by),
            ],
            names=["id", "digest", "first", "last", "start", "end", "again", "first_id"],
        )

    def run(batches):
        kept = None  # the last document so far, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch]).combine_chunks()
            if not len(table):
                continue
            ids = table.column("id").combine_chunks()
            new = np.flatnonzero(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)) + 1
            yield from documents(table, ids, [0, *new.tolist()])
            kept = table.slice(int(new[-1]) if len(new) else 0)
        if kept is not None:
            yield from documents(kept, kept.column("id").combine_chunks(), [0, len(kept)])

    def documents(table, ids, bounds):
        firsts = table.column("first_id").combine_chunks()
        units = [table.column(c).to_numpy() for c in columns]
        units.append(np.append(False, pc.equal(firsts[1:], firsts[:-1]).to_numpy(zero_copy_only=False)))
        made = [describe(ids[a : a + 1], firsts[a:b], [c[a:b] for c in units]) for a, b in pairwise(bounds)]
        if made:
            yield from pa.Table.from_batches(made).combine_chunks().to_batches()

    shared = shared.withColumn("repeated", F.expr("id <> first_id OR again"))
    ordered = shared.select("id", "first_id", *columns).repartition("id").sortWithinPartitions("id", "number")
    return ordered.mapInArrow(
        run,
        f"id {id_type}, digest long, first long, last long, start int, end int, again boolean, first_id {id_type}",
    )


def _recurring(pieces: DataFrame, job: str) -> DataFrame:
    """``pieces`` whose digest occurs more than once, with the smallest id that has it as ``first_id``."""
    counted = pieces.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.max("again").alias("twice")
    )
    recurring = counted.filter("first_id <> last_id OR twice").select("digest", "first_id")
    return pieces.join(written(recurring, job), "digest")


def repeated_passages(
    docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per passage that repeats an earlier one: ``start``, ``end`` (characters) and ``first_doc_id``.

    ``first_doc_id`` is the document that keeps it; it is the document's own id
    if the passage repeats within the document. Passages that different
    documents keep may overlap; one that lies within another has no row.
    Passages under ``min_chars`` characters stay. Documents without an id, or
    with a null or wordless text, have no rows; rows with the same id count as
    one document. Other columns are not read.
    """
    found = _passages(docs, min_chars, id_col, text_col)
    return found.select(F.col("id").alias(id_col), "start", "end", F.col("first_id").alias("first_doc_id"))


def _passages(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """Repeated passages by ``id`` and ``text``, the crc32 of the text they are in."""
    units = written(_units(docs, id_col, text_col), "line-units")
    stretches = written(_stretches(_recurring(units, "repeated-units"), min_chars), "line-stretches")
    long = stretches.filter("first_id IS NULL").drop("first_id")
    repeats = _recurring(long, "repeated-stretches").filter("id <> first_id OR again")
    columns = ("id", "first_id", "first", "last", "start", "end")
    repeats = repeats.select(*columns).unionByName(stretches.filter("first_id IS NOT NULL").select(*columns))
    # Stretches that share a unit and are kept by the same document make one passage.
    order = Window.partitionBy("id", "first_id").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.withColumn("text", F.shiftright("first", 30))
    passages = runs.groupBy("id", "text", "first_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    passages = passages.filter(F.col("end") - F.col("start") >= min_chars)
    outer = Window.partitionBy("id", "text").orderBy("start", F.desc("end"), "first_id")
    covered = F.max("end").over(outer.rowsBetween(Window.unboundedPreceding, -1))
    return passages.withColumn("covered", covered).filter("covered IS NULL OR end > covered")


def remove_repeated_passages(
    docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those passages; ``removed`` holds their (start, end) offsets in the original text.

    Where different texts share an id, each loses its own passages only.
    """
    cuts = _passages(docs, min_chars, id_col, text_col).groupBy(F.col("id").alias("__id"), F.col("text").alias("__text")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    own = (F.col(f"`{id_col}`") == F.col("__id")) & (F.crc32(F.col(f"`{text_col}`").cast("binary")) == F.col("__text"))
    joined = docs.drop("removed").join(cuts, own, "left").drop("__id", "__text")
    at = joined.columns.index(text_col)

    def cut(batches):
        for batch in batches:
            columns = list(batch.columns)
            texts = columns[at].to_pylist()
            for row, spans in enumerate(columns[-1].to_pylist()):
                if spans and texts[row] is not None:
                    kept, end = [], 0
                    for start, stop in merged((s["start"], s["end"]) for s in spans):
                        kept.append(texts[row][end:start])
                        end = stop
                    texts[row] = "".join((*kept, texts[row][end:]))
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return joined.mapInArrow(cut, joined.schema)
