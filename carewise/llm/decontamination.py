"""Find passages of benchmark items in training documents, and cut them out.

A passage is a window of ``window`` consecutive words of an item; an item with
fewer words is one window. Each task indexes its share of the corpus: it keeps
the stretches whose words and word pairs all occur in the benchmark (no window
can lie elsewhere), builds an FM-index of them, searches all windows backward
and locates their occurrences. Documents are never shuffled.

The benchmark is the query set and goes to every task, in blocks of at most
``BLOCK_BYTES`` of text; each block is one pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewise.llm.fm_index import FMIndex

BLOCK_BYTES = 16 << 20
SHARD_WORDS = 1 << 19  # words per index; only bounds a task's memory

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; letters A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
    for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


def item_windows(items: Sequence[tuple[str | None, str | None]], window: int) -> tuple[dict, dict]:
    """Numbers of the items' words, and by length the distinct windows with the ids of the items that hold each."""
    words: dict[bytes, int] = {}
    held: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        numbers = [words.setdefault(w, len(words) + 1) for w in split_words(text)]
        for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
            held.setdefault(tuple(numbers[at : at + window]), set()).update([item] if item is not None else [])
    by_length = {}
    for length in sorted({len(p) for p in held}):
        rows = [p for p in held if len(p) == length]
        by_length[length] = np.array(rows, np.int64), [sorted(held[p]) for p in rows]
    return words, by_length


class PassageFinder:
    """Searches texts for the windows that ``item_windows`` returns."""

    def __init__(self, words: dict[bytes, int], by_length: dict[int, tuple[np.ndarray, list[list[str]]]]):
        self.words, self.by_length = words, by_length
        self.n_symbols = len(words) + 1
        pairs = [np.unique(p[:, :-1] * self.n_symbols + p[:, 1:]) for p, _ in by_length.values()]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)

    def find(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each text: its number of words, which words lie in an occurrence, and the items found."""
        get, shard, size = self.words.get, [], 0
        for text in texts:
            words = split_words(text)
            shard.append(np.fromiter(map(get, words, repeat(0)), np.int64, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                yield from self._find(shard)
                shard, size = [], 0
        yield from self._find(shard)

    def _find(self, docs: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        ends = np.cumsum([len(d) + 1 for d in docs], dtype=np.int64)  # a 0 stands before each document
        words = np.zeros(int(ends[-1]) if docs else 0, np.int64)
        for end, numbers in zip(ends, docs, strict=True):
            words[end - len(numbers) : end] = numbers
        hit = np.zeros(len(words), bool)
        items: dict[int, set[str]] = {}
        at = self._candidates(words)
        if len(at):
            # Stretches that don't follow each other directly are kept apart by a 0.
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            symbols = np.insert(words[at], starts, 0)
            origin = np.insert(at, starts, -1)
            index = FMIndex(symbols, self.n_symbols)
            for length, (phrases, holders) in self.by_length.items():
                which, low, high = index.search(phrases)
                count = high - low
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                found = origin[index.locate(np.repeat(low, count) + offset)]
                for shift in range(length):
                    hit[found + shift] = True
                doc = np.searchsorted(ends, found, side="right")
                for pair in np.unique(doc * len(phrases) + np.repeat(which, count)):
                    items.setdefault(int(pair) // len(phrases), set()).update(holders[int(pair) % len(phrases)])
        for number, (end, own) in enumerate(zip(ends, docs, strict=True)):
            yield len(own), hit[end - len(own) : end], items.get(number, set())

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Positions in stretches of known words and word pairs that are as long as the shortest window."""
        if not self.by_length or not len(words):
            return np.empty(0, np.int64)
        at = np.flatnonzero(words)
        follows = np.diff(at, prepend=-2) == 1
        second = np.flatnonzero(follows)
        if len(second):
            pair = words[at[second] - 1] * self.n_symbols + words[at[second]]
            slot = np.minimum(np.searchsorted(self.pairs, pair), max(0, len(self.pairs) - 1))
            follows[second] = self.pairs[slot] == pair if len(self.pairs) else False
        run = np.cumsum(~follows)
        long_runs = np.bincount(run, minlength=1) >= min(self.by_length) if len(run) else np.empty(0, bool)
        return at[long_runs[run]] if len(run) else at


def _blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> list[Broadcast]:
    """The benchmark's windows, in blocks of bounded size, ready for the tasks."""
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(item_windows([tuple(r) for r in items.filter(block == b).collect()], window))
        for b in range(n_blocks)
    ]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document: ``n_words``, the word ranges inside passages, and the items they come from.

    ``spans`` holds merged ranges of word numbers as start, end, start, end ...
    (end exclusive) and ``items`` the sorted ids. A null or wordless text has
    no words and no spans. Items without words are never found; passages of
    items without an id count, but list no item. Repeated documents or items
    change nothing for the others. Other columns are not read.
    """
    schema = StructType.fromDDL("n_words long, n_hit long, spans array<int>, items array<string>")
    found = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("__text")).withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in schema}
    )
    for block in _blocks(benchmark, window, item_col, item_text_col):

        def search(batches, block=block):
            finder = PassageFinder(*block.value)
            for batch in batches:
                ids, texts, _, _, known_spans, known_items = batch.columns
                rows = []
                for (n, hit, items), old, other in zip(
                    finder.find(texts.to_pylist()), known_spans.to_pylist(), known_items.to_pylist(), strict=True
                ):
                    for start, end in zip((old or [])[::2], (old or [])[1::2], strict=True):
                        hit[start:end] = True
                    rows.append((n, int(hit.sum()), _edges(hit), sorted(items.union(other or ()))))
                made = zip(*rows, strict=True) if rows else [[]] * 4
                types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [ids, texts, *(pa.array(c, type=t) for c, t in zip(made, types, strict=True))], names=batch.schema.names
                )

        found = found.mapInArrow(search, found.schema)
    return found.drop("__text")


def _edges(hit: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of True."""
    return np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the text.

    What stands between a passage's first and last word goes; all else stays as
    it is, other columns included. A document that has no word left after the
    cut is dropped. The result holds no window of the benchmark, not even one
    made by a cut.
    """
    at, schema = docs.columns.index(text_col), docs.schema
    blocks = _blocks(benchmark, window, item_col, item_text_col)

    def cut(batches):
        finders = [PassageFinder(*block.value) for block in blocks]
        for batch in batches:
            texts = batch.column(at).to_pylist()
            left, emptied = list(range(len(texts))), set()
            while left:
                changed = []
                for finder in finders:
                    searched = finder.find([texts[i] for i in left])
                    for i, (n, hit, _) in zip(left, searched, strict=True):
                        if hit.any():
                            texts[i] = _without(texts[i], _edges(hit))
                            changed.append(i)
                            if hit.all():
                                emptied.add(i)
                left = sorted(set(changed) - emptied)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, type=pa.string())
            kept = pa.array([i not in emptied for i in range(len(texts))], type=pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(kept)

    return docs.mapInArrow(cut, schema)


def _without(text: str, edges: list[int]) -> str:
    """``text`` without the characters from the first to the last word of each word range."""
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        out.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join((*out, text[at:]))
