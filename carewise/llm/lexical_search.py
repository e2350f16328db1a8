"""The best documents for each of a set of items by the words they share, found by a dual-tree search.

A document scores by the item terms it holds: rare terms count more, repeats
less and less, and long documents are held back. The items form a tree, and so
do the documents of each chunk; every node holds the largest value of each
term below it. Together two nodes bound the scores of all their pairs, so these
are left out as a whole where the bound is below the ``k``-th best score of
each of the items. Nothing else is left out, so the
result is exact.

Items go to every task in blocks of at most ``BLOCK_BYTES`` of text; each block
is one pass over the documents. Only counts of item terms are written and
ranked, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.llm.common import written
from carewise.llm.decontamination import split_words

BLOCK_BYTES = 1 << 18
FANOUT = 16
CHUNK_CELLS = 1 << 20  # documents times terms looked at together; only bounds a task's memory


def count_terms(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document ``id``, ``n_terms`` of the whole text, and the ``terms`` of the vocabulary in it with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = {term: number for number, term in enumerate(vocabulary)}.get
        for batch in batches:
            sizes, held = [], []
            for text in batch.column(1).to_pylist():
                words = split_words(text)
                numbers = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
                sizes.append(len(words))
                held.append(np.unique(numbers[numbers >= 0], return_counts=True))
            ends = pa.array(np.cumsum([0, *(len(terms) for terms, _ in held)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *values]), pa.int32()))
                for values in (zip(*held, strict=True) if held else ((), ()))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=names)

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    names = ["id", "n_terms", "terms", "counts"]
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {id_type}, n_terms long, terms array<int>, counts array<int>")


class DualTreeSearch:
    """Keeps the ``k`` best documents of each item while chunks of documents are added.

    ``items`` holds each item's terms, the most common first, so that sorting
    puts items of one kind side by side. An inner node of their tree holds all
    terms of the items below it. Scores are whole numbers below 2**53, so sums
    of doubles are exact.
    """

    def __init__(self, items: list[np.ndarray], k: int):
        self.order, self.k = sorted(range(len(items)), key=lambda i: items[i].tolist()), k
        self.items = [[items[i] for i in self.order]]
        while len(self.items[-1]) > 1:
            below = self.items[-1]
            self.items.append([np.unique(np.concatenate(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        self.best: list[list[tuple]] = [[] for _ in items]
        self.weakest = [np.zeros(len(level)) for level in self.items]

    def add(self, ids: list, values: np.ndarray) -> None:
        """Search documents, given as columns with what each term adds to a score, alike ones side by side."""
        self.ids, self.docs = ids, [values]
        while self.docs[-1].shape[1] > 1:
            self.docs.append(_maxima(self.docs[-1]))
        self._descend(len(self.items) - 1, 0, len(self.docs) - 1, np.zeros(1, np.int64))

    def _descend(self, i: int, item: int, j: int, docs: np.ndarray) -> None:
        """Compare a node of the items with nodes of the documents, and go on below the pairs that may matter."""
        bounds = self.docs[j][self.items[i][item]][:, docs].sum(axis=0)
        near = (bounds > 0) & (bounds >= self.weakest[i][item])
        docs = docs[near]
        if not len(docs):
            return
        if i == j == 0:
            self._keep(item, docs, bounds[near])
            return
        if j:
            docs = (docs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            docs = docs[docs < self.docs[j - 1].shape[1]]
        below = range(item * FANOUT, min((item + 1) * FANOUT, len(self.items[i - 1]))) if i else (item,)
        for child in below:
            self._descend(max(i - 1, 0), child, max(j - 1, 0), docs)

    def _keep(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        found = [(-int(score), self.ids[doc] is None, self.ids[doc]) for doc, score in zip(docs, scores, strict=True)]
        best = self.best[item] = sorted(self.best[item] + found, key=_rank)[: self.k]
        if len(best) == self.k:
            self.weakest[0][item] = -best[-1][0]
            for level in range(1, len(self.weakest)):
                item //= FANOUT
                self.weakest[level][item] = self.weakest[level - 1][item * FANOUT : (item + 1) * FANOUT].min()

    def results(self) -> Iterator[tuple]:
        """(item's place in ``items``, document id, score) of everything kept."""
        for item, best in zip(self.order, self.best, strict=True):
            for score, _, doc in best:
                yield item, doc, -score


def _maxima(values: np.ndarray) -> np.ndarray:
    """The largest value of each row within every ``FANOUT`` columns."""
    return np.maximum.reduceat(values, np.arange(0, values.shape[1], FANOUT), axis=1)


def _rank(found: tuple) -> tuple:
    score, no_id, doc = found
    return (score, no_id) if no_id else (score, no_id, doc)


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[dict]:
    """Ids and distinct terms of the items, block by block."""
    texts = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{text_col}`").alias("text")).distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = size // BLOCK_BYTES + 1
    for block in range(n_blocks):
        terms: dict = {}
        for item, text in texts.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).toLocalIterator():
            terms.setdefault(item, set()).update(split_words(text))
        yield {item: held for item, held in terms.items() if held}


def _search_block(docs: DataFrame, terms: dict, k: int, id_col: str, text_col: str, item_type: str) -> DataFrame:
    vocabulary = sorted(set().union(*terms.values()))
    counted = written(count_terms(docs, vocabulary, id_col, text_col), "item-terms")
    n_docs, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n_holders in holders:
        weights[term] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n_holders + 1)))
    number = {term: i for i, term in enumerate(vocabulary)}
    numbers = [np.array(sorted((number[t] for t in held), key=lambda i: (weights[i], i))) for held in terms.values()]
    shared = docs.sparkSession.sparkContext.broadcast((pa.array(list(terms)), numbers, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_terms, weight = shared.value
        found = DualTreeSearch(item_terms, k)
        for batch in batches:
            for ids, values in score_chunks(batch, weight, n_docs, n_all):
                found.add(ids, values)
        at, docs_found, scores = zip(*found.results(), strict=True) if any(found.best) else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [item_ids.take(pa.array(at, pa.int64())), pa.array(docs_found, id_type), pa.array(scores, pa.int64())],
            names=["item", "doc", "score"],
        )

    id_type = _arrow_type(counted, "id")
    scored = counted.filter(F.size("terms") > 0)
    return scored.mapInArrow(search, f"item {item_type}, doc {counted.schema['id'].dataType.simpleString()}, score long")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def score_chunks(
    batch: pa.RecordBatch, weight: np.ndarray, n_docs: int, n_all: int
) -> Iterator[tuple[list, np.ndarray]]:
    """Ids of documents, and what each term would add to an item's score: a row per term, a column per document.

    Documents are sorted by the term that counts most, which puts those with the same rare passages side by side.
    """
    ids, n_terms, terms, counts = batch.columns
    sizes = np.diff(terms.offsets.to_numpy())
    if not len(sizes):
        return
    doc = np.repeat(np.arange(len(sizes)), sizes)
    held, times = (a.flatten().to_numpy().astype(np.int64) for a in (terms, counts))
    length = 10 + 90 * n_terms.to_numpy() * n_docs // n_all  # 100 for a document of average length
    value = weight[held] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
    top = held[np.lexsort((value, doc))][np.cumsum(sizes) - 1]
    order = np.argsort(top, kind="stable")
    place = np.argsort(order)[doc]
    by_place = np.argsort(place, kind="stable")
    place, held, value = place[by_place], held[by_place], value[by_place]
    width = max(FANOUT, CHUNK_CELLS // len(weight))
    for start in range(0, len(order), width):
        chunk = order[start : start + width]
        entries = slice(*np.searchsorted(place, (start, start + width)))
        values = np.zeros((len(weight), len(chunk)))
        values[held[entries], place[entries] - start] = value[entries]
        yield ids.take(pa.array(chunk)).to_pylist(), values


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Each item's ``k`` best documents: item id, ``rank`` from 1, document id and ``score``.

    Equal scores rank by ascending document id, those without an id last.
    Documents that share no term with an item, or only terms that nearly all
    documents hold, score 0 and are not listed, nor are items without terms.
    Texts under one item id form one item; so do those without an id. Repeated
    documents are ranked each. Other columns are not read.
    """
    item_type = items.schema[item_col].dataType.simpleString()
    blocks = [
        _search_block(docs, terms, k, id_col, text_col, item_type)
        for terms in _item_blocks(items, item_col, item_text_col)
        if terms
    ]
    if not blocks:
        nothing = items.select(F.col(f"`{item_col}`").alias("item")).limit(0).join(
            docs.select(F.col(f"`{id_col}`").alias("doc")).limit(0), F.lit(False)
        )
        blocks = [nothing.withColumn("score", F.lit(0).cast("long"))]
    found = reduce(DataFrame.unionByName, blocks)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"
    )
