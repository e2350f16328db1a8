"""Helpers shared by the text operators: Arrow batches of texts, spans, samples and written tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewise.session import run_dir

SPACE_CLASS = r"\x20\x09-\x0D"  # the white space that separates words

Texts = list[str | None]


def map_texts(
    docs: DataFrame,
    text_col: str,
    prepare: Callable[[], Callable[[Texts], Sequence[Iterable]]],
    results: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Columns computed from each text, beside the columns in ``keep``.

    ``prepare`` runs once per task and returns a function from a list of texts
    (None for null) to one list per column of ``results``, a DDL schema. No
    other column of ``docs`` is read, so names cannot clash.
    """
    added = StructType.fromDDL(results)
    kept = StructType([docs.schema[c] for c in keep])
    n_kept = len(keep)

    def run(batches):
        compute = prepare()
        types = None
        for batch in batches:
            columns = compute(batch.column(n_kept).to_pylist())
            types = types or _arrow_types(added)
            made = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(n_kept)] + made, names=[*kept.names, *added.names]
            )

    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text_col}`").cast("string").alias("__text"))
    return source.mapInArrow(run, StructType([*kept.fields, *added.fields]))


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema]


def rewrite_texts(docs: DataFrame, text_col: str, prepare: Callable[[], Callable[[Texts], Texts]]) -> DataFrame:
    """``docs`` with each text replaced by what the prepared function makes of it; null stays null."""
    at = docs.columns.index(text_col)
    names = docs.columns

    def run(batches):
        rewrite = prepare()
        for batch in batches:
            arrays = list(batch.columns)
            arrays[at] = pa.array(rewrite(arrays[at].to_pylist()), type=pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.mapInArrow(run, docs.schema)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the cluster's shared folder.

    Later reads neither repeat the work nor depend on the executors that did
    it, and the planner knows the table's size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a stable split of the documents; null for a null id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % modulus


def hashed_sample(df: DataFrame, id_col: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of their id, and never more than twice as many."""
    total = df.count()
    if total <= rows:
        return df
    position = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).bitwiseAND(F.lit((1 << 53) - 1))
    return df.filter(position < int((1 << 53) * rows / total)).limit(2 * rows)


Span = tuple[str, int, int]


def join_spans(spans: list[Span], order: dict[str, int]) -> str:
    """``kind:start:end`` of every span, by start and then by the kind's rank, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
