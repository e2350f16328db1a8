"""Prepare a folder's documents for training: five stages, each on what the one before it kept.

Each stage takes (spark, docs, folder), ``folder`` holding the benchmark items
as ``benchmark.parquet``, and returns a DataFrame. All but the last return the
columns of ``docs``; where a stage changes texts, ``n_chars`` follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewise.llm import decontamination, language_id, mixing, secret_scan, simhash
from carewise.llm.common import written
from carewise.sources.panel import table_path


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and name the language of those that have none given."""
    tagger = language_id.learn_languages(docs)
    return language_id.keep_languages(docs, tagger)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that are nothing else."""
    return _with_lengths(decontamination.remove_passages(docs, spark.read.parquet(table_path(folder, "benchmark"))))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and keys by a mask."""
    return _with_lengths(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, with the number of words taken of each, repetitions counted."""
    return mixing.mix_sources(docs).filter("taken > 0")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``; each result is saved in the cluster's shared folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
