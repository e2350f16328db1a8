"""The text operators applied to a folder of tables.

Each function takes a session and a folder with ``documents.parquet`` (and
``benchmark`` or ``labels`` where needed) and returns one row per document.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewise.llm import (
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    pii,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from carewise.llm.common import remainder
from carewise.sources.panel import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    grouped = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts_32k(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), path.read_bytes())
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in each document, by position."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text, and whether it is kept."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of the ids."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document already holds."""
    return line_dedup.repeated_passages(_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the ids."""
    docs, held_out = _table(spark, folder, "documents"), F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    tagger = language_id.learn_languages(docs.filter(~held_out))
    return language_id.tag_languages(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "parts"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, by position."""
    return pii.find_personal_data(_table(spark, folder, "documents"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the weight of their common terms."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
