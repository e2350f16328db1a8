"""Small document tables for the tests of the text operators."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts, sources=None, langs=None, first_id=0) -> DataFrame:
    rows = [
        (first_id + i, t, (langs or {}).get(i, "en"), sources[i] if sources else "web", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null ids, texts and other columns, empty and blank texts, a repeated row, and a very long text."""
    long_text = "lorem ipsum dolor " * 20_000
    rows = [
        (None, "a row without an id", "en", "web", 19),
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, " \n\t ", None, "web", 4),
        (4, "twice the same row", "en", "web", 18),
        (4, "twice the same row", "en", "web", 18),
        (5, long_text, "en", "web", len(long_text)),
        (6, "été \U0001f600 İstanbul 中文", "fr", "web", 20),
    ]
    return spark.createDataFrame(rows, SCHEMA)
