"""The care-record schema and readers.

Records arrive as one row per child (``StFCID``) and fiscal year (``FY``).
Reading always uses the declared schema. A column of another type fails the
job; one that a file lacks reads as NULL here, so the ingest jobs check for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 17 condition and removal-reason flags, in stored column order.
CONDITION_FLAGS = [
    "MR", "VISHEAR", "PHYDIS", "OTHERMED", "PHYABUSE", "SEXABUSE", "NEGLECT",
    "AAPARENT", "DAPARENT", "CHILDIS", "CHBEHPRB", "PRTSDIED", "PRTSJAIL",
    "NOCOPE", "ABANDMNT", "RELINQSH", "HOUSING",
]

_INT = T.IntegerType()
_STR = T.StringType()

CARE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("StFCID", _STR),
        T.StructField("FY", _INT),
        T.StructField("St", _STR),
        T.StructField("DOB", _STR),
        T.StructField("SEX", _INT),
        T.StructField("RaceEthn", _INT),
        T.StructField("EVERADPT", _INT),
        T.StructField("CLINDIS", _INT),
        T.StructField("MANREM", _INT),
        T.StructField("EmotDist", _INT),
    ]
    + [T.StructField(name, _INT) for name in CONDITION_FLAGS]
    + [
        T.StructField("CURPLSET", _INT),
        T.StructField("TOTALREM", _INT),
        T.StructField("DISREASN", _INT),
        T.StructField("Entered", _INT),
        T.StructField("Exited", _INT),
        T.StructField("InAtEnd", _INT),
        T.StructField("DoDFCDt", _STR),
        T.StructField("TPRDate", _STR),
        T.StructField("source_file", _STR),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CODE_BOOK_SCHEMA = T.StructType(
    [T.StructField("variable", _STR), T.StructField("code", _INT), T.StructField("label", _STR)]
)

STATE_CODES_SCHEMA = T.StructType(
    [T.StructField("st", _STR), T.StructField("state_name", _STR), T.StructField("first_fy", _INT)]
)

CURVE_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", _INT),
        T.StructField("scenario", _STR),
        T.StructField("profile_no", _INT),
        T.StructField("EmotDist", _INT),
        T.StructField("SEX", _STR),
        T.StructField("race", _STR),
        T.StructField("St", _STR),
        T.StructField("age_at_adopt", _INT),
        T.StructField("estimator", _STR),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_care_records(spark: SparkSession, path: str) -> DataFrame:
    """All stored records, null fiscal years included."""
    return _read(spark, path, CARE_RECORDS_SCHEMA)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The analysis panel: every record with a fiscal year, copies kept.

    The ``FY IS NOT NULL`` filter reaches the Parquet scan as a pushed filter.
    """
    return read_care_records(spark, path).filter(F.col("FY").isNotNull())


def read_code_book(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CODE_BOOK_SCHEMA)


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, STATE_CODES_SCHEMA)


def read_curve_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CURVE_PROFILES_SCHEMA)
