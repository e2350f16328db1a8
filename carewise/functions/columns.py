"""Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Where Spark's ANSI mode would raise (division by zero, a bad
date), the ``try_`` forms give NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted as a year-month-day birth date; month and day may be unpadded.
YMD_LAYOUTS = ["yyyy-M-d", "yyyy/M/d", "yyyyMMdd"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: Column | str) -> Column:
    """Date from year-month-day text; empty, malformed or impossible text gives NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, layout) for layout in YMD_LAYOUTS])


def sex_label(c: Column | str) -> Column:
    """1 is 'male', any other code 'female'; a missing code stays missing."""
    c = _col(c)
    return F.when(c == 1, F.lit("male")).when(c.isNotNull(), F.lit("female"))


def race_group(c: Column | str) -> Column:
    """1 '1white', 2 'black', 7 'latino', everything else (missing too) 'other'.

    '1white' sorts first, so it becomes the baseline level of the model.
    """
    c = _col(c)
    return (
        F.when(c == 1, F.lit("1white"))
        .when(c == 2, F.lit("black"))
        .when(c == 7, F.lit("latino"))
        .otherwise(F.lit("other"))
    )


def age_group(c: Column | str) -> Column:
    """Right-closed age bins 0-2, 3-6, 7-10, 11-13, 14+; negatives fall in the first, NULL stays NULL."""
    c = _col(c)
    return (
        F.when(c <= 2, F.lit("0-2"))
        .when(c <= 6, F.lit("3-6"))
        .when(c <= 10, F.lit("7-10"))
        .when(c <= 13, F.lit("11-13"))
        .when(c > 13, F.lit("14+"))
    )


def id_prefix(c: Column | str, length: int = 2) -> Column:
    """The first ``length`` characters of an id, exactly as stored."""
    return F.substring(_col(c), 1, length)


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double; NULL when either side is NULL or ``den`` is 0."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio * F.lit(scale) if scale != 1.0 else ratio


def percent_label(p: Column | str) -> Column:
    """A proportion as a percentage with one decimal, e.g. 0.1234 -> '12.3%'."""
    return F.format_string("%.1f%%", _col(p) * 100)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day, in UTC, of the month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
