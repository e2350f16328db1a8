"""Column expressions shared by the operators."""

from carewise.functions.columns import (
    age_group,
    id_prefix,
    parse_ymd,
    percent_label,
    race_group,
    safe_ratio,
    sex_label,
    utc_day,
    utc_month_start,
)

__all__ = [
    "age_group",
    "id_prefix",
    "parse_ymd",
    "percent_label",
    "race_group",
    "safe_ratio",
    "sex_label",
    "utc_day",
    "utc_month_start",
]
