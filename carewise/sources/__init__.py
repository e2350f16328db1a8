"""Readers, the declared record schema, ingest and keyed upserts."""

from carewise.sources.panel import (
    CARE_RECORDS_SCHEMA,
    CODE_BOOK_SCHEMA,
    CONDITION_FLAGS,
    CURVE_PROFILES_SCHEMA,
    STATE_CODES_SCHEMA,
    read_care_records,
    read_code_book,
    read_curve_profiles,
    read_panel,
    read_state_codes,
    table_path,
)

__all__ = [
    "CARE_RECORDS_SCHEMA",
    "CODE_BOOK_SCHEMA",
    "CONDITION_FLAGS",
    "CURVE_PROFILES_SCHEMA",
    "STATE_CODES_SCHEMA",
    "read_care_records",
    "read_code_book",
    "read_curve_profiles",
    "read_panel",
    "read_state_codes",
    "table_path",
]
