"""SQL statements (DuckDB dialect) of what each query returns, one file per query.

Each file is named for the query whose result it computes and reads the
tables as views under their own names (``care_records``, ``code_book``,
``state_codes``, ``curve_profiles``). The tests compare the Spark jobs with
these statements; they are written in a direct list-and-join style, not in
the shape of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name to SQL text, for every query that has a statement."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
