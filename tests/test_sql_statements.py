"""Each query against its SQL statement run by DuckDB, on the smallest tables and on the odd copy."""

import duckdb
import pytest

from carewise.plans import catalog, sql
from frames import diff, duckdb_rows, normalized_rows, spark_rows

STATEMENTS = sql.statements()
# Queries that write tables or run streams are covered in test_tables_and_streams.
SKIP = {"incremental_ingest_restart"}
NAMES = sorted(n for n in STATEMENTS if n not in SKIP)
TABLES = ["care_records", "code_book", "state_codes", "curve_profiles"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    connection = duckdb.connect()
    connection.sql("SET TimeZone='UTC'")
    for t in TABLES:
        connection.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield connection
    connection.close()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql_statement(spark, folder, con, name):
    columns, expected = duckdb_rows(con, STATEMENTS[name])
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == columns
    got, want = normalized_rows(spark_rows(df)), normalized_rows(expected)
    assert got == want, diff(got, want)
