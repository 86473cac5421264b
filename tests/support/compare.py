"""Compare results as multisets of rows, ignoring row order."""

from collections import Counter

import duckdb

from patronage.queries import sql
from patronage.schema import SOURCE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
}
_DUCKDB_TO_SPARK_TYPES["timestamp"] = "timestamp_ntz"


def to_multiset(rows):
    """Count the occurrences of each row, rounding doubles to ten decimal places."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 10)
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(normalize(value) for value in row) for row in rows)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over a data directory and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(t, t))
            for name, t in zip(result.columns, dtypes)
        ]
        return columns, result.fetchall()


def assert_matches_sql(df, data_dir, query_name):
    """Assert that a DataFrame's column names, types and rows match the named library SQL query."""
    columns, rows = run_duckdb_query(data_dir, sql.statement(query_name))
    assert df.dtypes == columns, f"{df.dtypes} should be {columns}"
    actual = to_multiset(df)
    expected = to_multiset(rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        actual == expected
    ), f"{query_name} on {data_dir}: extra {extra[:3]}, missing {missing[:3]}"
