"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yearline.definitions import sql_definition


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per exported table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the exported tables and return an Arrow table."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(statement))


def _sort_canonically(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif actual_col != expected_col:
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatch = [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )


def assert_matches_definition(df: DataFrame, query, data_dir: str) -> None:
    """Assert that `df` matches the result of the query's SQL definition on the same tables."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql_definition(query)))
