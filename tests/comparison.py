"""Assertion helpers that compare query results against DuckDB results for the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.sources.tables import TABLE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each stored table registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=TOLERANCE, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"the values of {name} differ"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones from timestamps and sort rows by all non-list columns, with floating-point columns last."""
    columns = {
        name: (
            values.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(values.type)
            else values
        )
        for name, values in zip(table.column_names, table.columns)
    }
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns).sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_list(field.type)
        ]
    )
