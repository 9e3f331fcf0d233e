"""Compare query results, ignoring row order and allowing a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.queries.expected import load_expected_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_expected_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the library's reference SQL for the named query and return the result."""
    return run_sql(data_dir, load_expected_sql(query_name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that columns, types and rows match, treating null and NaN as distinct."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )
