"""Compare a Spark result with a DuckDB reference query over the same tables."""

import os

import duckdb
import numpy as np
import pyarrow as pa

from tallypress.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = f"{data_dir}/{table_name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _normalize_and_sort(
    connection: duckdb.DuckDBPyConnection, table: pa.Table
) -> pa.Table:
    """Strip time zones and sort by all columns, with floating-point columns last because they are inexact."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    connection.register("result", table.cast(pa.schema(fields)))
    order_by = ", ".join(
        f'"{f.name}"'
        for f in sorted(table.schema, key=lambda f: pa.types.is_floating(f.type))
    )
    return connection.sql(f"SELECT * FROM result ORDER BY {order_by}").to_arrow_table()


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, expected_sql: str
) -> None:
    """Assert that schemas and rows match, including duplicates. Floats are compared within a tolerance."""
    actual = _normalize_and_sort(connection, actual)
    expected = _normalize_and_sort(
        connection, connection.sql(expected_sql).to_arrow_table()
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )
