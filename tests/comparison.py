"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Register the tables in `data_dir` as DuckDB views and return the result of `statement`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}', hive_partitioning = false)"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    renamed = table.rename_columns(
        [f"column_{index}" for index in range(table.num_columns)]
    )
    sort_fields = sorted(
        renamed.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return renamed.sort_by([(field.name, "ascending") for field in sort_fields])
