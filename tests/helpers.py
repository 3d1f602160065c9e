"""Test helpers for comparing tables and running DuckDB queries over a data directory."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mailclock.schema import TABLE_SCHEMAS

# Simulate query plans for large tables: disable automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(sql: str, data_dir: str, **views: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any additional ``views``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        for name, table in views.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error does not reorder the rows."""
    exact_values = [repr(v) for v in row if not isinstance(v, float)]
    return exact_values, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance 1e-9)."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
