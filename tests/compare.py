"""Helpers for comparing results against reference SQL queries, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumeline.queries.sql import load_statement
from plumeline.schemas import INPUT_TABLES


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(input_dir: str, query_name: str) -> pa.Table:
    return run_sql(input_dir, load_statement(query_name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match. Floats use a tolerance, as summation order can vary."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal & pc.equal(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    floats_last = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in floats_last]
    )
