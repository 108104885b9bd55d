"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careledger.sources.schemas import RAW_TABLES
from careledger.sql_specs import load_sql_spec


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in a data directory."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql_spec(name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL spec against a data directory in DuckDB."""
    return connect_duckdb(data_dir).sql(load_sql_spec(name)).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    return _as_arrow(result).to_pylist()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a canonical order, with timestamps in UTC."""
    table = _as_arrow(result)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, then by their rounded floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_keys, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats are compared with a small tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sorted(actual).columns, _sorted(expected).columns
    ):
        if not actual_col.equals(expected_col.cast(actual_col.type)):
            for actual_value, expected_value in zip(
                actual_col.to_pylist(), expected_col.to_pylist()
            ):
                assert _equal(
                    actual_value, expected_value
                ), f"{name}: {actual_value!r} != {expected_value!r}"


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected`` in any order. Floats are compared with a small tolerance."""
    actual = to_tuples(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sorted(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {field.type}".replace("large_", "") for field in table.schema
    ]


def _equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
