"""Run SQL over an export with DuckDB and compare results, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from sluicebox.queries.expected import load_expected_sql
from sluicebox.queries.export import EXPORT_SCHEMAS

EXPECTED_SQL = load_expected_sql()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in EXPORT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).removeprefix("large_")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not affect the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns differ: {set(actual_schema) ^ set(expected_schema) or actual_schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
