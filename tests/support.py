"""Test helpers for comparing results against DuckDB and writing small Parquet tables."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillquant.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: str, table_name: str, rows: list) -> None:
    """Write dicts or tuples as a Parquet file with the schema of the named table."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def run_duckdb(data_dir: str, sql: str, **extra_tables) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the tables in `data_dir` and any `extra_tables` registered as views."""
    with duckdb.connect() as connection:
        for name in {
            entry.removesuffix(".parquet") for entry in os.listdir(data_dir)
        } - extra_tables.keys():
            if name in sql and os.path.exists(table_path(data_dir, name)):
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *keys: str) -> dict:
    """Return the rows indexed by the given key columns, asserting that the key is unique."""
    rows = to_records(table)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and comparing doubles within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: "double" in str(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, a, b in zip(sort_columns, actual_row, expected_row):
            assert _values_match(
                a, b, tolerance
            ), f"{name}: {a!r} != {b!r} in {actual_row}"


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=a.tzinfo or timezone.utc) == b.replace(
            tzinfo=b.tzinfo or timezone.utc
        )
    return type(a) is type(b) and a == b
