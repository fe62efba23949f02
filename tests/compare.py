"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.feeds import FEEDS

TABLES = (
    "topic_messages",
    "device_ticks",
    "track_steps",
    *(feed.name for feed in FEEDS),
)


def run_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each table found in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast string and timestamp columns to canonical Arrow types."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us", "UTC" if data_type.tz else None)
        return pa.string() if "string" in str(data_type) else data_type

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not change their order."""
    sort_cols = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_cols])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows are not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_table(actual_df.toArrow(), run_query(data_dir, query))
