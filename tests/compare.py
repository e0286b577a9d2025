"""Helpers to collect results and compare them with each other or with a job's SQL definition."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.definitions import get_sql_definition


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run `query` in DuckDB, with each table in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def run_sql_definition(name: str, source_dir: str) -> list[dict]:
    return run_sql(get_sql_definition(name), source_dir).to_pylist()


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, using Arrow to avoid converting timestamps to the local time zone."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_as_map(
    df: DataFrame, key: str | tuple[str, ...], value: str | tuple[str, ...]
) -> dict:
    """Collect rows into a dict mapping the `key` column(s) to the `value` column(s)."""

    def get_values(row: dict, columns: str | tuple[str, ...]) -> object:
        return (
            row[columns]
            if isinstance(columns, str)
            else tuple(row[name] for name in columns)
        )

    pairs = [
        (get_values(row, key), get_values(row, value)) for row in collect_records(df)
    ]
    assert len(dict(pairs)) == len(pairs), f"{key} is not a key of {pairs}"
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match within float tolerance, in any row order."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} is not {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, name: str, source_dir: str
) -> None:
    assert_tables_equal(actual, run_sql(get_sql_definition(name), source_dir))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors cannot reorder them."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-11)
    return value == other
