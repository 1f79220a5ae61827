"""Compare Spark results against the SQL specifications, executed in DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.model import TABLES
from tallyhouse.sources.datasets import UNBUNDLED_TABLES
from tallyhouse.specification import build_specification_sql

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_expected_rows(
    name: str, data_dir: str | Path, overrides: Mapping[str, str] | None = None
) -> list[tuple]:
    """Run a specification and return its rows. ``overrides`` maps raw tables to SQL queries that replace them."""
    connection = connect(data_dir)
    overrides = overrides or {}
    for table, sql in overrides.items():
        connection.execute(f"CREATE TABLE new_{table} AS {sql}")
    for table in overrides:
        connection.execute(
            f"CREATE OR REPLACE VIEW raw_{table} AS SELECT * FROM new_{table}"
        )
    return connection.execute(build_specification_sql(name)).fetchall()


def updated_orders_sql() -> dict[str, str]:
    """Return a ``get_expected_rows`` override for the orders table with all updates applied."""
    return {
        "orders": f"SELECT * EXCLUDE (update_id) FROM ({build_specification_sql('updated_export')})"
    }


def later_export_sql() -> dict[str, str]:
    """Return ``get_expected_rows`` overrides that read each table from the later export."""
    bundle_sql = "SELECT {} FROM later_bundle WHERE table_name = '{}'"
    return {
        name: (
            f"FROM later_{name}"
            if name in UNBUNDLED_TABLES
            else bundle_sql.format(", ".join(spec.columns), name)
        )
        for name, spec in TABLES.items()
    }


def assert_matches_specification(
    result: DataFrame, name: str, data_dir: str | Path
) -> None:
    assert_matches_sql(result, build_specification_sql(name), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same column names, types and rows as the query, ignoring row order."""
    cursor = connect(data_dir).execute(sql)
    sql_types = [
        (name, str(sql_type).lower().replace(" ", ""))
        for name, sql_type, *_ in cursor.description
    ]
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(sql_type, sql_type)) for name, sql_type in sql_types
    ]
    assert_same_rows(result.collect(), cursor.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, ignoring float rounding error and JSON formatting or key order."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, str) and value.startswith('{"'):
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
