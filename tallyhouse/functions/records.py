"""Row-level expressions for staging tables: record identifiers, JSON serialization, and null and character counts."""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.model import TableSpec


def record_identifier(spec: TableSpec) -> str:
    """Return SQL that concatenates the raw key columns with '-', yielding null if any of them is null."""
    return " || '-' || ".join(spec.key)


def to_record_json(spec: TableSpec, source_columns: Iterable[str] | None = None) -> str:
    """Return SQL that serializes a raw row as JSON, including nulls. ``source_columns`` overrides the input names."""
    fields = ", ".join(
        f"{source} AS {column}"
        for source, column in zip(
            source_columns or spec.columns, spec.columns, strict=True
        )
    )
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def count_nulls(columns: Iterable[str]) -> str:
    """Return SQL that counts a row's null values across ``columns``."""
    return " + ".join(f"int({column} IS NULL)" for column in columns) or "0"


def count_chars(columns: Iterable[str]) -> str:
    """Return SQL that counts a row's Unicode code points across ``columns``."""
    return (
        " + ".join(f"coalesce(bigint(length({column})), 0)" for column in columns)
        or "0"
    )
