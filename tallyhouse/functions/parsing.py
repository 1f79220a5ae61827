"""Parse staging strings into integers, decimals and timestamps.

Spark's casts accept far more formats than the exports allow (``1e3``, ``2023-1-5T10``, ``+7``), so
each cast is guarded by a regex. A string in any other format is unparseable and becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_exprs, quoted
from tallyhouse.model import ColumnKind, TableSpec

# The accepted pattern and target SQL type for each column kind.
TYPE_FORMATS = {
    ColumnKind.INT: ("-?[0-9]{1,9}", "INT"),
    ColumnKind.NUMBER: ("-?[0-9]{1,12}(?:[.][0-9]+)?", "DECIMAL(18, 2)"),
    ColumnKind.TIME: (
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
        "TIMESTAMP_NTZ",
    ),
}


def matches_format(text: str, kind: ColumnKind) -> str:
    """Return SQL that checks a string against the pattern for ``kind``, ignoring leading and trailing spaces."""
    pattern, _ = TYPE_FORMATS[kind]
    return rf"{text} RLIKE r'\A *{pattern} *\z'"


def parse_value(text: str, kind: ColumnKind) -> str:
    """Return SQL that parses a string expression as ``kind``, yielding null if it is unparseable."""
    if kind is ColumnKind.TEXT:
        return text
    _, sql_type = TYPE_FORMATS[kind]
    return f"CASE WHEN {matches_format(text, kind)} THEN try_cast({text} AS {sql_type}) END"


def cast_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns of ``df`` to their types in ``spec``. Columns not in the spec pass through."""
    cast_exprs = {
        name: parse_value(quoted(name), spec.kinds.get(name, ColumnKind.TEXT))
        for name in df.columns
    }
    return df.selectExpr(*alias_exprs(**cast_exprs))


def with_typed_column(
    raw_df: DataFrame, spec: TableSpec, name: str, expression: str
) -> DataFrame:
    """Add a column computed from the typed values, leaving the existing columns as raw strings."""
    return cast_columns(raw_df.selectExpr("*", "struct(*) AS _raw"), spec).selectExpr(
        "_raw.*", f"{expression} AS {name}"
    )


def filter_on_typed_values(
    raw_df: DataFrame, spec: TableSpec, condition: str
) -> DataFrame:
    """Return the raw rows whose typed values satisfy ``condition``."""
    return (
        with_typed_column(raw_df, spec, "_is_kept", condition)
        .where("_is_kept")
        .drop("_is_kept")
    )
