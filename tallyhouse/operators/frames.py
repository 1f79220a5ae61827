"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import alias_exprs


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The unions form a balanced tree because Spark re-analyses the whole plan at every step.
    """
    first, *rest = dfs
    if not rest:
        return first
    midpoint = len(rest) // 2
    return union_all([first, *rest[:midpoint]]).unionByName(
        union_all(rest[midpoint:]), allowMissingColumns=True
    )


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of independently computed single-row aggregates into one row."""
    unioned = union_all(aggregates)
    return unioned.selectExpr(
        *alias_exprs(**{column: f"max({column})" for column in unioned.columns})
    )


def unpivot_exprs(
    df: DataFrame, columns: Sequence[str], row_exprs: Iterable[Sequence[str]]
) -> DataFrame:
    """Unpivot ``df`` into rows defined by SQL expressions.

    With aggregate expressions, all rows are computed in a single pass and returned even for empty input.
    Otherwise each input row yields one output row per entry in ``row_exprs``.
    """
    struct_fields = (
        ", ".join(f"{expr} AS {name}" for name, expr in zip(columns, row, strict=True))
        for row in row_exprs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs_sql}) AS _rows").selectExpr("inline(_rows)")


def unpivot_metrics(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Return ``metric`` and ``value`` rows from a mapping of labels to scalar numeric SQL expressions."""
    row_exprs = [(f"'{label}'", f"double({expr})") for label, expr in metrics.items()]
    return unpivot_exprs(df, ["metric", "value"], row_exprs)


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, such as parsed timestamps, without predicate pushdown.

    The optimizer would push a regular filter below their projection and recompute them for every
    reference. A generator that yields zero or one row is not pushed down. This is only worthwhile
    if most rows satisfy the condition.
    """
    return df.selectExpr(
        "*", f"explode(CASE WHEN {condition} THEN array(true) END) AS _holds"
    ).drop("_holds")


def literal_table(
    spark: SparkSession, rows: Iterable[Iterable[object]], schema: str
) -> DataFrame:
    """Parameters, such as rule definitions, as one partition of known size that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys."""
    return reduce(
        lambda acc, condition: acc & condition,
        (left[column].eqNullSafe(right[column]) for column in join_keys),
    )


def with_grand_total(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the sum of a column to every row. Unlike an unpartitioned window, this preserves parallelism."""
    return df.withColumn(output_column, df.selectExpr(f"sum({column})").scalar())
