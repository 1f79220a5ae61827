"""Detect changes between two exports of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.model import TableSpec
from tallyhouse.operators.picking import deduplicate_by_key


def diff_exports(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Count added, removed, changed and unchanged keys, broken down by which columns changed.

    A full load overwrites a table without keeping history, so this diff provides the change summary.
    Both sides are deduplicated by key, and strings are compared exactly with null-safe equality.
    """
    value_columns = [column for column in spec.columns if column not in spec.key]
    old_df, new_df = (
        deduplicate_by_key(df, spec).selectExpr(
            *spec.key, f"struct({', '.join(value_columns)}) AS {side}"
        )
        for side, df in (("old", before), ("new", after))
    )
    diff_exprs = ", ".join(
        f"CASE WHEN NOT old.{column} <=> new.{column} THEN '{column}' END"
        for column in value_columns
    )
    group_keys = alias_columns(
        change="""CASE WHEN old IS NULL THEN 'added'
                       WHEN new IS NULL THEN 'removed'
                       WHEN old = new THEN 'unchanged'
                       ELSE 'changed' END""",
        changed_columns=f"CASE WHEN old <> new THEN concat_ws(', ', {diff_exprs}) END",
    )
    return (
        old_df.join(new_df, list(spec.key), "full")
        .groupBy(*group_keys)
        .agg(*alias_columns(key_count="count(*)"))
    )
