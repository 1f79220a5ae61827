"""Deduplication by key and top-N selection.

Deduplication uses an aggregate rather than a window. With map-side partial aggregation, each task
shuffles one row per key regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.parsing import cast_columns
from tallyhouse.model import TableSpec


def first_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the key and ``order_by`` columns of each key's first row, sorted ascending with nulls last.

    ``aggregates`` are additional aggregate expressions evaluated over all of the key's rows.
    """
    sort_fields = ", ".join(
        f"{column} IS NULL AS _null_{column}, {column}" for column in order_by
    )
    grouped = rows.groupBy(*key).agg(
        *alias_columns(_first=f"min(struct({sort_fields}))", **aggregates)
    )
    return grouped.select(
        *key, *(f"_first.{column}" for column in order_by), *aggregates
    )


def last_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all columns of each key's last row, sorted ascending by ``order_by`` with nulls first."""
    value_columns = [
        *order_by,
        *(column for column in rows.columns if column not in (*key, *order_by)),
    ]
    grouped = rows.groupBy(*key).agg(
        *alias_columns(_last=f"max(struct({', '.join(value_columns)}))")
    )
    return grouped.select(
        *(column if column in key else f"_last.{column}" for column in rows.columns)
    )


def deduplicate_by_key(
    staging_df: DataFrame, spec: TableSpec, *columns: str
) -> DataFrame:
    """Keep the first staging row per non-null key, comparing columns as strings from left to right.

    Returns the key and ``columns``, or all columns if none are given. Columns to the right of the
    last requested one cannot affect the result, so they are not read.
    """
    value_columns = [column for column in spec.columns if column not in spec.key]
    columns = columns or value_columns
    sort_columns = value_columns[: max(map(value_columns.index, columns)) + 1]
    keyed_df = staging_df.where(
        " AND ".join(f"{column} IS NOT NULL" for column in spec.key)
    )
    return first_row_per_key(keyed_df, spec.key, sort_columns).select(
        *spec.key, *columns
    )


def deduplicate_and_cast(
    staging_df: DataFrame, spec: TableSpec, *columns: str
) -> DataFrame:
    """Apply ``deduplicate_by_key`` and cast the columns to their logical types."""
    return cast_columns(deduplicate_by_key(staging_df, spec, *columns), spec)


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or within each ``per`` group, numbered from 1 in ``row_no``.

    In both cases Spark applies the limit within each partition before the shuffle.
    """
    if not per:
        rows = rows.orderBy(*order_by).limit(n)
    row_no = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return rows.select(row_no.alias("row_no"), "*").where(f"row_no <= {n}")
