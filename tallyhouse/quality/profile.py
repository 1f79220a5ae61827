"""Staging column profiles: unparseable values, missing values, cardinalities and hot keys.

Each profile scans a table once and shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns, sum_counts
from tallyhouse.functions.parsing import parse_value
from tallyhouse.functions.sketches import SHARD_EXPR, hll_sketch
from tallyhouse.model import TABLES, TableSpec
from tallyhouse.operators.frames import literal_table, unpivot_exprs, union_all
from tallyhouse.sources.datasets import Tables

# At this capacity, the frequent-items sketch's error is at most 3.5 / 16,384 of the row count.
MAX_TRACKED_KEYS = 10_000


def type_conformance(staging: Tables) -> DataFrame:
    """Count unparseable values per numeric or timestamp column and report the most frequent one."""
    parse_counts = union_all(
        _count_parse_results(staging[name], spec)
        for name, spec in TABLES.items()
        if spec.typed_columns
    )
    aggs = alias_columns(
        filled_values="sum(filled)",
        unreadable_values="sum(filled) FILTER (WHERE text IS NOT NULL)",
        commonest_unreadable="min_by(text, struct(-filled, text)) FILTER (WHERE text IS NOT NULL)",
    )
    group_keys = ["table_name", "column_name"]
    stats = (
        parse_counts.groupBy(*group_keys, "text")
        .agg(*alias_columns(filled="sum(filled)"))
        .groupBy(group_keys)
        .agg(*aggs)
    )
    expected_types = [
        (spec.name, name, spec.kinds[name].value)
        for spec in TABLES.values()
        for name in spec.typed_columns
    ]
    return (
        literal_table(
            stats.sparkSession,
            expected_types,
            "table_name STRING, column_name STRING, expected_type STRING",
        )
        .join(stats, group_keys, "left")
        .fillna(0, ["filled_values", "unreadable_values"])
        .selectExpr("*", "if(unreadable_values > 0, 'FAIL', 'PASS') AS status")
    )


def _count_parse_results(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count non-null values (``filled``) by column and unparseable ``text``, which is null if parsing succeeds.

    Nearly all rows parse fully and aggregate into a single group, so the unpivot input is small.
    """
    columns = spec.typed_columns
    unparseable_exprs = {
        f"bad_{name}": f"CASE WHEN {parse_value(name, spec.kinds[name])} IS NULL THEN {name} END"
        for name in columns
    }
    counts = raw_df.groupBy(*alias_columns(**unparseable_exprs)).agg(
        *alias_columns(**{f"filled_{name}": f"count({name})" for name in columns})
    )
    row_exprs = [
        (f"'{spec.name}'", f"'{name}'", f"bad_{name}", f"filled_{name}")
        for name in columns
    ]
    return unpivot_exprs(
        counts, ["table_name", "column_name", "text", "filled"], row_exprs
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return exact null and blank counts, min and max length, and approximate distinct count per string column."""
    aggs = alias_columns(
        row_count=sum_counts("row_count"),
        null_count=sum_counts("null_count"),
        blank_count=sum_counts("blank_count"),
        min_length="min(min_length)",
        max_length="max(max_length)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    shards = union_all(_profile_shards(name, df) for name, df in tables.items())
    return shards.groupBy("table_name", "column_name").agg(*aggs)


def _profile_shards(table: str, df: DataFrame) -> DataFrame:
    profile_exprs = ", ".join(f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_count,
            count_if(trim({column}) = '') AS blank_count,
            min(length({column})) AS min_length,
            max(length({column})) AS max_length,
            {hll_sketch(column)} AS sketch)""" for column in df.columns)
    shards = (
        df.groupBy(*alias_columns(shard=SHARD_EXPR))
        .agg(*alias_columns(profiles=f"array({profile_exprs})"))
        .selectExpr("inline(profiles)")
    )
    column_names_df = literal_table(
        df.sparkSession, [[column] for column in df.columns], "column_name STRING"
    )
    return union_all([shards, column_names_df]).selectExpr(
        f"'{table}' AS table_name", "*"
    )


def find_frequent_keys(
    tables: Tables,
    columns_by_table: Mapping[str, Sequence[str]],
    min_share: float = 0.0045,
) -> DataFrame:
    """Return values whose estimated share of their table's rows is at least ``min_share``, without shuffling keys.

    ``columns_by_table`` lists the columns to profile. The count error is within 0.03% of the table's row count.
    """
    shards = []
    for table, columns in columns_by_table.items():
        sketch_exprs = ", ".join(
            f"struct('{name}' AS column_name, approx_top_k_accumulate({name}, {MAX_TRACKED_KEYS}) AS sketch)"
            for name in columns
        )
        aggs = alias_columns(rows="count(*)", sketches=f"array({sketch_exprs})")
        shard_sketches = (
            tables[table].groupBy(*alias_columns(shard=SHARD_EXPR)).agg(*aggs)
        )
        shards.append(
            shard_sketches.selectExpr(
                f"'{table}' AS table_name", "rows", "inline(sketches)"
            )
        )
    # At most 1 / min_share values can qualify; the extra slots allow for sketch error and null.
    top_k = min(int(2 / min_share) + 1, MAX_TRACKED_KEYS)
    return (
        union_all(shards)
        .groupBy("table_name", "column_name")
        .agg(
            *alias_columns(
                table_rows="sum(rows)",
                sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})",
            )
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
            "table_rows",
        )
        .toDF("column_name", "key_value", "approx_rows", "table_rows")
        .where(f"key_value IS NOT NULL AND approx_rows >= {min_share} * table_rows")
    )
