"""Deduplicate tables by key and build a quarantine record for every dropped row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.quarantine import CONTEXT_COLUMN
from tallyhouse.functions.expressions import alias_exprs
from tallyhouse.functions.records import record_identifier, to_record_json
from tallyhouse.model import TABLES, TableSpec
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import first_row_per_key
from tallyhouse.operators.sieves import (
    MIGHT_CONTAIN_COLUMN,
    hash_expr,
    find_duplicate_key_hashes,
    build_bloom_filter,
    probe_bloom_filter,
)
from tallyhouse.operators.windows import SortedGroups, sum_before
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize


def split_duplicate_candidates(
    raw_df: DataFrame,
    spec: TableSpec,
    *candidate_values: DataFrame,
    fault: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows with a guaranteed unique key and materialized candidates.

    Candidates include all rows with a duplicate key and any row matching one of the ``candidate_values``
    DataFrames, each of which has a subset of the table's columns.

    ``fault`` names an additional non-null boolean column that is preserved in the candidates. Rows where
    it is true are always candidates and are excluded from duplicate key detection.
    """
    flag_columns, valid_df = (
        ([fault], raw_df.where(f"NOT {fault}")) if fault else ([], raw_df)
    )
    hashes = [
        values.selectExpr(f"{hash_expr(*values.columns)} AS key_hash")
        for values in candidate_values
    ]
    bloom_filter = build_bloom_filter(
        union_all([find_duplicate_key_hashes(valid_df, spec.key), *hashes])
    )
    probes = [
        hash_expr(*spec.key),
        *(hash_expr(*values.columns) for values in candidate_values),
    ]
    probed = probe_bloom_filter(
        raw_df.select(*spec.columns, *flag_columns), bloom_filter, probes
    )
    is_candidate = " OR ".join([MIGHT_CONTAIN_COLUMN, *flag_columns])
    candidates = materialize(
        probed.where(is_candidate).drop(MIGHT_CONTAIN_COLUMN), "suspects"
    )
    return probed.where(f"NOT ({is_candidate})").select(spec.columns), candidates


def deduplicate_with_counts(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key, including null keys, with the key's original row count in ``source_rows``."""
    value_columns = [column for column in spec.columns if column not in spec.key]
    return first_row_per_key(raw_df, spec.key, value_columns, source_rows="count(*)")


def build_duplicate_records(staging: Tables, deduplicated: Tables) -> DataFrame:
    """Build a quarantine record for every staging row dropped by deduplication.

    ``deduplicated`` holds the materialized ``deduplicate_with_counts`` output for each table. Only rows with
    duplicate keys are sorted and numbered. All tables are processed together, and skewed keys are split across tasks.
    """
    specs = [TABLES[name] for name in deduplicated]
    duplicate_rows = union_all(
        _get_duplicate_key_rows(staging[spec.name], deduplicated[spec.name], spec)
        for spec in specs
    )
    group_sizes = union_all(df.select("source_rows") for df in deduplicated.values())
    max_group_size = group_sizes.selectExpr("coalesce(max(source_rows), 0)").first()[0]
    positional_columns = _get_positional_columns(
        max(specs, key=lambda spec: len(spec.columns))
    )
    nulls_last_order = [
        sort_expr
        for column in positional_columns
        for sort_expr in (f"{column} IS NULL", column)
    ]
    numbered = SortedGroups.of(
        duplicate_rows, "_key", nulls_last_order, max_group_size
    ).with_columns(_earlier=sum_before("1"))

    json_cases = " ".join(
        f"WHEN '{spec.name}' THEN {to_record_json(spec, _get_positional_columns(spec))}"
        for spec in specs
    )
    return numbered.rows.where("_earlier > 0").selectExpr(
        "source_table",
        "record_identifier",
        "'UNIQ-' || source_table AS rule_id",
        "_earlier + 1 AS copy_no",
        "is_exact_copy",
        f"CASE source_table {json_cases} END AS {CONTEXT_COLUMN}",
    )


def _get_duplicate_key_rows(
    raw_df: DataFrame, deduplicated: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return all rows with a duplicate key, using column names common to all tables."""
    key_expr = f"{_serialize_key(spec)} AS _key"
    row_expr = f"array({', '.join(spec.columns)})"
    duplicate_keys = deduplicated.where("source_rows > 1").selectExpr(
        key_expr, f"{row_expr} AS _lead"
    )
    duplicate_rows = join_dimension(
        raw_df.selectExpr("*", key_expr), duplicate_keys, "_key", "inner"
    )
    detail_exprs = alias_exprs(
        source_table=f"'{spec.name}'",
        record_identifier=record_identifier(spec),
        is_exact_copy=f"{row_expr} = _lead",
        **dict(zip(_get_positional_columns(spec), spec.columns, strict=True)),
    )
    return duplicate_rows.selectExpr("_key", *detail_exprs)


def _serialize_key(spec: TableSpec) -> str:
    """Return SQL encoding the key and table name as a non-null string. Length suffixes prevent collisions, even with nulls."""
    parts = (
        f"coalesce({column} || '#' || length({column}), '#')" for column in spec.key
    )
    return f"concat_ws('/', {', '.join(parts)}, '{spec.name}')"


def _get_positional_columns(spec: TableSpec) -> list[str]:
    """Return positional column aliases, shared by all tables so they can be unioned."""
    return [f"_cell_{position}" for position in range(len(spec.columns))]
