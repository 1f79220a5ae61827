"""The strict clean layer, which enforces every severe rule.

Rows are removed in three steps and attributed to the first that applies: *invalid* rows violate a
severe value rule; *duplicate* rows are dropped when the valid rows are deduplicated by key; *orphan*
rows reference a parent that is missing or was just removed. The foreign key graph is acyclic, so
processing tables in topological order (parents first) reaches the fixed point in a single pass.

Duplicate keys and missing parents are detected from the key columns alone, so only candidate rows
are shuffled with all their columns. The scan that extracts the candidates also collects the invalid rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.duplicates import (
    deduplicate_with_counts,
    split_duplicate_candidates,
    build_duplicate_records,
)
from tallyhouse.cleaning.quarantine import CONTEXT_COLUMN, to_quarantine_records
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.model import TABLES
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import with_membership
from tallyhouse.quality.builtin import REFERENTIAL_RULES, SEVERE_VALUE_RULES
from tallyhouse.quality.engine import breaks, find_failing_rows
from tallyhouse.quality.rules import get_checked_tables
from tallyhouse.session import map_in_parallel
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize

REMOVAL_REASONS = ("invalid", "duplicate", "orphan")
IS_INVALID = "_is_invalid"


@dataclass(frozen=True)
class CascadeResult:
    """``kept`` holds the retained rows, still as strings; ``removed`` holds one record per removed row."""

    kept: Tables
    removed: DataFrame


def cascade(spark: SparkSession, staging: Tables) -> CascadeResult:
    """Split the staging tables into retained rows and quarantine records for invalid, duplicate and orphan rows."""
    invalid_rows = {}
    candidates = {}
    deduplicated = {}
    retained = {}
    orphan_keys = {}

    def process_table(name: str) -> None:
        spec = TABLES[name]
        fk_rules = [rule for rule in REFERENTIAL_RULES if rule.table == name]
        orphan_keys_by_rule = {
            rule.rule_id: orphan_keys[rule.parent].toDF(rule.column)
            for rule in fk_rules
        }
        df = staging[name].selectExpr(
            *spec.columns, f"NOT ({_build_validity_condition(name)}) AS {IS_INVALID}"
        )
        clean_rows, flagged_rows = split_duplicate_candidates(
            df, spec, *orphan_keys_by_rule.values(), fault=IS_INVALID
        )
        invalid_rows[name] = flagged_rows.where(IS_INVALID).drop(IS_INVALID)
        candidates[name] = flagged_rows.where(f"NOT {IS_INVALID}").drop(IS_INVALID)
        with_orphan_flags = _flag_orphans(
            deduplicate_with_counts(candidates[name], spec),
            orphan_keys_by_rule,
            candidates[name],
        )
        deduplicated[name] = materialize(with_orphan_flags, "cascade")
        retained[name] = clean_rows.union(
            deduplicated[name].where("NOT is_orphan").select(spec.columns)
        )
        if any(rule.parent == name for rule in REFERENTIAL_RULES):
            orphan_keys[name] = materialize(
                _find_orphan_keys(retained[name], name, staging), "cascade"
            )

    parents = {
        name: [rule.parent for rule in REFERENTIAL_RULES if rule.table == name]
        for name in TABLES
    }
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while ready := sorter.get_ready():
        map_in_parallel(spark, process_table, ready)
        sorter.done(*ready)

    invalid_records = [
        _records(
            find_failing_rows(invalid_rows, name, SEVERE_VALUE_RULES), name, "invalid"
        )
        for name in get_checked_tables(SEVERE_VALUE_RULES)
    ]
    duplicate_records = build_duplicate_records(candidates, deduplicated).selectExpr(
        "source_table",
        "record_identifier",
        "'duplicate' AS reason",
        "array(rule_id) AS rule_ids",
        CONTEXT_COLUMN,
    )
    orphan_records = [
        _records(deduplicated[name].where("is_orphan"), name, "orphan")
        for name in get_checked_tables(REFERENTIAL_RULES)
    ]
    return CascadeResult(
        {name: retained[name] for name in TABLES},
        union_all([*invalid_records, duplicate_records, *orphan_records]),
    )


def _build_validity_condition(table_name: str) -> str:
    any_violation = " OR ".join(
        breaks(rule) for rule in SEVERE_VALUE_RULES if rule.table == table_name
    )
    return f"NOT ({any_violation or 'false'})"


def _records(df: DataFrame, table_name: str, reason: str) -> DataFrame:
    return to_quarantine_records(
        df, TABLES[table_name], reason=f"'{reason}'", rule_ids="failed_rules"
    )


def _find_orphan_keys(
    retained: DataFrame, parent_table: str, staging: Tables
) -> DataFrame:
    """Return the foreign key values, across all child tables, that match no retained row in ``parent_table``."""
    fk_rules = [rule for rule in REFERENTIAL_RULES if rule.parent == parent_table]
    (parent_column,) = {rule.parent_column for rule in fk_rules}
    child_keys = [
        staging[rule.table].select(*alias_columns(key=rule.column, is_kept="false"))
        for rule in fk_rules
    ]
    by_key = union_all(
        [
            retained.select(*alias_columns(key=parent_column, is_kept="true")),
            *child_keys,
        ]
    ).groupBy("key")
    return (
        by_key.agg(*alias_columns(is_kept="bool_or(is_kept)"))
        .where("key IS NULL OR NOT is_kept")
        .select("key")
    )


def _flag_orphans(
    df: DataFrame, orphan_keys_by_rule: Tables, skew_from: DataFrame
) -> DataFrame:
    """Add ``failed_rules`` (the foreign key rules with no matching retained parent) and ``is_orphan``."""
    columns, failure_exprs = df.columns, []
    for rule_id, orphan_keys in orphan_keys_by_rule.items():
        (column,) = orphan_keys.columns
        df = with_membership(df, column, orphan_keys, f"lost_{column}", skew_from)
        failure_exprs.append(
            f"CASE WHEN lost_{column} OR {column} IS NULL THEN '{rule_id}' END"
        )
    failed_rules_expr = (
        f"array_compact(CAST(array({', '.join(failure_exprs)}) AS ARRAY<STRING>))"
    )
    validated = df.selectExpr(*columns, f"{failed_rules_expr} AS failed_rules")
    return validated.selectExpr("*", "size(failed_rules) > 0 AS is_orphan")
