"""Batch evaluation of data quality rules in a small number of passes.

All row rules for a table share one scan, which shuffles only their counts. All key rules (uniqueness
and foreign keys) share one aggregation over the key columns. This avoids joins, and partial aggregation
reduces a skewed or null key to one row per task before the shuffle. Additional rules therefore add
columns to the job, but no stages.

For large tables, composite string keys are prefiltered by hash with a Bloom filter, so that only
potentially duplicated key values enter that aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.expressions import (
    alias_exprs,
    alias_columns,
    percentage,
    quoted,
)
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.operators.joins import fits_broadcast, join_dimension, with_membership
from tallyhouse.operators.sieves import (
    MIGHT_CONTAIN_COLUMN,
    hash_expr,
    find_duplicate_key_hashes,
    build_bloom_filter,
    probe_bloom_filter,
)
from tallyhouse.quality.rules import (
    AfterParentRule,
    ForeignKeyRule,
    RowRule,
    Rule,
    UniqueRule,
)
from tallyhouse.sources.datasets import Tables

RULE_SCHEMA = "rule_id STRING, table_name STRING, column_name STRING, quality_dimension STRING, severity STRING"
STATUS_EXPR = "CASE WHEN failed_records = 0 THEN 'PASS' WHEN severity = 'HIGH' THEN 'FAIL' ELSE 'WARN' END"

# Rules aggregated together form a group. Each rule has a slot in its group for its total and failed counts.
SLOT_SCHEMA = "group_no INT, slot INT"
# Sentinel that replaces slot 0 for rows whose key is known to be unique.
SINGLETON_SLOT = -1


@dataclass
class _KeyRuleGroup:
    """Rules that share a key. Uniqueness rules use slot 0, and foreign key rules start at slot 1."""

    table: str
    columns: tuple[str, ...]
    uniqueness: list[UniqueRule] = field(default_factory=list)
    foreign_keys: list[ForeignKeyRule] = field(default_factory=list)


def evaluate_rules(
    spark: SparkSession, tables: Tables, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its counts and status: PASS, or else FAIL or WARN depending on severity."""
    key_groups, scan_groups = _group_rules(rules)
    slots_by_group = [
        [
            *((0, rule) for rule in group.uniqueness),
            *enumerate(group.foreign_keys, start=1),
        ]
        for group in key_groups
    ]
    slots_by_group += map(enumerate, scan_groups)
    rule_metadata = [
        (
            group_no,
            slot,
            rule.rule_id,
            rule.table,
            rule.subject,
            rule.dimension.value,
            rule.severity.value,
        )
        for group_no, slots in enumerate(slots_by_group)
        for slot, rule in slots
    ]

    count_dfs = [
        literal_table(spark, [], f"{SLOT_SCHEMA}, total BIGINT, failed BIGINT")
    ]
    if key_groups:
        count_dfs.append(
            _aggregate_slot_counts(_evaluate_key_rules(tables, key_groups))
        )
    if scan_groups:
        row_results = (
            _evaluate_row_rules(tables, group, group_no)
            for group_no, group in enumerate(scan_groups, start=len(key_groups))
        )
        count_dfs.append(_aggregate_slot_counts(union_all(row_results)))
    metric_exprs = alias_exprs(
        total_records="coalesce(total, 0)",
        failed_records="coalesce(failed, 0)",
        failure_percentage=f"coalesce({percentage('failed', 'total')}, 0)",
    )
    return (
        literal_table(spark, rule_metadata, f"{SLOT_SCHEMA}, {RULE_SCHEMA}")
        .join(union_all(count_dfs), ["group_no", "slot"], "left")
        .selectExpr("* EXCEPT (group_no, slot, total, failed)", *metric_exprs)
        .selectExpr("*", f"{STATUS_EXPR} AS status")
    )


def find_failing_rows(tables: Tables, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of a table that violate row or foreign key rules, with the rule IDs in ``failed_rules``."""
    source_df = tables[table]
    rules_by_flag = {
        f"_passes_{rule_no}": rule
        for rule_no, rule in enumerate(rules)
        if rule.table == table
    }
    row_rule_exprs = {
        flag: f"NOT {breaks(rule)}"
        for flag, rule in rules_by_flag.items()
        if isinstance(rule, RowRule)
    }
    flagged_df = source_df.selectExpr("*", *alias_exprs(**row_rule_exprs))
    for flag, rule in rules_by_flag.items():
        if isinstance(rule, ForeignKeyRule):
            parent_keys = tables[rule.parent].select(rule.parent_column)
            flagged_df = with_membership(
                flagged_df, rule.column, parent_keys, flag, skew_from=source_df
            )
        elif flag not in row_rule_exprs:
            raise ValueError(f"{rule.rule_id} does not single out rows")
    failed_rules_expr = f"filter(_rule_ids, (rule_id, position) -> NOT array({', '.join(rules_by_flag)})[position])"
    return (
        flagged_df.where(f"NOT ({' AND '.join(rules_by_flag)})")
        .withColumn("_rule_ids", lit([rule.rule_id for rule in rules_by_flag.values()]))
        .selectExpr(
            *map(quoted, source_df.columns), f"{failed_rules_expr} AS failed_rules"
        )
    )


def breaks(rule: RowRule) -> str:
    """Return a SQL condition that matches rows violating the rule and never evaluates to null."""
    return f"coalesce(({rule.applies}) AND ({rule.fails}), false)"


def _group_rules(rules: Sequence[Rule]) -> tuple[list[_KeyRuleGroup], list[list[Rule]]]:
    """Group key rules by key, and all other rules by the scan that evaluates them."""
    key_groups: dict[tuple, _KeyRuleGroup] = {}
    scan_groups: dict[object, list[Rule]] = defaultdict(list)

    def get_or_create_key_group(table: str, *columns: str) -> _KeyRuleGroup:
        return key_groups.setdefault((table, columns), _KeyRuleGroup(table, columns))

    for rule in rules:
        match rule:
            case UniqueRule():
                get_or_create_key_group(rule.table, *rule.key).uniqueness.append(rule)
            case ForeignKeyRule():
                get_or_create_key_group(
                    rule.parent, rule.parent_column
                ).foreign_keys.append(rule)
            case RowRule():
                scan_groups[rule.table].append(rule)
            case AfterParentRule():
                scan_groups[rule] = [rule]
            case _:
                raise TypeError(f"cannot evaluate {rule!r}")
    return list(key_groups.values()), list(scan_groups.values())


def _evaluate_row_rules(
    tables: Tables, rules: Sequence[Rule], group_no: int
) -> DataFrame:
    """Return each row's contribution to the total and failed counts of one table's rules."""
    df = tables[rules[0].table]
    match rules:
        case [AfterParentRule(link=link, earlier=earlier, later=later)]:
            parents_by_key = tables[link.parent].groupBy(
                *alias_columns(_key=quoted(link.parent_column))
            )
            child_df = df.select(
                *alias_columns(_key=quoted(link.column), _later=quoted(later))
            )
            df = join_dimension(
                child_df,
                parents_by_key.agg(*alias_columns(_earlier=f"max({quoted(earlier)})")),
                "_key",
            )
            count_exprs = [("1", "int(_earlier > _later)")]
        case _:
            count_exprs = [
                (f"int({rule.applies})", f"int({breaks(rule)})") for rule in rules
            ]
    return df.selectExpr(f"{group_no} AS group_no", *_slot_count_exprs(count_exprs))


def _evaluate_key_rules(
    tables: Tables, key_groups: Sequence[_KeyRuleGroup]
) -> DataFrame:
    """Count each key value in its own table and all referencing tables to detect duplicate keys and orphan rows."""
    shared_columns: dict[tuple[int, str], str] = {}
    key_dfs = []
    for group_no, group in enumerate(key_groups):
        key_df = _select_key_values(tables[group.table], group)
        for slot, rule in enumerate(group.foreign_keys, start=1):
            key_df = key_df.union(
                tables[rule.table].selectExpr(str(slot), quoted(rule.column))
            )
        # Different keys share a column in the unioned DataFrame only if their data types match.
        key_types = [sql_type for _, sql_type in key_df.dtypes[1:]]
        column_names = [
            shared_columns.setdefault(index_and_type, f"part_{len(shared_columns)}")
            for index_and_type in enumerate(key_types)
        ]
        key_dfs.append(
            key_df.toDF("slot", *column_names).selectExpr(
                f"{group_no} AS group_no", "*"
            )
        )

    child_slots = range(1, 1 + max(len(group.foreign_keys) for group in key_groups))
    rows_per_slot = {
        f"rows_{slot}": f"count_if(slot = {slot})" for slot in (0, *child_slots)
    }
    rows_per_slot["single_rows"] = f"count_if(slot = {SINGLETON_SLOT})"
    key_is_null = " AND ".join(f"{name} IS NULL" for name in shared_columns.values())
    count_exprs = [("rows_0 + single_rows", "int(rows_0 > 1)")]
    count_exprs += [
        (f"rows_{slot}", f"if(rows_0 = 0 OR {key_is_null}, rows_{slot}, 0)")
        for slot in child_slots
    ]
    key_counts = (
        union_all(key_dfs)
        .groupBy("group_no", *shared_columns.values())
        .agg(*alias_columns(**rows_per_slot))
    )
    return key_counts.selectExpr("group_no", *_slot_count_exprs(count_exprs))


def _select_key_values(df: DataFrame, group: _KeyRuleGroup) -> DataFrame:
    """Select each row's slot and key. Keys known to be unique are nulled so each task aggregates them as one group."""
    key_df, columns = df.select(*map(quoted, group.columns)), [
        f"_{index}" for index in range(len(group.columns))
    ]
    key_df = key_df.toDF(*columns)
    if (
        len(columns) < 2
        or any(sql_type != "string" for _, sql_type in key_df.dtypes)
        or fits_broadcast(key_df)
    ):
        return key_df.selectExpr("0", "*")
    flagged_df = probe_bloom_filter(
        key_df,
        build_bloom_filter(find_duplicate_key_hashes(key_df, columns)),
        [hash_expr(*columns)],
    )
    return flagged_df.selectExpr(
        f"if({MIGHT_CONTAIN_COLUMN}, 0, {SINGLETON_SLOT})",
        *(f"if({MIGHT_CONTAIN_COLUMN}, {column}, NULL)" for column in columns),
    )


def _slot_count_exprs(count_exprs: Sequence[tuple[str, str]]) -> list[str]:
    return [
        aliased_expr
        for slot, (total_expr, failed_expr) in enumerate(count_exprs)
        for aliased_expr in (
            f"{total_expr} AS total_{slot}",
            f"{failed_expr} AS failed_{slot}",
        )
    ]


def _aggregate_slot_counts(counts: DataFrame) -> DataFrame:
    """Sum the ``total`` and ``failed`` counts, returning one row per group and slot."""
    slots = range(len(counts.columns) // 2)
    slot_structs = ", ".join(
        f"struct({slot} AS slot, sum(total_{slot}) AS total, sum(failed_{slot}) AS failed)"
        for slot in slots
    )
    return (
        counts.groupBy("group_no")
        .agg(*alias_columns(slots=f"array({slot_structs})"))
        .selectExpr("group_no", "inline(slots)")
    )
