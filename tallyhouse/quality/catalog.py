"""User-defined quality rules, stored in a catalog table so that adding a rule requires no code change."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from tallyhouse.model import ColumnKind
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.quality.engine import evaluate_rules
from tallyhouse.quality.rules import (
    QualityDimension,
    Rule,
    Severity,
    foreign_key,
    in_order,
    not_null,
    unique,
    valid,
)
from tallyhouse.sources.datasets import Tables

log = logging.getLogger(__name__)

CATALOG_SCHEMA = """
    rule_id STRING, quality_dimension STRING, table_name STRING, column_names ARRAY<STRING>, severity STRING,
    parent_table STRING, parent_column STRING, min_value DOUBLE, max_value DOUBLE
"""

# Maps each table name to its column names.
ColumnsByTable = Mapping[str, Sequence[str]]


class InvalidRuleError(ValueError):
    """Raised when a catalog entry cannot be parsed into a rule."""


@dataclass(frozen=True)
class CatalogRules:
    """Rules parsed from a catalog, along with the IDs of its invalid entries."""

    rules: list[Rule]
    faulty_ids: list[str]


def evaluate_catalog(catalog: DataFrame, tables: Tables) -> DataFrame:
    """Evaluate every catalog entry. Invalid entries get status ERROR and do not block the others."""
    spark = catalog.sparkSession
    parsed = read_rules(catalog, {name: df.columns for name, df in tables.items()})
    results = evaluate_rules(spark, tables, parsed.rules).select(
        "rule_id", "total_records", "failed_records", "status"
    )
    return append_error_results(results, parsed.faulty_ids)


def append_error_results(
    results: DataFrame, faulty_rule_ids: Sequence[str]
) -> DataFrame:
    """Append a result row with the rule ID and status ERROR for each invalid catalog entry."""
    error_rows = [(rule_id, "ERROR") for rule_id in faulty_rule_ids]
    return union_all(
        [
            results,
            literal_table(
                results.sparkSession, error_rows, "rule_id STRING, status STRING"
            ),
        ]
    )


def read_rules(catalog: DataFrame, columns_by_table: ColumnsByTable) -> CatalogRules:
    """Parse the catalog into rules. It is hand-written configuration, so it is safe to collect to the driver."""
    parsed = CatalogRules([], [])
    for entry in catalog.collect():
        try:
            parsed.rules.append(rule_from_entry(entry, columns_by_table))
        except InvalidRuleError as error:
            log.warning("rule %s is not evaluated: %s", entry.rule_id, error)
            parsed.faulty_ids.append(entry.rule_id)
    return parsed


def rule_from_entry(entry: Row, columns_by_table: ColumnsByTable) -> Rule:
    """Build a rule from a catalog entry. Only identifiers in ``columns_by_table`` are allowed in SQL expressions."""
    table = entry.table_name
    columns = entry.column_names or []
    _validate_identifiers(columns_by_table, table, columns)
    match entry.quality_dimension, columns:
        case QualityDimension.COMPLETENESS, [column]:
            rule = not_null(table, column)
        case QualityDimension.UNIQUENESS, [_, *_]:
            rule = unique(table, *columns)
        case QualityDimension.REFERENTIAL, [column]:
            _validate_identifiers(
                columns_by_table, entry.parent_table, [entry.parent_column]
            )
            rule = foreign_key(table, column, entry.parent_table, entry.parent_column)
        case QualityDimension.VALIDITY, [column]:
            rule = valid(
                table,
                column,
                _out_of_range_condition(entry.min_value, entry.max_value),
                read_as=ColumnKind.NUMBER,
            )
        case QualityDimension.CONSISTENCY, [earlier, later]:
            rule = in_order(table, earlier, later, read_as=ColumnKind.TIME)
        case _:
            raise InvalidRuleError(
                f"there is no {entry.quality_dimension} rule on {len(columns)} columns"
            )
    severity = Severity.HIGH if entry.severity == Severity.HIGH else Severity.LOW
    return replace(rule, rule_id=entry.rule_id, severity=severity)


def _validate_identifiers(
    columns_by_table: ColumnsByTable, table: str | None, columns: list[str | None]
) -> None:
    if table not in columns_by_table:
        raise InvalidRuleError(f"unknown table {table!r}")
    for column in columns:
        if column not in columns_by_table[table]:
            raise InvalidRuleError(f"unknown column {column!r} in {table}")


def _out_of_range_condition(min_value: float | None, max_value: float | None) -> str:
    bounds = {"<": min_value, ">": max_value}
    conditions = [
        f"{{value}} {comparison} double('{bound!r}')"
        for comparison, bound in bounds.items()
        if bound is not None and not math.isnan(bound)
    ]
    return " OR ".join(conditions) or "false"
