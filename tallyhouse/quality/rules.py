"""Declarative data quality rules. They reference tables and columns by name, so they work with any schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from tallyhouse.functions.expressions import quoted
from tallyhouse.functions.parsing import parse_value
from tallyhouse.model import ColumnKind


class QualityDimension(StrEnum):
    """Data quality dimensions, in report order."""

    COMPLETENESS = "COMPLETENESS"
    UNIQUENESS = "UNIQUENESS"
    REFERENTIAL = "REFERENTIAL"
    VALIDITY = "VALIDITY"
    CONSISTENCY = "CONSISTENCY"


class Severity(StrEnum):
    """Rule severity: a violation results in FAIL for HIGH and WARN for LOW."""

    HIGH = "HIGH"
    LOW = "LOW"


@dataclass(frozen=True)
class Rule:
    """Base class for rules. ``subject`` is a display label for the columns or relationship checked."""

    rule_id: str
    table: str
    subject: str
    dimension: QualityDimension
    severity: Severity


@dataclass(frozen=True)
class RowRule(Rule):
    """Row-level check: rows matching the SQL condition ``applies`` fail if they also match ``fails``."""

    fails: str
    applies: str = "true"


@dataclass(frozen=True)
class UniqueRule(Rule):
    """Uniqueness check: each duplicated ``key`` value counts as one failure. Nulls compare equal."""

    key: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKeyRule(Rule):
    """Referential integrity check: rows fail if ``column`` is null or has no match in the parent column."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class AfterParentRule(Rule):
    """Cross-table check: rows fail if their ``later`` timestamp precedes a parent row's ``earlier`` timestamp."""

    link: ForeignKeyRule
    earlier: str
    later: str


def get_checked_tables(rules: Iterable[Rule]) -> list[str]:
    """Return the distinct names of the tables checked by ``rules``."""
    return list(dict.fromkeys(rule.table for rule in rules))


def not_null(table: str, column: str, severity: Severity = Severity.HIGH) -> RowRule:
    """Build a rule that fails rows where ``column`` is null. Empty strings pass."""
    failure_condition = f"{quoted(column)} IS NULL"
    return RowRule(
        f"COMP-{table}-{column}",
        table,
        column,
        QualityDimension.COMPLETENESS,
        severity,
        failure_condition,
    )


def unique(
    table: str, *key_columns: str, severity: Severity = Severity.HIGH
) -> UniqueRule:
    """Build a rule that counts each duplicated combination of ``key_columns`` as one failure."""
    return UniqueRule(
        f"UNIQ-{table}",
        table,
        ", ".join(key_columns),
        QualityDimension.UNIQUENESS,
        severity,
        key_columns,
    )


def foreign_key(
    table: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    severity: Severity = Severity.HIGH,
) -> ForeignKeyRule:
    """Build a rule that fails rows with no match in ``parent``. ``parent_column`` defaults to ``column``."""
    rule_id = f"REF-{table}-{parent}"
    referenced_column = parent_column or column
    return ForeignKeyRule(
        rule_id,
        table,
        column,
        QualityDimension.REFERENTIAL,
        severity,
        column,
        parent,
        referenced_column,
    )


def valid(
    table: str,
    column: str,
    bad: str,
    read_as: ColumnKind = ColumnKind.TEXT,
    severity: Severity = Severity.HIGH,
) -> RowRule:
    """Build a rule that fails non-null values matching ``bad``, a SQL condition on ``{value}``.

    String columns are first parsed as ``read_as``. Unparseable values count as checked but never fail.
    """
    failure_condition = bad.replace("{value}", parse_value(quoted(column), read_as))
    row_filter = f"{quoted(column)} IS NOT NULL"
    return RowRule(
        f"DOM-{table}-{column}",
        table,
        column,
        QualityDimension.VALIDITY,
        severity,
        failure_condition,
        row_filter,
    )


def in_order(
    table: str,
    earlier: str,
    later: str,
    read_as: ColumnKind = ColumnKind.TEXT,
    required: tuple[str, ...] = (),
    severity: Severity = Severity.HIGH,
) -> RowRule:
    """Build a rule that fails rows where ``earlier`` is after ``later`` and all ``required`` timestamps are non-null."""
    subject = f"{earlier} <= {later}"
    parsed = {
        column: parse_value(quoted(column), read_as)
        for column in (earlier, later, *required)
    }
    conditions = [f"{parsed[earlier]} > {parsed[later]}"]
    conditions += [
        f"{parsed[column]} IS NOT NULL"
        for column in required
        if column not in (earlier, later)
    ]
    return RowRule(
        f"DATE-{subject}",
        table,
        subject,
        QualityDimension.CONSISTENCY,
        severity,
        " AND ".join(conditions),
    )


def after_parent(
    fk_rule: ForeignKeyRule,
    earlier: str,
    later: str,
    severity: Severity = Severity.HIGH,
) -> AfterParentRule:
    """Build a rule like ``in_order``, with ``earlier`` read from the parent row referenced by ``fk_rule``."""
    subject = f"{earlier} <= {later}"
    rule_id = f"DATE-{subject}"
    return AfterParentRule(
        rule_id,
        fk_rule.table,
        subject,
        QualityDimension.CONSISTENCY,
        severity,
        fk_rule,
        earlier,
        later,
    )
