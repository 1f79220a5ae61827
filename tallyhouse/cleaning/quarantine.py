"""Build quarantine records with a failing staging row's identifier, failure reason and raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.cleaning.tables import (
    HAS_INVALID_WEIGHT,
    HAS_MISSING_MEASURE,
    PAYMENT_ROUTES,
)
from tallyhouse.functions.expressions import alias_exprs
from tallyhouse.functions.parsing import with_typed_column
from tallyhouse.functions.records import record_identifier, to_record_json
from tallyhouse.model import ORDER_PAYMENTS, PRODUCTS, TABLES, TableSpec
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.engine import find_failing_rows
from tallyhouse.quality.rules import Rule, get_checked_tables
from tallyhouse.sources.datasets import Tables

CONTEXT_COLUMN = "original_values_or_context"

# Established labels for each violation: (rule id, rule name, failure reason).
INVALID_WEIGHT_RULE = (
    "DOM-products-weight",
    "Physical Dimensions Validation",
    "Weight must be > 0",
)
MISSING_MEASURE_RULE = (
    "COMP-products-dims",
    "Physical Dimensions Validation",
    "Missing all physical dimensions",
)
INVALID_INSTALLMENTS_RULE = (
    "DOM-order_payments-installments",
    "Installments > 0",
    "Installments is < 1",
)


def to_quarantine_records(
    raw_df: DataFrame, spec: TableSpec, **detail_exprs: str
) -> DataFrame:
    """Convert staging rows to quarantine records, with ``detail_exprs`` between the identifier and the raw JSON."""
    columns = {
        "source_table": f"'{spec.name}'",
        "record_identifier": record_identifier(spec),
        **detail_exprs,
    }
    return raw_df.selectExpr(
        *alias_exprs(**columns, **{CONTEXT_COLUMN: to_record_json(spec)})
    )


def restore_staging_rows(
    records: DataFrame, spec: TableSpec, json_column: str = CONTEXT_COLUMN
) -> DataFrame:
    """Rebuild one table's staging rows by parsing ``json_column`` in its quarantine records."""
    row_expr = (
        f"from_json({json_column}, '{spec.staging_schema.simpleString()}') AS row"
    )
    return (
        records.where(f"source_table = '{spec.name}'")
        .selectExpr(row_expr)
        .select("row.*")
    )


def add_audit_columns(records: DataFrame, id_column: str) -> DataFrame:
    """Add a UUID and a detection timestamp to records before they are written."""
    return records.selectExpr(
        f"uuid() AS {id_column}", "*", "current_timestamp() AS detected_at"
    )


def invalid_records(staging: Tables) -> DataFrame:
    """Return the standard quarantine records: products with invalid measurements and payments without installments."""
    return find_invalid_products(staging["products"]).unionByName(
        find_invalid_payments(staging["order_payments"])
    )


def find_invalid_products(raw_df: DataFrame) -> DataFrame:
    """Find products with a non-positive weight or a missing measurement. These also remain in the clean table."""
    return _build_first_violation_records(
        raw_df,
        PRODUCTS,
        {
            HAS_INVALID_WEIGHT: INVALID_WEIGHT_RULE,
            HAS_MISSING_MEASURE: MISSING_MEASURE_RULE,
        },
    )


def find_invalid_payments(raw_df: DataFrame) -> DataFrame:
    """Find payments with fewer than one installment."""
    return _build_first_violation_records(
        raw_df,
        ORDER_PAYMENTS,
        {PAYMENT_ROUTES["quarantine"]: INVALID_INSTALLMENTS_RULE},
    )


def rule_failures(staging: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one quarantine record per staging row and violated rule."""
    return union_all(
        to_quarantine_records(
            find_failing_rows(staging, table, rules),
            TABLES[table],
            rule_id="explode(failed_rules)",
        )
        for table in get_checked_tables(rules)
    )


def _build_first_violation_records(
    raw_df: DataFrame,
    spec: TableSpec,
    rules_by_condition: dict[str, tuple[str, str, str]],
) -> DataFrame:
    """Build a record for each row whose typed values match a failure condition, reporting only the first match."""
    cases = " ".join(
        f"WHEN {condition} THEN array{rule_labels!r}"
        for condition, rule_labels in rules_by_condition.items()
    )
    failing_rows = with_typed_column(
        raw_df, spec, "_finding", f"CASE {cases} END"
    ).where("_finding IS NOT NULL")
    return to_quarantine_records(
        failing_rows,
        spec,
        rule_id="_finding[0]",
        rule_name="_finding[1]",
        failure_reason="_finding[2]",
    )
