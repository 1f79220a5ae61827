"""Release corrected records from quarantine into the clean layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.corrections import revalidate_quarantine, unused_corrections
from tallyhouse.cleaning.quarantine import CONTEXT_COLUMN, restore_staging_rows
from tallyhouse.cleaning.tables import clean_table
from tallyhouse.functions.expressions import alias_exprs
from tallyhouse.functions.parsing import parse_value
from tallyhouse.marts.core import QUARANTINE_TABLE
from tallyhouse.model import TABLES, WEIGHT_COLUMN, ColumnKind
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.warehouse import CLEAN, QUALITY, Warehouse

DECISIONS_TABLE = "release_decisions"
RELEASED_RECORDS_TABLE = "released_records"
UNUSED_CORRECTIONS_TABLE = "unused_corrections"


def release(corrections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Move quarantined records that are valid once corrected into the clean tables, and return all release decisions.

    Decisions are written first and the quarantine table last, and the release writes in between are tagged with
    the quarantine version for idempotency. A retry therefore completes an interrupted run without releasing any
    record twice. Staging is not modified, so rerun this after a refresh and before republishing the marts.
    """
    quarantine, decisions_table, released_table = (
        warehouse.table(QUALITY, name)
        for name in (QUARANTINE_TABLE, DECISIONS_TABLE, RELEASED_RECORDS_TABLE)
    )
    products = warehouse.table(CLEAN, "products")
    payments = warehouse.table(CLEAN, "order_payments")
    tag = f"release_{quarantine.current()[-1].number}"
    if not decisions_table.has_applied(tag):
        decisions_table.replace(
            revalidate_quarantine(quarantine.read(), corrections), tag
        )
    decisions = decisions_table.read()
    released, held = (
        decisions.where(f"status = '{status}'") for status in ("released", "held")
    )

    def clean_released_rows(table_name: str, values_column: str) -> DataFrame:
        return clean_table(
            restore_staging_rows(released, TABLES[table_name], values_column),
            table_name,
        )

    def replace_released_products() -> None:
        if not products.has_applied(tag):
            unchanged_products = products.read().exceptAll(
                clean_released_rows("products", CONTEXT_COLUMN)
            )
            products.replace(
                unchanged_products.union(
                    clean_released_rows("products", "current_values")
                ),
                tag,
            )

    released_table.append(released, tag)
    if not released.isEmpty():
        corrected_payments = clean_released_rows("order_payments", "current_values")
        run_in_parallel(
            warehouse.spark,
            replace_released_products,
            lambda: payments.append(corrected_payments, tag),
        )
    unused = unused_corrections(corrections, union_all([held, released_table.read()]))
    warehouse.table(QUALITY, UNUSED_CORRECTIONS_TABLE).replace(unused)
    quarantine.replace(held.select(quarantine.read().columns))
    return decisions


def build_release_report(decisions: DataFrame) -> DataFrame:
    """Return each record's release decision, with typed weight, installments and payment value if it was released."""
    column_kinds = {
        WEIGHT_COLUMN: ColumnKind.NUMBER,
        "payment_installments": ColumnKind.INT,
        "payment_value": ColumnKind.NUMBER,
    }
    raw_exprs = {
        name: f"if(status = 'released', get_json_object(current_values, '$.{name}'), NULL)"
        for name in column_kinds
    }
    typed_exprs = alias_exprs(
        **{name: parse_value(name, kind) for name, kind in column_kinds.items()}
    )
    return decisions.selectExpr("*", *alias_exprs(**raw_exprs)).selectExpr(
        "source_table",
        "record_identifier",
        "status",
        "corrected_columns",
        *typed_exprs,
        "current_values",
    )
