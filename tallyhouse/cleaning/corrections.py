"""Apply corrections to quarantined records and revalidate them.

A correction identifies a field by ``source_table``, ``record_identifier`` and ``column_name``, and supplies
its ``corrected_value`` as a raw string. If a field has several corrections, the highest ``correction_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.quarantine import CONTEXT_COLUMN
from tallyhouse.cleaning.tables import (
    HAS_INVALID_WEIGHT,
    HAS_MISSING_MEASURE,
    PAYMENT_ROUTES,
)
from tallyhouse.functions.expressions import alias_exprs, alias_columns
from tallyhouse.functions.parsing import with_typed_column
from tallyhouse.functions.records import to_record_json
from tallyhouse.model import TABLES
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension, with_membership
from tallyhouse.operators.picking import last_row_per_key

# Per-table condition that a record's typed values must satisfy to be released from quarantine.
RELEASE_CONDITIONS = {
    "products": f"NOT ({HAS_MISSING_MEASURE} OR {HAS_INVALID_WEIGHT})",
    "order_payments": PAYMENT_ROUTES["clean"],
}
RECORD_KEY = "source_table || '/' || record_identifier"

# Key columns identify the record, so they cannot be corrected.
IS_CORRECTABLE = " OR ".join(
    f"source_table = '{name}' AND column_name IN {tuple(TABLES[name].columns[len(TABLES[name].key) :])!r}"
    for name in RELEASE_CONDITIONS
)


def revalidate_quarantine(quarantine: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections and add ``status`` ('released' or 'held'), ``corrected_columns`` and ``current_values``."""
    valid_corrections = (
        corrections.where(IS_CORRECTABLE)
        .select("*", *alias_columns(record=RECORD_KEY))
        .where("record IS NOT NULL")
    )
    latest_corrections = last_row_per_key(
        valid_corrections, ["record", "column_name"], ["correction_id"]
    )
    correction_map_expr = (
        "map_from_entries(collect_list(struct(column_name, corrected_value)))"
    )
    records = quarantine.select("*", *alias_columns(record=RECORD_KEY))
    records = join_dimension(
        records,
        latest_corrections.groupBy("record").agg(
            *alias_columns(fixes=correction_map_expr)
        ),
        "record",
    )
    return union_all(
        _revalidate_table_records(records.drop("record"), name)
        for name in RELEASE_CONDITIONS
    )


def unused_corrections(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct corrections that match no correctable column or no record, with the ``reason``."""
    distinct_corrections = corrections.distinct().select(
        "*", *alias_columns(record=RECORD_KEY)
    )
    matched = with_membership(
        distinct_corrections, "record", records.selectExpr(RECORD_KEY), "has_record"
    )
    reason = f"CASE WHEN ({IS_CORRECTABLE}) IS NOT TRUE THEN 'no_column' WHEN NOT has_record THEN 'no_record' END"
    return matched.select(*corrections.columns, *alias_columns(reason=reason)).where(
        "reason IS NOT NULL"
    )


def _revalidate_table_records(records: DataFrame, table_name: str) -> DataFrame:
    spec = TABLES[table_name]
    table_records = records.where(f"source_table = '{table_name}'")
    parsed = table_records.selectExpr(
        "*",
        f"from_json({CONTEXT_COLUMN}, '{spec.staging_schema.simpleString()}') AS original",
    )
    column_template = (
        "if(map_contains_key(fixes, '{0}'), fixes['{0}'], original.{0}) AS {0}"
    )
    corrected = parsed.selectExpr(
        *records.columns, *map(column_template.format, spec.columns)
    )
    validated = with_typed_column(
        corrected,
        spec,
        "status",
        f"if({RELEASE_CONDITIONS[table_name]}, 'released', 'held')",
    )
    detail_exprs = alias_exprs(
        corrected_columns="bigint(nvl2(fixes, size(fixes), 0))",
        current_values=to_record_json(spec),
    )
    return validated.selectExpr(*records.drop("fixes").columns, "status", *detail_exprs)
