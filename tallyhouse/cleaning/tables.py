"""The standard clean layer: row-level transformations that require no shuffle.

This layer is deliberately lenient. Duplicates and orphan rows are kept so that the marts reflect the
data as exported; ``cascade`` builds the strict alternative.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import alias_exprs
from tallyhouse.functions.parsing import cast_columns
from tallyhouse.model import (
    MEASUREMENT_COLUMNS,
    MILESTONE_COLUMNS,
    TABLES,
    WEIGHT_COLUMN,
)
from tallyhouse.sources.datasets import LazyTables, Tables, read_staging


def validity_flag(milestone: str) -> str:
    """Return the name of the clean orders column that flags whether a milestone is in sequence."""
    return f"is_{milestone}_valid"


PREDECESSORS = {later: earlier for earlier, later in pairwise(MILESTONE_COLUMNS)}

# SQL predicates on typed columns.
HAS_MILESTONE_ANOMALY = f"({' AND '.join(map(validity_flag, PREDECESSORS))}) IS FALSE"
HAS_INVALID_WEIGHT = f"{WEIGHT_COLUMN} <= 0"
HAS_MISSING_MEASURE = " OR ".join(
    f"{measure} IS NULL" for measure in MEASUREMENT_COLUMNS
)
HAS_VALID_SCORE = "review_score BETWEEN 1 AND 5"

# Routing predicates for payments. A payment with missing or unparseable installments is neither clean
# nor provably invalid; reconciliation counts it so that it is not dropped silently.
PAYMENT_ROUTES = {
    "clean": "payment_installments >= 1",
    "quarantine": "payment_installments < 1",
    "unaccounted": "payment_installments IS NULL",
}


def blank_reversed_milestones(orders: DataFrame) -> DataFrame:
    """Flag and null out each milestone timestamp that is earlier than its predecessor.

    The flag is null where the milestone is missing. Comparisons use the original timestamps, so
    nulling one milestone does not affect the check on the next.
    """
    column_exprs = {}
    for column in orders.columns:
        if column in PREDECESSORS:
            in_order = f"{column} >= coalesce({PREDECESSORS[column]}, {column})"
            column_exprs[validity_flag(column)] = in_order
            column_exprs[column] = f"CASE WHEN {in_order} THEN {column} END"
        else:
            column_exprs[column] = column
    return orders.selectExpr(*alias_exprs(**column_exprs))


def blank_weightless_measures(products: DataFrame) -> DataFrame:
    """Null out all measurements of products without a positive weight, keeping the rows for sales reporting."""
    measure_exprs = {
        measure: f"CASE WHEN {WEIGHT_COLUMN} > 0 THEN {measure} END"
        for measure in MEASUREMENT_COLUMNS
    }
    return products.selectExpr(
        *alias_exprs(
            **{column: measure_exprs.get(column, column) for column in products.columns}
        )
    )


def keep_payable(payments: DataFrame) -> DataFrame:
    """Return the payments with at least one installment."""
    return payments.where(PAYMENT_ROUTES["clean"])


REPAIRS = {
    "orders": blank_reversed_milestones,
    "products": blank_weightless_measures,
    "order_payments": keep_payable,
}


def apply_repairs(typed_df: DataFrame, table_name: str) -> DataFrame:
    """Apply the repair function registered for ``table_name``, if any."""
    return REPAIRS[table_name](typed_df) if table_name in REPAIRS else typed_df


def clean_table(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Cast a staging table to its schema and apply its repairs. Extra columns pass through."""
    return apply_repairs(cast_columns(raw_df, TABLES[table_name]), table_name)


def clean_tables(staging: Tables) -> Tables:
    """Return a lazy mapping from table name to cleaned staging table."""
    return LazyTables(
        (name for name in TABLES if name in staging),
        lambda name: clean_table(staging[name], name),
    )


def read_clean(spark: SparkSession, data_dir: str) -> Tables:
    """Read a directory of raw tables and compute the clean layer on the fly."""
    return clean_tables(read_staging(spark, data_dir))
