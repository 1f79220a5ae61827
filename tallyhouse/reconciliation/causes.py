"""Break down discrepancies in the blocking cross-grain mart checks by root cause."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.expressions import alias_columns, sum_counts, sum_or_zero
from tallyhouse.model import PURCHASED_AT
from tallyhouse.operators.frames import unpivot_exprs, union_all
from tallyhouse.sources.datasets import Tables

# Each entry is (check name, cause name, condition matching affected IDs, contribution per ID).
ORDER_CAUSES = (
    (
        "Monthly GMV",
        "repeated_order",
        "id IS NOT NULL AND own_rows > 1",
        "gmv * (own_rows - 1)",
    ),
    ("Monthly GMV", "unknown_order", "id IS NOT NULL AND own_rows = 0", "-gmv"),
    ("Monthly GMV", "no_order_id", "id IS NULL", "-gmv"),
    (
        "Monthly Orders",
        "order_in_several_months",
        "id IS NOT NULL AND months > 1",
        "months - 1",
    ),
)
PRODUCT_CAUSES = (
    (
        "Category GMV",
        "repeated_product",
        "id IS NOT NULL AND own_rows > 1",
        "gmv * (own_rows - 1)",
    ),
)


def cross_grain_causes(clean: Tables) -> DataFrame:
    """Return the affected ID count, item row count and contribution to the difference per check and cause.

    The causes are exhaustive: for each check they sum to the ``difference`` reported by the gate.
    """
    items = clean["order_items"]
    order_month_counts = (
        clean["orders"]
        .groupBy(*alias_columns(id="order_id", month=month_of(PURCHASED_AT)))
        .agg(*alias_columns(own_rows="count(*)"))
    )
    product_rows = clean["products"].selectExpr("product_id AS id", "1L AS own_rows")
    order_causes = _attribute_differences(
        order_month_counts, items.selectExpr("order_id AS id", "price"), ORDER_CAUSES
    )
    product_causes = _attribute_differences(
        product_rows, items.selectExpr("product_id AS id", "price"), PRODUCT_CAUSES
    )
    return product_causes.unionByName(order_causes)


def _attribute_differences(
    parents: DataFrame, items: DataFrame, causes: tuple[tuple[str, str, str, str], ...]
) -> DataFrame:
    """Compute each cause's contribution, using a union and per-ID aggregation to avoid join fan-out."""
    aggs = alias_columns(
        own_rows=sum_counts("own_rows"),
        months="count(own_rows)",
        item_rows="count_if(own_rows IS NULL)",
        gmv="sum(price)",
    )
    row_exprs = [
        (
            f"'{check}'",
            f"'{cause}'",
            f"count(CASE WHEN {condition} THEN id END)",
            sum_counts(f"CASE WHEN {condition} THEN item_rows END"),
            sum_or_zero(f"CASE WHEN {condition} THEN {contribution} END"),
        )
        for check, cause, condition, contribution in causes
    ]
    totals_by_id = union_all([parents, items]).groupBy("id").agg(*aggs)
    return unpivot_exprs(
        totals_by_id,
        ["check_name", "cause", "id_count", "item_rows", "difference"],
        row_exprs,
    )
