"""Root cause analysis for failed rules: anomaly overlap and business impact.

All analyses are read-only and leave the staging tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from tallyhouse.cleaning.tables import (
    HAS_MILESTONE_ANOMALY,
    HAS_INVALID_WEIGHT,
    HAS_MISSING_MEASURE,
    clean_table,
    validity_flag,
)
from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.expressions import alias_columns, percentage
from tallyhouse.functions.parsing import cast_columns
from tallyhouse.model import (
    APPROVED_AT,
    DELIVERED,
    MEASUREMENT_COLUMNS,
    MILESTONE_COLUMNS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tallyhouse.operators.frames import (
    cross_join_aggregates,
    union_all,
    with_grand_total,
)
from tallyhouse.operators.joins import (
    join_dimension,
    prefilter_by_batch_keys,
    with_membership,
)
from tallyhouse.operators.picking import first_row_per_key, top_n_rows
from tallyhouse.quality.engine import find_failing_rows
from tallyhouse.quality.rules import Rule, get_checked_tables
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize

# Violation A: shipped before approval. Violation B: delivered before shipment.
VIOLATION_CONDITIONS = {
    "A": f"{APPROVED_AT} > {SHIPPED_AT}",
    "B": f"{SHIPPED_AT} > {DELIVERED}",
}


def investigate(staging: Tables) -> dict[str, DataFrame]:
    """Return all findings on out-of-order milestones and invalid product measurements, keyed by name."""
    violations, invalid_products = run_in_parallel(
        staging["orders"].sparkSession,
        lambda: materialize(find_timestamp_violations(staging["orders"]), "anomalies"),
        lambda: materialize(find_invalid_products(staging["products"]), "anomalies"),
    )
    return {
        "anomaly_overlap": anomaly_overlap(staging, violations, invalid_products),
        "anomaly_statuses": violation_statuses(violations),
        "anomaly_examples": violation_examples(violations),
        "anomaly_products": invalid_products,
    }


def find_timestamp_violations(raw_orders: DataFrame) -> DataFrame:
    """Return typed order rows that have a purchase timestamp and a violation, flagged by ``is_a`` and ``is_b``."""
    flags = {
        f"is_{name.lower()}": f"({condition} AND {PURCHASED_AT} IS NOT NULL) IS TRUE"
        for name, condition in VIOLATION_CONDITIONS.items()
    }
    typed_orders = cast_columns(
        raw_orders.select(
            "order_id", "customer_id", "order_status", *MILESTONE_COLUMNS
        ),
        ORDERS,
    )
    return typed_orders.select("*", *alias_columns(**flags)).where("is_a OR is_b")


def anomaly_overlap(
    staging: Tables, violations: DataFrame, invalid_products: DataFrame
) -> DataFrame:
    """Return one row with order and product counts per anomaly, plus business impact counts.

    Few orders are affected, so the other tables are filtered to those orders before aggregating.
    """
    violations = violations.where("order_id IS NOT NULL")
    affected_order_ids = violations.select("order_id").distinct()

    def filter_to_affected_orders(df: DataFrame, *columns: str) -> DataFrame:
        return join_dimension(
            df.select("order_id", *columns), affected_order_ids, "order_id", "inner"
        )

    orders, items, payments = run_in_parallel(
        violations.sparkSession,
        lambda: materialize(
            filter_to_affected_orders(staging["orders"], "customer_id"), "anomalies"
        ),
        lambda: clean_table(
            filter_to_affected_orders(staging["order_items"], "price"), "order_items"
        ),
        lambda: filter_to_affected_orders(staging["order_payments"]),
    )
    customers = prefilter_by_batch_keys(
        staging["customers"].select("customer_id"), orders, "customer_id"
    )
    order_flags = union_all(
        [
            violations.select("order_id", "is_a", "is_b"),
            with_membership(orders, "customer_id", customers, "has_customer").drop(
                "customer_id"
            ),
            items.selectExpr("order_id", "true AS has_item", "price > 0 AS has_price"),
            payments.selectExpr("order_id", "true AS has_payment"),
        ]
    )
    flag_aggs = {
        flag: f"bool_or({flag})" for flag in order_flags.columns if flag != "order_id"
    }
    order_counts = alias_columns(
        orders_a="count_if(is_a)",
        orders_b="count_if(is_b)",
        orders_both="count_if(is_a AND is_b)",
        orders_affected="count(*)",
        orders_unaffected="NULL",
        with_items="count_if(has_item)",
        with_positive_price="count_if(has_price)",
        with_payments="count_if(has_payment)",
        with_customer="count_if(has_customer)",
    )
    product_counts = alias_columns(
        products_missing_dims="count_if(has_missing_dims)",
        products_bad_weight="count_if(has_bad_weight)",
        products_both="count_if(has_missing_dims AND has_bad_weight)",
        products_affected="count(*)",
    )
    metrics = cross_join_aggregates(
        order_flags.groupBy("order_id")
        .agg(*alias_columns(**flag_aggs))
        .select(*order_counts),
        invalid_products.select(*product_counts),
        staging["orders"].select(*alias_columns(all_orders="count(DISTINCT order_id)")),
    )
    return metrics.withColumn(
        "orders_unaffected", expr("all_orders - orders_affected")
    ).drop("all_orders")


def violation_statuses(violations: DataFrame) -> DataFrame:
    """Return the order status distribution of ``violations``. An order's A rows take precedence over its B rows."""
    status_expr = (
        "if(bool_or(is_a), min(order_status) FILTER (WHERE is_a), min(order_status))"
    )
    counts = (
        violations.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*alias_columns(order_status=status_expr))
        .where("order_status IS NOT NULL")
        .groupBy("order_status")
        .agg(*alias_columns(order_count="count(*)"))
    )
    return with_grand_total(counts, "order_count", "all_orders").select(
        *counts.columns,
        *alias_columns(percentage=percentage("order_count", "all_orders")),
    )


def violation_examples(violations: DataFrame, limit: int = 3) -> DataFrame:
    """Return up to ``limit`` example rows per violation type, selected deterministically."""
    output_columns = ["order_id", "order_status", *MILESTONE_COLUMNS]
    exploded = violations.selectExpr(
        "explode(map('A', is_a, 'B', is_b)) AS (violation, holds)", *output_columns
    )
    examples = top_n_rows(
        exploded.where("holds"),
        [asc_nulls_last(column) for column in output_columns],
        limit,
        per=["violation"],
    )
    return examples.selectExpr("violation", "row_no AS example_no", *output_columns)


def find_invalid_products(raw_products: DataFrame) -> DataFrame:
    """Return one invalid row for each product with a missing measurement or a non-positive weight."""
    invalid_rows = (
        cast_columns(raw_products, PRODUCTS)
        .selectExpr(
            "*",
            f"NOT ({HAS_MISSING_MEASURE}) AS is_complete",
            f"({HAS_INVALID_WEIGHT}) IS TRUE AS is_underweight",
        )
        .where("product_id IS NOT NULL AND (is_underweight OR NOT is_complete)")
    )
    return first_row_per_key(
        invalid_rows,
        ["product_id"],
        ["is_complete", *MEASUREMENT_COLUMNS],
        has_missing_dims="bool_or(NOT is_complete)",
        has_bad_weight="bool_or(is_underweight)",
    ).drop("is_complete")


def delivered_without_date(raw_orders: DataFrame) -> DataFrame:
    """Return delivered order rows whose delivery timestamp is null after cleaning, with the reason."""
    reason_expr = f"""CASE WHEN is_missing THEN 'missing'
                      WHEN {DELIVERED} IS NULL THEN 'unreadable'
                      WHEN {DELIVERED} < {SHIPPED_AT} THEN 'before_carrier' END"""
    delivered = raw_orders.where("order_status = 'delivered'").selectExpr(
        "*", f"{DELIVERED} IS NULL AS is_missing"
    )
    with_reason = cast_columns(delivered, ORDERS).selectExpr(
        "order_id", "customer_id", PURCHASED_AT, f"{reason_expr} AS reason"
    )
    return with_reason.where("reason IS NOT NULL")


def nullified_milestones_by_month(orders: DataFrame) -> DataFrame:
    """Count the milestone timestamps set to null in the clean orders, per purchase month."""
    counts = alias_columns(
        order_rows="count(*)",
        approval_blanked=f"count_if(NOT {validity_flag(APPROVED_AT)})",
        carrier_blanked=f"count_if(NOT {validity_flag(SHIPPED_AT)})",
        delivery_blanked=f"count_if(NOT {validity_flag(DELIVERED)})",
        anomalous_rows=f"count_if({HAS_MILESTONE_ANOMALY})",
    )
    by_month = orders.groupBy(*alias_columns(order_month=month_of(PURCHASED_AT))).agg(
        *counts
    )
    return by_month.select(
        "*",
        *alias_columns(anomaly_percentage=percentage("anomalous_rows", "order_rows")),
    )


def rule_overlap(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return pairs of rules that fail on the same rows, with per-rule and overlapping row counts.

    Rows are pre-aggregated by combination of failed rules, so the cost of generating pairs depends
    on the number of rules rather than on data volume.
    """
    failures = union_all(
        find_failing_rows(tables, table, rules).selectExpr(
            f"'{table}' AS table_name", "failed_rules"
        )
        for table in get_checked_tables(rules)
    )
    # The self-pair (rule_a = rule_b) holds the rule's total failure count.
    rule_total_template = (
        "max(CASE WHEN rule_a = rule_b THEN rows_both END) OVER (PARTITION BY {})"
    )
    return (
        failures.groupBy("table_name", "failed_rules")
        .count()
        .selectExpr("*", "explode(failed_rules) AS rule_a")
        .selectExpr(
            "*", "explode(filter(failed_rules, rule_id -> rule_id >= rule_a)) AS rule_b"
        )
        .groupBy("table_name", "rule_a", "rule_b")
        .agg(*alias_columns(rows_both="sum(count)"))
        .select(
            "table_name",
            "rule_a",
            "rule_b",
            *alias_columns(
                rows_a=rule_total_template.format("rule_a"),
                rows_b=rule_total_template.format("rule_b"),
            ),
            "rows_both",
        )
        .where("rule_a < rule_b")
        .selectExpr("*", "rows_a + rows_b - rows_both AS rows_either")
    )
