"""Reconcile payments against items per order, and measure how join fan-out would inflate both.

The tables are unioned and summed by order id in a single aggregation. With no join to fan out, an
order with millions of items and payments still produces just one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import cast_money, alias_columns, sum_or_zero
from tallyhouse.operators.frames import literal_table, union_all

# Maximum absolute difference between payment and item totals that still counts as matched.
BALANCE_TOLERANCE = "0.01"


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's item total including freight, payment total, difference and match status."""
    return _balances_including_null_key(items, payments).where("order_id IS NOT NULL")


def payment_gap_by_cause(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum the difference between payments and items by balance status, with a grand total row."""
    by_cause_df = _balances_including_null_key(items, payments).selectExpr(
        "*", "explode(array(status, 'total')) AS cause"
    )
    total_placeholder_df = literal_table(
        items.sparkSession, [["total"]], "cause STRING"
    )
    aggregates = alias_columns(
        order_count="count(order_id)",
        items_total=sum_or_zero("items_total"),
        payment_total=sum_or_zero("payment_total"),
        gap=sum_or_zero("difference"),
    )
    return (
        union_all([by_cause_df, total_placeholder_df]).groupBy("cause").agg(*aggregates)
    )


def flat_join_inflation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the totals that joining the three tables would produce, using row counts instead of a join."""
    union_df = union_all(
        [
            _union_items_and_payments(items, payments),
            orders.selectExpr("order_id", "true AS is_order"),
        ]
    )
    order_aggregates = alias_columns(
        orders="count(is_order)",
        items="count(is_item)",
        payments="count(is_payment)",
        gmv="sum(price)",
        paid="sum(payment_value)",
    )
    fanout_aggregates = alias_columns(
        order_count="count(*)",
        flat_rows="sum(orders * items * payments)",
        true_gmv=sum_or_zero("gmv"),
        flat_gmv=sum_or_zero("gmv * orders * payments"),
        true_payment_value=sum_or_zero("paid"),
        flat_payment_value=sum_or_zero("paid * orders * items"),
    )
    return (
        union_df.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*order_aggregates)
        .where("orders > 0 AND items > 0 AND payments > 0")
        .groupBy(*alias_columns(many_items="items > 1", many_payments="payments > 1"))
        .agg(*fanout_aggregates)
    )


def _union_items_and_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    return union_all(
        [
            items.selectExpr("order_id", "true AS is_item", "price", "freight_value"),
            payments.selectExpr("order_id", "true AS is_payment", "payment_value"),
        ]
    )


def _balances_including_null_key(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the ``order_balances`` result plus one row aggregating all records with a null order id."""
    aggregates = alias_columns(
        items="count(is_item)",
        payments="count(is_payment)",
        items_total=sum_or_zero("coalesce(price, 0) + coalesce(freight_value, 0)"),
        payment_total=sum_or_zero("payment_value"),
    )
    status_expr = f"""CASE WHEN order_id IS NULL THEN 'no_order_id'
                      WHEN items = 0 THEN 'no_items'
                      WHEN payments = 0 THEN 'no_payment'
                      WHEN abs(difference) <= {BALANCE_TOLERANCE} THEN 'matched'
                      WHEN difference > 0 THEN 'overpaid'
                      ELSE 'underpaid' END"""
    return (
        _union_items_and_payments(items, payments)
        .groupBy("order_id")
        .agg(*aggregates)
        .select(
            "*", *alias_columns(difference=cast_money("payment_total - items_total"))
        )
        .select(
            "order_id",
            "items_total",
            "payment_total",
            "difference",
            *alias_columns(status=status_expr),
        )
    )
