"""Fact tables for ad hoc analysis, with orders, customers and products deduplicated by key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.tables import clean_tables
from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.expressions import mean, alias_columns, total
from tallyhouse.marts.categories import CATEGORY_EXPR
from tallyhouse.marts.persons import PERSON_KEY
from tallyhouse.model import CUSTOMERS, ORDERS, PRODUCTS, PURCHASED_AT
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import deduplicate_by_key, deduplicate_and_cast
from tallyhouse.sources.datasets import Tables


def with_customer(
    orders: DataFrame, staging: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Join ``columns`` from the deduplicated customers table to each order."""
    customers = deduplicate_by_key(staging["customers"], CUSTOMERS, *columns)
    return join_dimension(
        orders, customers, "customer_id", how, skew_from=staging["orders"]
    )


def product_categories(raw_products: DataFrame) -> DataFrame:
    """Deduplicate products and return each product's category name."""
    return deduplicate_by_key(raw_products, PRODUCTS, "product_category_name")


def with_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``product_category`` from ``product_categories``, keeping every item exactly once."""
    return join_dimension(items, categories, "product_id").select(
        *items.columns, *alias_columns(product_category=CATEGORY_EXPR)
    )


def build_order_facts(staging: Tables) -> DataFrame:
    """Build one wide row per order. Items, payments and reviews are unioned and aggregated in one shuffle."""
    clean = clean_tables(staging)
    child_rows = union_all(
        [
            clean["order_items"].selectExpr(
                "order_id", "true AS is_item", "price", "freight_value"
            ),
            clean["order_payments"].selectExpr(
                "order_id", "true AS is_payment", "payment_value"
            ),
            clean["order_reviews"].selectExpr(
                "order_id", "true AS is_review", "review_score"
            ),
        ]
    )
    measures = {
        "item_count": "count(is_item)",
        "gmv": total("price"),
        "total_freight": total("freight_value"),
        "payment_count": "count(is_payment)",
        "payment_value": total("payment_value"),
        "review_count": "count(is_review)",
        "average_review_score": mean("review_score"),
    }
    orders = deduplicate_and_cast(
        staging["orders"], ORDERS, "customer_id", "order_status", PURCHASED_AT
    )
    return (
        with_customer(orders, staging, PERSON_KEY)
        .join(
            child_rows.groupBy("order_id").agg(*alias_columns(**measures)),
            "order_id",
            "left",
        )
        .select("order_id", PERSON_KEY, "order_status", PURCHASED_AT, *measures)
        .fillna(0, ["item_count", "payment_count", "review_count"])
    )


def sales_cube(staging: Tables) -> DataFrame:
    """Aggregate sales over all eight grouping sets of month, category and customer state.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for state.

    A plain cube with two distinct counts would expand every item 24 times. An order has only one month
    and state, so order counts are additive once items are aggregated per order, with and without
    category. Grouping by person first also removes the need for a distinct count of customers.
    """
    items = with_category(
        clean_tables(staging)["order_items"], product_categories(staging["products"])
    )
    order_grouping_sets = [["order_id", "product_category"], ["order_id"]]
    per_order = items.groupingSets(order_grouping_sets, *order_grouping_sets[0]).agg(
        *alias_columns(total_items="count(*)", gmv="sum(price)")
    )
    orders = deduplicate_and_cast(
        staging["orders"], ORDERS, "customer_id", PURCHASED_AT
    )
    orders_with_month = orders.select(
        "order_id", "customer_id", *alias_columns(order_month=month_of(PURCHASED_AT))
    )

    base_keys = ["product_category", PERSON_KEY]
    dimension_sets = [
        ["order_month", "customer_state"],
        ["order_month"],
        ["customer_state"],
        [],
    ]
    level_expr = "4 * grouping(order_month) + if(product_category IS NULL, 2, 0) + grouping(customer_state)"
    aggregates = {"total_items": "sum(total_items)", "gmv": total("gmv")}
    return (
        per_order.join(
            with_customer(orders_with_month, staging, PERSON_KEY, "customer_state"),
            "order_id",
            "left",
        )
        .groupingSets(
            [base_keys + dimensions for dimensions in dimension_sets],
            *base_keys,
            *dimension_sets[0],
        )
        .agg(
            *alias_columns(
                grouping_level=level_expr, **aggregates, order_count="count(order_id)"
            )
        )
        .groupBy("grouping_level", "order_month", "product_category", "customer_state")
        .agg(
            *alias_columns(
                **aggregates,
                order_count="sum(order_count)",
                customer_count=f"count({PERSON_KEY})",
            )
        )
    )
