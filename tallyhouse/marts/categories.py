"""Aggregate sales by product category. In dirty data, a product id may map to several categories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_exprs, alias_columns, total
from tallyhouse.model import UNKNOWN_CATEGORY
from tallyhouse.operators.fanout import has_high_fanout_key, distinct_overcounts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

CATEGORY_EXPR = f"coalesce(product_category_name, '{UNKNOWN_CATEGORY}')"

# Maps each published amount column to its per-item expression.
AMOUNT_EXPRS = {
    "gmv": "price",
    "total_freight": "freight_value",
    "merchandise_plus_freight": "price + freight_value",
}

SALES_AGGREGATES = {
    "total_items": "count(*)",
    **{name: total(amount) for name, amount in AMOUNT_EXPRS.items()},
    "order_count": "count(DISTINCT order_id)",
}


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by product category. Items count once per matching product row, including duplicates."""
    categories = products.select("product_id", "product_category_name")
    if has_high_fanout_key(categories, "product_id"):
        return _category_sales_preaggregated(items, categories)
    return (
        join_dimension(items, categories, "product_id")
        .groupBy(*alias_columns(product_category=CATEGORY_EXPR))
        .agg(*alias_columns(**SALES_AGGREGATES))
    )


def _category_sales_preaggregated(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the same result as ``category_sales``, pre-aggregating per product to avoid join fan-out."""
    # Prefix the join key to reserve the empty string for items with a null product id.
    items = items.selectExpr("*", "coalesce('#' || product_id, '') AS product")
    categories = categories.selectExpr(
        "'#' || product_id AS product", f"{CATEGORY_EXPR} AS product_category"
    )

    per_product = materialize(
        items.groupBy("product").agg(*alias_columns(**SALES_AGGREGATES)), "categories"
    )
    unmatched = per_product.join(
        categories.select("product").distinct(), "product", "left_anti"
    )
    categories = categories.union(
        unmatched.selectExpr("product", f"'{UNKNOWN_CATEGORY}'")
    )
    categories = materialize(
        categories.groupBy(categories.columns).agg(*alias_columns(copies="count(*)")),
        "categories",
    )

    weighted_exprs = alias_exprs(
        **{name: f"{name} * copies" for name in ("total_items", *AMOUNT_EXPRS)}
    )
    contributions = join_dimension(
        categories, per_product, "product", "inner"
    ).selectExpr("product_category", "order_count", *weighted_exprs)
    overcounts = distinct_overcounts(
        categories, items, "product", "product_category", "order_id"
    )
    aggregates = {
        "total_items": "sum(total_items)",
        **{name: total(name) for name in AMOUNT_EXPRS},
    }
    return (
        union_all(
            [
                contributions,
                overcounts.selectExpr("product_category", "-overcount AS order_count"),
            ]
        )
        .groupBy("product_category")
        .agg(*alias_columns(**aggregates, order_count="sum(order_count)"))
    )
