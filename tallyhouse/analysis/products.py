"""Product sales and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_last

from tallyhouse.functions.expressions import mean, alias_columns, total
from tallyhouse.marts.categories import CATEGORY_EXPR
from tallyhouse.marts.facts import product_categories
from tallyhouse.model import TRANSLATIONS
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.pagerank import page_rank
from tallyhouse.operators.picking import deduplicate_by_key, top_n_rows
from tallyhouse.session import run_in_parallel


def aggregate_sales_by_english_category(
    items: DataFrame, raw_products: DataFrame, raw_translations: DataFrame
) -> DataFrame:
    """Aggregate sales by English category name, falling back to the local name and then to 'Unknown'."""
    english_column = "product_category_name_english"
    translations = deduplicate_by_key(raw_translations, TRANSLATIONS)
    category_names = join_dimension(
        product_categories(raw_products),
        translations,
        "product_category_name",
        skew_from=raw_products,
    )
    metrics = alias_columns(
        total_items="count(*)",
        untranslated_items=f"count_if({english_column} IS NULL)",
        gmv=total("price"),
        total_freight=total("freight_value"),
        order_count="count(DISTINCT order_id)",
    )
    return (
        join_dimension(items, category_names, "product_id")
        .groupBy(
            *alias_columns(category=f"coalesce({english_column}, {CATEGORY_EXPR})")
        )
        .agg(*metrics)
    )


def get_top_products_by_category(
    items: DataFrame, raw_products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products in each category by units sold."""
    metrics = alias_columns(
        units_sold="count(*)", gmv=total("price"), average_price=mean("price")
    )
    product_sales = (
        items.where("product_id IS NOT NULL").groupBy("product_id").agg(*metrics)
    )
    categorised = product_sales.join(
        product_categories(raw_products), "product_id", "left"
    )
    sort_order = [desc("units_sold"), desc_nulls_last("gmv"), asc("product_id")]
    top_products = top_n_rows(
        categorised.select("*", *alias_columns(product_category=CATEGORY_EXPR)),
        sort_order,
        top_n,
        per=["product_category"],
    )
    return top_products.select("product_category", "row_no", *product_sales.columns)


def find_copurchased_pairs(baskets: Baskets, min_support: int = 2) -> DataFrame:
    """Find product pairs bought together. ``lift`` is the ratio of observed to expected co-occurrence."""
    lift = (
        f"double(orders_together) * {baskets.count()} / (double(orders_a) * orders_b)"
    )
    pairs = baskets.frequent_pairs(min_support)
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        *alias_columns(lift=lift),
    )


def compute_copurchase_centrality(
    baskets: Baskets, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree, total edge weight and PageRank in the co-purchase graph."""
    spark = baskets.members.sparkSession
    degrees, ranks = run_in_parallel(
        spark, baskets.neighbour_counts, lambda: page_rank(baskets, iterations, damping)
    )
    return degrees.join(ranks, "product_id")
