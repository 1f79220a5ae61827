"""Entry points for running the business analyses on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import customers, delivery, payments, products, sellers
from tallyhouse.cleaning.tables import clean_tables, read_clean
from tallyhouse.model import TRANSLATIONS
from tallyhouse.operators.baskets import Baskets
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.warehouse import ANALYTICS, Warehouse


def customer_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, order count and GMV by state and city."""
    return customers.aggregate_customers_by_location(read_staging(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and spend by first purchase month."""
    return customers.build_customer_cohorts(read_staging(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of person ids that likely belong to the same person."""
    return customers.resolve_customer_identities(read_staging(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches of customers and merge them to estimate active customers over longer periods."""
    clean = read_clean(spark, data_dir)
    sketches = customers.monthly_customer_sketches(clean["customers"], clean["orders"])
    stored_sketches = (
        Warehouse.at(spark, output_dir)
        .table(ANALYTICS, "monthly_customer_sketches")
        .replace(sketches)
    )
    return customers.active_customers(stored_sketches)


def category_sales_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by English category name, including untranslated categories."""
    staging = read_staging(spark, data_dir)
    items = clean_tables(staging)["order_items"]
    return products.aggregate_sales_by_english_category(
        items, staging["products"], staging[TRANSLATIONS.name]
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    staging = read_staging(spark, data_dir)
    return products.get_top_products_by_category(
        clean_tables(staging)["order_items"], staging["products"]
    )


def product_pairs(
    spark: SparkSession, data_dir: str, min_support: int = 2
) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return products.find_copurchased_pairs(
        Baskets(read_staging(spark, data_dir)["order_items"]), min_support
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return products.compute_copurchase_centrality(
        Baskets(read_staging(spark, data_dir)["order_items"])
    )


def seller_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sellers by GMV in each state."""
    staging = read_staging(spark, data_dir)
    return sellers.get_top_sellers_by_state(
        clean_tables(staging)["order_items"], staging["sellers"]
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, late shipments and review scores for each seller."""
    staging = read_staging(spark, data_dir)
    clean = clean_tables(staging)
    return sellers.build_seller_scorecards(
        staging["orders"], clean["order_items"], clean["order_reviews"]
    )


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of installment counts for each payment type."""
    return payments.summarize_installments(
        read_clean(spark, data_dir)["order_payments"]
    )


def delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time statistics and late order counts by purchase month."""
    return delivery.aggregate_delivery_by_month(read_staging(spark, data_dir)["orders"])


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times by customer state."""
    return delivery.estimate_delivery_quantiles_by_state(read_staging(spark, data_dir))


def review_vs_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and late rate by review score, with the correlation of score and delivery time."""
    staging = read_staging(spark, data_dir)
    return delivery.aggregate_delivery_by_review_score(
        staging["orders"], clean_tables(staging)["order_reviews"]
    )


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders placed, delivered and still open at the end of each day."""
    return delivery.compute_daily_backlog(read_staging(spark, data_dir)["orders"])
