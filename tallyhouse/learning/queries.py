"""Entry points that fit models on a directory of raw Parquet tables and save them under ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.tables import clean_tables
from tallyhouse.learning import categories, forecast, freight, orders, rules, segments
from tallyhouse.marts.core import read_marts
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.warehouse import Warehouse

# Orders purchased on or after this date form the test set; earlier orders form the training set.
TEST_START_DATE = "2024-07-01"


def learn_missing_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for every product from its listing counts and measurements."""
    return categories.predict_categories(
        read_staging(spark, data_dir)["products"], Warehouse.at(spark, output_dir)
    )


def learn_delivery_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each order's delivery days from features known at purchase time."""
    return orders.predict_delivery_days(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir), TEST_START_DATE
    )


def learn_low_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each order's probability of a low review score from fulfilment and basket features."""
    return orders.predict_low_reviews(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir), TEST_START_DATE
    )


def learn_customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    customers = read_marts(spark, data_dir)["v_customer_analysis"]
    return segments.segment_customers(customers, Warehouse.at(spark, output_dir))


def learn_freight_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find freight charges that are outliers for the product's weight and size."""
    staging = read_staging(spark, data_dir)
    items = clean_tables(staging)["order_items"]
    return freight.find_freight_outliers(
        items, staging["products"], Warehouse.at(spark, output_dir)
    )


def learn_sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the next three months of orders and GMV per category, with 80% prediction intervals."""
    return forecast.forecast_sales(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir)
    )


def learn_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate entries for the rule catalogue from the staging data."""
    return rules.propose_rules(spark, read_staging(spark, data_dir))
