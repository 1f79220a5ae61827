"""Entry points for building the clean tables from a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.tables import read_clean


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with typed columns, flagging and nulling out-of-sequence timestamps."""
    return read_clean(spark, data_dir)["orders"]


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product rows with typed columns, nulling the measurements where the weight is not positive."""
    return read_clean(spark, data_dir)["products"]


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order item rows with typed columns and amounts exact to the cent."""
    return read_clean(spark, data_dir)["order_items"]


def clean_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that have at least one installment, with typed columns."""
    return read_clean(spark, data_dir)["order_payments"]


def clean_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all review rows with typed columns, leaving free-text fields unchanged."""
    return read_clean(spark, data_dir)["order_reviews"]


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer rows. Columns remain strings to preserve leading zeros in zip codes."""
    return read_clean(spark, data_dir)["customers"]


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seller rows. Columns remain strings, as in ``clean_customers``."""
    return read_clean(spark, data_dir)["sellers"]
