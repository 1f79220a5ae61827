"""Mart queries that run on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import facts
from tallyhouse.marts.core import read_marts
from tallyhouse.sources.datasets import read_staging


def mart_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of headline KPIs: orders, customers, GMV, freight, order value and review score."""
    return read_marts(spark, data_dir)["v_order_kpis"]


def mart_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, GMV, freight and average order value per purchase month."""
    return read_marts(spark, data_dir)["v_monthly_sales"]


def mart_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items, orders, GMV and freight per product category."""
    return read_marts(spark, data_dir)["v_category_sales"]


def mart_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, transactions and payment value per payment method."""
    return read_marts(spark, data_dir)["v_payment_analysis"]


def mart_review_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review scores."""
    return read_marts(spark, data_dir)["v_review_analysis"]


def mart_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders per fulfilment status."""
    return read_marts(spark, data_dir)["v_order_status"]


def mart_customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, lifetime GMV, first and last purchase, and repeat-purchase status per unique customer."""
    return read_marts(spark, data_dir)["v_customer_analysis"]


def mart_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of data quality metrics: quarantined records, anomalies and missing categories."""
    return read_marts(spark, data_dir)["v_data_quality_summary"]


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per order, with its items, payments and reviews aggregated."""
    return facts.build_order_facts(read_staging(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every combination of month, category and customer state."""
    return facts.sales_cube(read_staging(spark, data_dir))
