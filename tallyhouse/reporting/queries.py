"""Reporting queries that run on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.tables import read_clean
from tallyhouse.marts.core import read_marts
from tallyhouse.marts.persons import person_totals
from tallyhouse.operators.frames import union_all
from tallyhouse.reporting import pages
from tallyhouse.reporting.sections import build_report_sections


def report_metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled metric cards for the executive and data quality pages."""
    sections = build_report_sections(spark, read_marts(spark, data_dir))
    titles = ("Executive Summary", "Data Quality")
    return union_all(
        sections[title].selectExpr(f"'{title}' AS section", "*") for title in titles
    )


def kpi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nine headline KPIs in long format, one row per metric."""
    return pages.cards(read_marts(spark, data_dir)["v_order_kpis"])


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative GMV by month, with month-over-month and year-over-year growth."""
    return pages.monthly_trend(read_marts(spark, data_dir)["v_monthly_sales"])


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by GMV."""
    return pages.top_categories(read_marts(spark, data_dir)["v_category_sales"])


def report_customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and GMV for one-time and repeat customers."""
    return pages.customer_types(read_marts(spark, data_dir)["v_customer_analysis"])


def report_customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's customer detail table, limited to 500 rows."""
    return pages.customer_detail(read_marts(spark, data_dir)["v_customer_analysis"])


def customer_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by lifetime GMV."""
    return pages.top_customers(read_marts(spark, data_dir)["v_customer_analysis"])


def customer_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    clean = read_clean(spark, data_dir)
    return pages.order_frequency(person_totals(clean["customers"], clean["orders"]))


def customer_gmv_histogram(
    spark: SparkSession, data_dir: str, width: int = 100
) -> DataFrame:
    """Return an equal-width histogram of lifetime GMV per customer."""
    return pages.gmv_histogram(
        read_marts(spark, data_dir)["v_customer_analysis"], width
    )
