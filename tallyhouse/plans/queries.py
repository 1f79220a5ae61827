"""Entry points that run individual stages using a directory of raw Parquet tables as staging.

Each writes its results to the warehouse at ``output_dir`` (by default, a new warehouse in the cluster's
shared working directory) and returns the stored results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.corrections import RELEASE_CONDITIONS
from tallyhouse.cleaning.quarantine import invalid_records, rule_failures
from tallyhouse.cleaning.tables import clean_tables
from tallyhouse.incremental.orders import with_updated_orders
from tallyhouse.marts.core import build_marts_from_staging, read_marts
from tallyhouse.plans import stages, strict
from tallyhouse.plans.release import release, build_release_report
from tallyhouse.quality.builtin import SEVERE_ROW_RULES
from tallyhouse.reconciliation.gates import (
    ORIGINAL_BASELINE,
    build_baseline_table,
    headline_metrics,
)
from tallyhouse.reporting.sections import section_totals
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.datasets import read_order_updates, read_staging, read_table
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN, Warehouse


def quality_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate all 69 built-in rules, store the results and write the quality report."""
    return stages.validate(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir)
    ).rows


def clean_layer_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight clean tables and the quarantine table, and reconcile row counts."""
    return stages.build_clean_layer(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir)
    ).rows


def analytics_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight marts and reconcile their totals with their source tables."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    return stages.publish_marts(
        build_marts_from_staging(staging, share_totals=True),
        clean_tables(staging),
        warehouse,
    ).rows


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Publish the business report and return the row count and control total of each stored section."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    marts = warehouse.replace(
        ANALYTICS, build_marts_from_staging(staging, share_totals=True)
    )
    stages.publish_report(marts, clean_tables(staging), warehouse, enforce)
    return section_totals(spark, stages.get_report_store(warehouse).latest().sections)


def baseline_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, float] = ORIGINAL_BASELINE,
    enforce: bool = False,
) -> DataFrame:
    """Compare the 14 headline metrics with approved values."""
    baseline = build_baseline_table(spark, expected)
    return stages.check_baseline(
        read_marts(spark, data_dir), baseline, Warehouse.at(spark, output_dir), enforce
    ).rows


def baseline_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the headline metrics as the baseline and report their drift after applying the order updates."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    baseline = stages.record_baseline(build_marts_from_staging(staging), warehouse)
    updated_staging = with_updated_orders(staging, read_order_updates(spark, data_dir))
    checks = stages.check_baseline(
        build_marts_from_staging(updated_staging), baseline, warehouse, enforce=False
    )
    return checks.rows.withColumnsRenamed(
        {"expected": "baseline_value", "actual": "current_value"}
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid products and payments, each with its rule, reason and source row."""
    return stages.store_quarantine(
        invalid_records(read_staging(spark, data_dir)), Warehouse.at(spark, output_dir)
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the products and payments, then release quarantined records that pass validation once corrected."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    run_in_parallel(
        spark,
        lambda: warehouse.replace(
            CLEAN, clean_tables({name: staging[name] for name in RELEASE_CONDITIONS})
        ),
        lambda: stages.store_quarantine(invalid_records(staging), warehouse),
    )
    return build_release_report(
        release(read_table(spark, data_dir, "record_corrections"), warehouse)
    )


def quarantine_rule_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that violate high-severity rules, writing one record per row and violated rule."""
    failures = rule_failures(read_staging(spark, data_dir), SEVERE_ROW_RULES)
    return stages.store_quarantine(
        failures, Warehouse.at(spark, output_dir), "rule_failures"
    )


def quarantine_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every table deduplicated by key and quarantine the duplicate rows."""
    return strict.deduplicate(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir)
    )


def quarantine_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a clean layer with referential integrity enforced and count the removed rows."""
    return strict.build_strict_layer(
        read_staging(spark, data_dir), Warehouse.at(spark, output_dir)
    )


def strict_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the marts and report with referential integrity enforced, and compare strict and standard metrics."""
    staging = read_staging(spark, data_dir)
    strict_marts = strict.run_strict_refresh(staging, Warehouse.at(spark, output_dir))
    standard_metrics = headline_metrics(
        build_marts_from_staging(staging)
    ).withColumnRenamed("value", "standard_value")
    return standard_metrics.join(
        headline_metrics(strict_marts).withColumnRenamed("value", "strict_value"),
        "metric",
    )
