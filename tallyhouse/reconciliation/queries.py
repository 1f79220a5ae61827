"""Reconciliation queries that run on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.tables import read_clean
from tallyhouse.functions.parsing import cast_columns
from tallyhouse.incremental.orders import apply_order_updates
from tallyhouse.marts.core import read_marts
from tallyhouse.model import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from tallyhouse.reconciliation import causes, exports, gates, layers, orders
from tallyhouse.sources.datasets import read_order_updates, read_staging
from tallyhouse.sources.scratch import materialize


def recon_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile price, freight and payment totals before and after cleaning, broken down by route."""
    return layers.volumes(read_staging(spark, data_dir))


def recon_nullified_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the approval, carrier and delivery timestamps that cleaning sets to null."""
    return layers.blanked_milestones(read_clean(spark, data_dir)["orders"])


def recon_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that the updates add, remove or change, and report which columns change."""
    staging_orders = read_staging(spark, data_dir)["orders"]
    return exports.diff_exports(
        staging_orders,
        apply_order_updates(staging_orders, read_order_updates(spark, data_dir)),
        ORDERS,
    )


def recon_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's payments with the price and freight of its items."""
    clean = read_clean(spark, data_dir)
    return orders.order_balances(clean["order_items"], clean["order_payments"])


def payment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between payments and merchandise plus freight by cause."""
    clean = read_clean(spark, data_dir)
    return orders.payment_gap_by_cause(clean["order_items"], clean["order_payments"])


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much fan-out from joining orders, items and payments would inflate GMV and payment value."""
    staging = read_staging(spark, data_dir)
    unfiltered_dfs = (
        cast_columns(staging[spec.name], spec)
        for spec in (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS)
    )
    return orders.flat_join_inflation(*unfiltered_dfs)


def gate_cross_grain(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Check that marts of different grains roll up to the headline KPIs."""
    results_df = gates.cross_grain_checks(
        read_marts(spark, data_dir), read_clean(spark, data_dir)["order_payments"]
    )
    if enforce:
        results_df = materialize(results_df, "gate")
        gates.Checks(results_df, gates.BLOCKING_FAILURE_CONDITION).enforce(
            "cross-grain"
        )
    return results_df


def gate_difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cross-grain gate failures to duplicate and orphan keys, with the impact of each cause."""
    return causes.cross_grain_causes(read_clean(spark, data_dir))
