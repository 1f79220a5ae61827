"""Predefined queries over order updates that run on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental.orders import build_status_history
from tallyhouse.sources.datasets import read_order_updates, read_staging


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history from the export and its updates."""
    return build_status_history(
        read_staging(spark, data_dir)["orders"], read_order_updates(spark, data_dir)
    )
