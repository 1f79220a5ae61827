"""Query entry points for ingesting delivered files from a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import ORDER_REVIEWS
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.deliveries import ParsedDeliveries, parse_deliveries
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import QUALITY, Warehouse


def csv_review_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the valid reviews in ``review_files`` and write the rejects, with their file IDs, to the quality layer."""
    parsed = parse_deliveries(
        read_table(spark, data_dir, "review_files"), ORDER_REVIEWS
    )
    deliveries = ParsedDeliveries(materialize(parsed.rows, "deliveries"), ORDER_REVIEWS)
    Warehouse.at(spark, output_dir).table(QUALITY, "rejected_review_files").replace(
        deliveries.rejects
    )
    return deliveries.records
