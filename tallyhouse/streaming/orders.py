"""Track the latest status of each order from a stream of order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.sources.warehouse import ANALYTICS, Warehouse
from tallyhouse.streaming.running import start, make_upsert_writer

STATUS_SCHEMA = """
    order_id STRING, order_status STRING, is_deleted BOOLEAN, last_update_id BIGINT,
    first_exported_at TIMESTAMP_NTZ, last_exported_at TIMESTAMP_NTZ, update_count BIGINT
"""

# Number of salt buckets. Streaming dropDuplicates shuffles all copies of a row to one task. Deduplicating
# on a salted key first leaves at most this many copies, however often an update is redelivered.
LANES = 256


class OrderStatusTracker:
    """Tracks each order's latest status by maximum export time, so out-of-order updates cannot overwrite it."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.statuses = warehouse.keyed_table(
            ANALYTICS, "latest_order_status", ["order_id"]
        )

    def start(
        self, updates: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing the ``updates`` stream. Redelivered updates are deduplicated however late they arrive."""
        agg_exprs = alias_columns(
            newest="max(struct(exported_at, update_id, is_deleted, order_status))",
            first_exported_at="min(exported_at)",
            update_count="count(*)",
        )
        statuses = (
            updates.where("order_id IS NOT NULL")
            .select(
                "update_id", "exported_at", "is_deleted", "order_id", "order_status"
            )
            .selectExpr("*", f"spark_partition_id() % {LANES} AS lane")
            .dropDuplicates(["update_id", "lane"])
            .dropDuplicates(["update_id"])
            .groupBy("order_id")
            .agg(*agg_exprs)
            .selectExpr(
                "order_id",
                "newest.order_status",
                "newest.is_deleted",
                "newest.update_id AS last_update_id",
                "first_exported_at",
                "newest.exported_at AS last_exported_at",
                "update_count",
            )
        )
        return start(
            statuses,
            "order_status",
            self.warehouse,
            make_upsert_writer(self.statuses),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per order seen so far, including deleted orders."""
        return self.statuses.read_or_empty(STATUS_SCHEMA)
