"""Route a stream of payments and reconcile it with a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.quarantine import (
    find_invalid_payments,
    restore_staging_rows,
    add_audit_columns,
)
from tallyhouse.cleaning.tables import PAYMENT_ROUTES, clean_table
from tallyhouse.functions.expressions import alias_columns, total
from tallyhouse.functions.parsing import filter_on_typed_values, cast_columns
from tallyhouse.model import ORDER_PAYMENTS
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.session import map_in_parallel
from tallyhouse.sources.warehouse import CLEAN, QUALITY, Warehouse
from tallyhouse.streaming.running import (
    with_cached_batch,
    get_key_counts,
    start,
    make_upsert_writer,
    with_key_counts,
)

ROUTED_SCHEMA = (
    "route STRING, payment_type STRING, payment_value DECIMAL(18, 2), copies BIGINT"
)
UNMATCHED_SCHEMA = (
    "order_id STRING, problem STRING, row_count BIGINT, payment_value DECIMAL(38, 2)"
)


class PaymentRouter:
    """Routes each payment row to exactly one table: clean, quarantine, unaccounted or duplicate.

    A row is a duplicate only if all its raw string values match an earlier row. Identical duplicates
    within a batch are stored as one row, with their count in ``copies``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.routes = {
            "clean": warehouse.table(CLEAN, "streamed_payments"),
            "quarantine": warehouse.table(QUALITY, "invalid_streamed_payments"),
            "unaccounted": warehouse.table(QUALITY, "unaccounted_streamed_payments"),
            "duplicate": warehouse.table(QUALITY, "duplicate_streamed_payments"),
        }

    def start(
        self, payments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start routing the raw ``payments`` stream."""
        counted_df = with_key_counts(payments, ORDER_PAYMENTS.columns)
        return start(
            counted_df,
            "payment_routing",
            self.warehouse,
            with_cached_batch(self._store),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return row counts and payment totals by route and payment type, computed from the stored tables."""
        route_dfs = [literal_table(self.warehouse.spark, [], ROUTED_SCHEMA)]
        for route, table in self.routes.items():
            if table.exists():
                df = (
                    restore_staging_rows(table.read(), ORDER_PAYMENTS)
                    if route == "quarantine"
                    else table.read()
                )
                typed_df = df if route == "clean" else cast_columns(df, ORDER_PAYMENTS)
                route_dfs.append(typed_df.selectExpr(f"'{route}' AS route", "*"))
        agg_exprs = alias_columns(
            row_count="sum(copies)", payment_value=total("payment_value * copies")
        )
        return (
            union_all(route_dfs)
            .fillna(1, ["copies"])
            .groupBy("route", "payment_type")
            .agg(*agg_exprs)
        )

    def _store(self, batch: DataFrame, tag: str) -> None:
        counts_df = get_key_counts(batch, ORDER_PAYMENTS.columns)
        new_df = counts_df.where("rows_before = 0").select(ORDER_PAYMENTS.columns)
        duplicates_df = counts_df.select(
            *ORDER_PAYMENTS.columns,
            *alias_columns(copies="rows_now - int(rows_before = 0)"),
        )
        route_dfs = {
            "clean": clean_table(new_df, ORDER_PAYMENTS.name),
            "quarantine": add_audit_columns(
                find_invalid_payments(new_df), "invalid_record_id"
            ),
            "unaccounted": filter_on_typed_values(
                new_df, ORDER_PAYMENTS, PAYMENT_ROUTES["unaccounted"]
            ),
            "duplicate": duplicates_df.where("copies > 0"),
        }
        map_in_parallel(
            self.warehouse.spark,
            lambda route: self.routes[route].append(route_dfs[route], tag),
            route_dfs,
        )


class PaymentMatcher:
    """Tracks order IDs seen in only one of the two streams, regardless of arrival order or delay.

    A stream-stream join would buffer every row from both sides and could not retract a mismatch.
    Instead, both streams feed one aggregation, whose state is three numbers per order.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.unmatched = warehouse.keyed_table(
            QUALITY, "unmatched_orders", ["order_id"], keep="problem IS NOT NULL"
        )

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start reconciling the two raw streams. An unmatched ID is removed in the batch where its match arrives."""
        streams = [
            orders.selectExpr("order_id", "true AS is_order"),
            cast_columns(payments, ORDER_PAYMENTS).selectExpr(
                "order_id", "false AS is_order", "payment_value"
            ),
        ]
        agg_exprs = alias_columns(
            problem="CASE count_if(is_order) WHEN count(*) THEN 'no_payment' WHEN 0 THEN 'no_order' END",
            row_count="count(*)",
            payment_value=total("payment_value"),
        )
        per_order_df = (
            union_all(streams)
            .where("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(*agg_exprs)
        )
        return start(
            per_order_df,
            "payment_match",
            self.warehouse,
            make_upsert_writer(self.unmatched),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the order IDs that are still missing an order or a payment."""
        return self.unmatched.read_or_empty(UNMATCHED_SCHEMA)
