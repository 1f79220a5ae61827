"""Current state and status history of each order."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from tallyhouse.cleaning.tables import HAS_MILESTONE_ANOMALY, clean_table
from tallyhouse.functions.expressions import alias_exprs, alias_columns
from tallyhouse.model import ORDERS, PURCHASED_AT
from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.operators.picking import last_row_per_key, deduplicate_by_key
from tallyhouse.operators.windows import SortedGroups, following, previous, sum_before
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import KeyedTable
from tallyhouse.sources.warehouse import CLEAN, QUALITY, Warehouse

VERSION_COLUMNS = ["exported_at", "update_id"]

# The order fields that downstream incremental tables depend on.
TRACKED_FIELDS = f"struct(order_status, {PURCHASED_AT})"


def export_to_versions(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the export and convert it to the update schema, with a null version that any update supersedes."""
    version_columns = alias_columns(
        update_id="CAST(NULL AS BIGINT)",
        exported_at="CAST(NULL AS TIMESTAMP_NTZ)",
        is_deleted="false",
    )
    return deduplicate_by_key(raw_orders, ORDERS, *columns).select(
        *version_columns, "*"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, which may be a tombstone."""
    return last_row_per_key(
        versions.where("order_id IS NOT NULL"), ["order_id"], VERSION_COLUMNS
    )


def apply_order_updates(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a snapshot of the raw orders with all updates and deletes applied."""
    latest_versions = get_latest_versions(
        export_to_versions(raw_orders).unionByName(updates)
    )
    return latest_versions.where("NOT is_deleted").select(ORDERS.columns)


def with_updated_orders(staging: Tables, updates: DataFrame) -> Tables:
    """Return the staging tables with the orders replaced by the result of ``apply_order_updates``."""
    return ChainMap(
        {ORDERS.name: apply_order_updates(staging[ORDERS.name], updates)}, staging
    )


class CurrentOrders:
    """The stored clean orders. Deleted orders are kept as tombstones so that stale updates are ignored.

    Each row also stores its previous status and purchase time in ``replaced``, so that downstream
    tables can be updated incrementally from the changed rows alone.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.keyed_table(CLEAN, "current_orders", ["order_id"])
        self.rejected = warehouse.keyed_table(
            QUALITY, "rejected_order_updates", ["update_id"]
        )

    @property
    def version(self) -> int:
        """The table version, which increases with every load and every merge that changes an order."""
        return self.table.current()[-1].number

    def read(self) -> DataFrame:
        """Return one row per order, excluding deleted orders."""
        active_orders = self.table.read().where("NOT is_deleted")
        return active_orders.selectExpr(
            *ORDERS.columns, "has_timestamp_anomaly", "update_id AS last_update_id"
        )

    def load(self, raw_orders: DataFrame) -> None:
        """Overwrite the table from a full export."""
        self.table.replace(
            _as_stored(
                export_to_versions(raw_orders),
                replaced=f"if(false, {TRACKED_FIELDS}, NULL)",
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, writing only orders that are new or newer than the stored version."""
        version_expr = f"struct({', '.join(VERSION_COLUMNS)})"
        stored_orders = self.table.read().select(
            "order_id",
            *alias_columns(
                stored_version=version_expr,
                stored=f"if(is_deleted, NULL, {TRACKED_FIELDS})",
            ),
        )
        joined_df = get_latest_versions(updates).join(
            prefilter_by_batch_keys(stored_orders, updates, "order_id"),
            "order_id",
            "left",
        )
        newer_updates = joined_df.where(
            f"stored_version IS NULL OR {version_expr} > stored_version"
        )
        rejected_updates = updates.where("order_id IS NULL").distinct()
        if self.rejected.exists():
            rejected_updates = rejected_updates.join(
                self.rejected.read(), "update_id", "left_anti"
            )
        run_in_parallel(
            updates.sparkSession,
            lambda: _upsert_if_nonempty(
                self.table, _as_stored(newer_updates, replaced="stored")
            ),
            lambda: _upsert_if_nonempty(self.rejected, rejected_updates),
        )

    def moves(self, after: int) -> DataFrame | None:
        """Return the changes since version ``after``, with ``sign`` -1 for an order's old state and +1 for its new state.

        Return None if the changes are unavailable, for example after a new export is loaded.
        """
        changes = self.table.changes(after)
        if changes is None:
            return None
        signed_states = f"explode(map(-1, replaced, 1, if(is_deleted, NULL, {TRACKED_FIELDS}))) AS (sign, state)"
        return (
            changes.selectExpr("order_id", signed_states)
            .where("state IS NOT NULL")
            .select("order_id", "sign", "state.*")
        )


def _upsert_if_nonempty(table: KeyedTable, df: DataFrame) -> None:
    """Upsert ``df`` unless it is empty and the table exists, so a no-op batch such as a replay adds no version."""
    df = materialize(df, "merge")
    if not table.exists() or not df.isEmpty():
        table.upsert(df)


def _as_stored(versions: DataFrame, replaced: str) -> DataFrame:
    metadata_exprs = alias_exprs(
        has_timestamp_anomaly=HAS_MILESTONE_ANOMALY, replaced=replaced
    )
    return clean_table(versions, ORDERS.name).selectExpr(
        *ORDERS.columns, *VERSION_COLUMNS, "is_deleted", *metadata_exprs
    )


def build_status_history(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period in which an order existed with the same status.

    ``valid_from`` is null for a period that began before the export; ``valid_to`` is exclusive.
    """
    valid_updates = updates.where("order_id IS NOT NULL").select(
        *VERSION_COLUMNS, "is_deleted", "order_id", "order_status"
    )
    max_updates_per_order = (
        valid_updates.groupBy("order_id")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    versions = export_to_versions(raw_orders, "order_status").unionByName(
        last_row_per_key(valid_updates, ["order_id", "exported_at"], ["update_id"])
    )
    state_expr = "struct(is_deleted, if(is_deleted, NULL, order_status) AS status)"
    periods = (
        SortedGroups.of(versions, "order_id", ["exported_at"], max_updates_per_order)
        .with_columns(state_before=previous(state_expr))
        .where(f"NOT state_before <=> {state_expr}")
        .with_columns(
            valid_to=following("exported_at"),
            earlier_periods=sum_before("int(NOT is_deleted)"),
        )
        .where("NOT is_deleted")
    )
    return periods.rows.selectExpr(
        "order_id",
        "int(earlier_periods + 1) AS period_no",
        "order_status",
        "exported_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
