"""Incremental tables match a full recomputation regardless of update batching, ordering or replays."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.cleaning.tables import clean_table, read_clean
from tallyhouse.incremental.monthly import MonthlySales
from tallyhouse.incremental.orders import CurrentOrders
from tallyhouse.model import PURCHASED_AT
from tallyhouse.operators.frames import literal_table
from tallyhouse.sources.datasets import (
    ORDER_UPDATE_SCHEMA,
    read_order_updates,
    read_staging,
)
from tests.compare import assert_matches_specification, collect_sorted_rows
from tests.support import make_raw_table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def update(spark, update_id, order_id, purchased_at=None, day=1):
    """Build a single-row update exported on ``day`` of January 2025. Omit ``purchased_at`` for a delete."""
    metadata = {
        "update_id": update_id,
        "exported_at": datetime(2025, 1, day),
        "is_deleted": purchased_at is None,
    }
    row = metadata | {"order_id": order_id, PURCHASED_AT: purchased_at}
    return literal_table(
        spark, [map(row.get, ORDER_UPDATE_SCHEMA.names)], ORDER_UPDATE_SCHEMA.toDDL()
    )


@pytest.fixture
def monthly(spark, warehouse):
    """Load sales for orders a (price 10, January) and b (20, February). Order c (40) has not been exported yet."""
    orders = [
        {"order_id": "a", PURCHASED_AT: "2024-01-05"},
        {"order_id": "b", PURCHASED_AT: "2024-02-05"},
    ]
    items = [
        {"order_id": order, "price": price}
        for order, price in {"a": "10", "b": "20", "c": "40"}.items()
    ]
    sales = MonthlySales(warehouse, CurrentOrders(warehouse))
    sales.orders.load(make_raw_table(spark, "orders", *orders))
    sales.load(clean_table(make_raw_table(spark, "order_items", *items), "order_items"))
    return sales


def gmv_by_month(monthly):
    monthly.catch_up()
    return dict(monthly.read().select("order_month", "gmv").collect())


def test_out_of_order_edge_case_updates_match_specification(
    spark, awkward_dir, as_if_huge, warehouse
):
    updates_df = read_order_updates(spark, awkward_dir)
    orders = CurrentOrders(warehouse)
    sales = MonthlySales(warehouse, orders)
    orders.load(read_staging(spark, awkward_dir)["orders"])
    sales.load(read_clean(spark, awkward_dir)["order_items"])
    for batch_filters in (
        ["update_id > 150", "update_id BETWEEN 50 AND 180"],
        ["update_id < 60 OR update_id > 190"],
    ):
        for batch_filter in batch_filters:
            orders.merge(updates_df.where(batch_filter))
        sales.catch_up()
    assert_matches_specification(orders.read(), "current_orders", awkward_dir)
    assert_matches_specification(sales.read(), "current_monthly_sales", awkward_dir)
    assert collect_sorted_rows(orders.rejected.read()) == collect_sorted_rows(
        updates_df.where("order_id IS NULL").distinct()
    )


def test_month_change_rewrites_only_affected_months_and_replay_is_noop(spark, monthly):
    for affected_months in ([(JANUARY,), (MARCH,)], []):
        version = monthly.table.current()[-1].number
        monthly.orders.merge(update(spark, 1, "a", "2024-03-05"))
        assert gmv_by_month(monthly) == {FEBRUARY: 20, MARCH: 10}
        assert (
            collect_sorted_rows(
                monthly.table.changes(after=version).select("order_month")
            )
            == affected_months
        )


def test_successive_merges_write_only_their_own_changes(spark, monthly, warehouse):
    base_version = monthly.orders.table.current()[0]
    for update_id in range(1, 41):
        version = monthly.table.current()[-1].number
        monthly.orders.merge(
            update(spark, update_id, "c", f"2024-03-05 10:{update_id:02d}:00")
        )
        if update_id == 40:
            assert monthly.orders.table.current()[0] == base_version
            warehouse.compact()
        monthly.catch_up()
        assert collect_sorted_rows(
            monthly.table.changes(after=version).select("order_month")
        ) == [(MARCH,)]

    paths_before_replay = set(Path(warehouse.root.path).rglob("*"))
    monthly.orders.merge(update(spark, 7, "c", "2024-03-05 10:07:00"))
    assert gmv_by_month(monthly) == {JANUARY: 10, FEBRUARY: 20, MARCH: 40}
    assert set(Path(warehouse.root.path).rglob("*")) == paths_before_replay


def test_tombstone_survives_compaction_and_stale_update(spark, monthly, warehouse):
    monthly.orders.merge(update(spark, 1, "a", day=9))
    monthly.orders.merge(update(spark, 2, "c", "2024-02-07"))
    warehouse.compact()
    monthly.orders.merge(update(spark, 3, "a", "2024-01-05", day=8))
    assert gmv_by_month(monthly) == {FEBRUARY: 60}


def test_monthly_sales_refresh_after_full_reload(spark, monthly):
    monthly.orders.load(make_raw_table(spark, "orders", {"order_id": "c"}))
    assert gmv_by_month(monthly) == {None: 40}
