"""A monthly sales table maintained incrementally from the current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.expressions import alias_columns, sum_counts, sum_or_zero
from tallyhouse.incremental.orders import CurrentOrders
from tallyhouse.marts.core import order_totals
from tallyhouse.model import PURCHASED_AT
from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.sources.warehouse import ANALYTICS, Warehouse

TAG_PREFIX = "orders_"


class MonthlySales:
    """Sales per purchase month, updated with deltas instead of being fully recomputed.

    A changed order's old state is subtracted and its new state added, so an update reads only the changed
    orders and writes only the affected months. Each write is tagged with the orders version that it
    reflects; after a crash or several merges, ``catch_up`` resumes from that version.
    """

    def __init__(self, warehouse: Warehouse, orders: CurrentOrders) -> None:
        self.orders = orders
        self.order_totals = warehouse.table(ANALYTICS, "order_totals")
        self.table = warehouse.keyed_table(
            ANALYTICS, "current_monthly_sales", ["order_month"], keep="total_orders > 0"
        )

    def read(self) -> DataFrame:
        """Return the stored sales for months with at least one order."""
        amounts = alias_columns(
            gmv="CASE WHEN orders_with_gmv > 0 THEN gmv END",
            total_freight="CASE WHEN orders_with_freight > 0 THEN total_freight END",
        )
        return self.table.read().select(
            "order_month", "total_orders", "canceled_orders", *amounts
        )

    def load(self, items: DataFrame) -> None:
        """Recompute all months from the clean items and the current orders."""
        self.order_totals.replace(order_totals(items))
        self._compute_all()

    def catch_up(self) -> None:
        """Apply the changes merged since the last call, or fully recompute if a new export was loaded."""
        applied_version = int(self.table.current()[-1].tag.removeprefix(TAG_PREFIX))
        current_version = self.orders.version
        if applied_version == current_version:
            return
        changes = self.orders.moves(after=applied_version)
        if changes is None:
            self._compute_all()
        else:
            deltas = _aggregate_by_month(
                changes,
                prefilter_by_batch_keys(self.order_totals.read(), changes, "order_id"),
            )
            self.table.accumulate(deltas, f"{TAG_PREFIX}{current_version}")

    def _compute_all(self) -> None:
        monthly_sales = _aggregate_by_month(
            self.orders.read().selectExpr("*", "1 AS sign"), self.order_totals.read()
        )
        self.table.replace(monthly_sales, f"{TAG_PREFIX}{self.orders.version}")


def _aggregate_by_month(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute signed sums per month. Counts of non-null amounts distinguish a zero total from a null total."""
    aggregates = alias_columns(
        total_orders=sum_counts("sign"),
        canceled_orders=sum_counts("if(order_status = 'canceled', sign, 0)"),
        orders_with_gmv=sum_counts("nvl2(gmv, sign, 0)"),
        orders_with_freight=sum_counts("nvl2(total_freight, sign, 0)"),
        gmv=sum_or_zero("sign * gmv"),
        total_freight=sum_or_zero("sign * total_freight"),
    )
    return (
        orders.join(totals, "order_id", "left")
        .groupBy(*alias_columns(order_month=month_of(PURCHASED_AT)))
        .agg(*aggregates)
    )
