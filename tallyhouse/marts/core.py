"""The eight published marts, built from the clean tables.

The marts reflect the clean layer as is, including duplicate keys and orphan rows. The reconciliations
show where this causes two marts to disagree. Output is unordered; the report sorts it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.quarantine import invalid_records
from tallyhouse.cleaning.tables import (
    HAS_MILESTONE_ANOMALY,
    clean_tables,
    validity_flag,
)
from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.expressions import (
    mean,
    cast_money,
    alias_columns,
    percentage,
    ratio,
    total,
)
from tallyhouse.marts.categories import category_sales
from tallyhouse.marts.persons import (
    person_counts_from_totals,
    person_counts,
    person_totals,
)
from tallyhouse.model import APPROVED_AT, PURCHASED_AT
from tallyhouse.operators.frames import cross_join_aggregates, with_grand_total
from tallyhouse.sources.datasets import LazyTables, Tables, read_staging
from tallyhouse.sources.scratch import materialize


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate items to order grain, the only grain at which they are joined to orders."""
    aggregates = alias_columns(gmv="sum(price)", total_freight="sum(freight_value)")
    return items.where("order_id IS NOT NULL").groupBy("order_id").agg(*aggregates)


def order_kpis(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Return the headline KPIs as a single row. Each table is aggregated at its own grain.

    Pass the materialized ``customer_analysis`` of the same tables as ``persons`` to skip the customer-order join.
    """
    metrics = cross_join_aggregates(
        orders.select(*alias_columns(total_orders="count(DISTINCT order_id)")),
        (
            person_counts(customers, orders)
            if persons is None
            else person_counts_from_totals(persons)
        ),
        items.select(
            *alias_columns(
                gmv=total("price"),
                total_freight=total("freight_value"),
                total_items="count(*)",
            )
        ),
        reviews.select(*alias_columns(average_review_score=mean("review_score"))),
    )
    return metrics.select(
        "total_orders",
        "total_customers",
        "gmv",
        "total_freight",
        *alias_columns(
            merchandise_plus_freight=cast_money("gmv + total_freight"),
            aov=ratio("gmv", "total_orders"),
        ),
        "total_items",
        "repeat_customers",
        "average_review_score",
    )


def monthly_sales(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate orders and sales by purchase month. Items count once per order row, including duplicates."""
    month = alias_columns(
        order_month=f"CAST({month_of(PURCHASED_AT)} AS TIMESTAMP_NTZ)"
    )
    aggregates = alias_columns(
        total_orders="count(order_id)",
        gmv=total("gmv * copies"),
        total_freight=total("total_freight * copies"),
        merchandise_plus_freight=total("(gmv + total_freight) * copies"),
    )
    return (
        orders.groupBy("order_id", *month)
        .agg(*alias_columns(copies="count(*)"))
        .join(totals, "order_id", "left")
        .groupBy("order_month")
        .agg(*aggregates)
        .select("*", *alias_columns(aov=ratio("gmv", "total_orders")))
    )


def payment_analysis(payments: DataFrame) -> DataFrame:
    """Aggregate orders, transactions and payment value by payment method."""
    return payments.groupBy("payment_type").agg(
        *alias_columns(
            total_orders="count(DISTINCT order_id)",
            payment_transaction_count="count(*)",
            total_payment_value=total("payment_value"),
            average_payment_value=mean("payment_value"),
        )
    )


def review_analysis(reviews: DataFrame) -> DataFrame:
    """Count reviews by score."""
    return reviews.groupBy("review_score").agg(*alias_columns(review_count="count(*)"))


def order_status(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of order rows per fulfilment status."""
    counts = orders.groupBy("order_status").agg(*alias_columns(total_orders="count(*)"))
    percentage_columns = alias_columns(
        percentage_of_orders=percentage("total_orders", "all_orders")
    )
    return with_grand_total(counts, "total_orders", "all_orders").select(
        *counts.columns, *percentage_columns
    )


def customer_analysis(
    customers: DataFrame, orders: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return each person's order count, lifetime GMV, first and last purchase, and repeat customer status."""
    persons = person_totals(customers, orders, totals.select("order_id", "gmv"))
    return persons.select(
        "*", *alias_columns(customer_type="if(total_orders > 1, 'Repeat', 'One-Time')")
    )


def data_quality_summary(
    orders: DataFrame, products: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the data quality metrics as a single row. The valid percentage only checks the approval timestamp."""
    is_approval_valid = validity_flag(APPROVED_AT)
    quarantine_aggregates = alias_columns(
        total_invalid_records="count(*)",
        invalid_product_records="count_if(source_table = 'products')",
        invalid_payment_records="count_if(source_table = 'order_payments')",
    )
    order_aggregates = alias_columns(
        orders_with_timestamp_anomalies=f"count_if({HAS_MILESTONE_ANOMALY})",
        valid_order_timestamp_percentage=percentage(
            f"count_if({is_approval_valid})", f"count({is_approval_valid})"
        ),
    )
    product_aggregates = alias_columns(
        products_with_missing_category="count_if(product_category_name IS NULL)"
    )
    metrics = cross_join_aggregates(
        quarantine.select(*quarantine_aggregates),
        orders.select(*order_aggregates),
        products.select(*product_aggregates),
    )
    return metrics.select(
        "total_invalid_records",
        "invalid_product_records",
        "invalid_payment_records",
        "orders_with_timestamp_anomalies",
        "products_with_missing_category",
        "valid_order_timestamp_percentage",
    )


QUARANTINE_TABLE = "invalid_records"
ORDER_TOTALS = "order_totals"

# Maps each mart's published name to its builder function and input tables.
MARTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "v_order_kpis": (
        order_kpis,
        ("customers", "orders", "order_items", "order_reviews"),
    ),
    "v_monthly_sales": (monthly_sales, ("orders", ORDER_TOTALS)),
    "v_category_sales": (category_sales, ("order_items", "products")),
    "v_payment_analysis": (payment_analysis, ("order_payments",)),
    "v_review_analysis": (review_analysis, ("order_reviews",)),
    "v_order_status": (order_status, ("orders",)),
    "v_customer_analysis": (customer_analysis, ("customers", "orders", ORDER_TOTALS)),
    "v_data_quality_summary": (
        data_quality_summary,
        ("orders", "products", QUARANTINE_TABLE),
    ),
}


def build_marts(
    clean: Tables, quarantine: Callable[[], DataFrame], share_totals: bool = False
) -> Tables:
    """Return the marts keyed by published name. Each mart loads its inputs lazily, when it is accessed.

    Set ``share_totals`` when publishing all marts: order totals are then computed once, by the
    first mart that needs them, and materialized to shared storage for reuse.
    """
    totals_lock = Lock()

    @cache
    def get_order_totals() -> DataFrame:
        totals = order_totals(clean["order_items"])
        return materialize(totals, "order-totals") if share_totals else totals

    def load_input(table: str) -> DataFrame:
        if table == ORDER_TOTALS:
            with totals_lock:
                return get_order_totals()
        return quarantine() if table == QUARANTINE_TABLE else clean[table]

    def build_mart(name: str) -> DataFrame:
        builder, inputs = MARTS[name]
        return builder(*map(load_input, inputs))

    return LazyTables(MARTS, build_mart)


def build_marts_from_staging(staging: Tables, share_totals: bool = False) -> Tables:
    """Build the marts directly from staging, without persisting the clean layer."""
    return build_marts(
        clean_tables(staging), lambda: invalid_records(staging), share_totals
    )


def read_marts(spark: SparkSession, data_dir: str) -> Tables:
    """Compute the marts on the fly from a directory of raw tables."""
    return build_marts_from_staging(read_staging(spark, data_dir))
