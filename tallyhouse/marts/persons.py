"""Aggregate orders per person.

``customer_id`` is issued per order, while ``customer_unique_id`` identifies the person. In dirty data the two
are many-to-many: a customer id may map to several persons, and an order to several customer ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns, total
from tallyhouse.model import PURCHASED_AT
from tallyhouse.operators.fanout import has_high_fanout_key, distinct_overcounts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

PERSON_KEY = "customer_unique_id"


def person_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single row counting the non-null persons with at least one order and with more than one.

    A person has multiple orders if and only if their min and max order ids differ. Both are
    pre-aggregated per customer id, so each customer row joins to at most one row.
    """
    orders_by_customer = orders.where("customer_id IS NOT NULL").groupBy("customer_id")
    order_id_ranges = orders_by_customer.agg(
        *alias_columns(low="min(order_id)", high="max(order_id)")
    )
    return (
        join_dimension(
            customers.select("customer_id", PERSON_KEY).dropna(),
            order_id_ranges,
            "customer_id",
            "inner",
        )
        .groupBy(PERSON_KEY)
        .agg(*alias_columns(came_back="min(low) < max(high)"))
        .select(
            *alias_columns(
                total_customers="count(*)", repeat_customers="count_if(came_back)"
            )
        )
    )


def person_counts_from_totals(persons: DataFrame) -> DataFrame:
    """Derive ``person_counts`` from the output of ``person_totals``, without another join."""
    counts = alias_columns(
        total_customers="count(*)", repeat_customers="count_if(total_orders > 1)"
    )
    return persons.where(f"{PERSON_KEY} IS NOT NULL").select(*counts)


def person_totals(
    customers: DataFrame, orders: DataFrame, order_values: DataFrame | None = None
) -> DataFrame:
    """Return the distinct order count, GMV, and first and last purchase for each person with an order.

    Equivalent to aggregating an inner join of customers and orders on ``customer_id``, duplicates included,
    with each row's ``gmv`` looked up in ``order_values``. Null person keys form a single group.
    """
    person_mapping = customers.where("customer_id IS NOT NULL").select(
        "customer_id", PERSON_KEY
    )
    customer_orders = orders.where("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "order_id",
        f"{PURCHASED_AT} AS first_order",
        f"{PURCHASED_AT} AS last_order",
    )
    orders_with_gmv = (
        customer_orders.selectExpr("*", "0 AS gmv")
        if order_values is None
        else join_dimension(customer_orders, order_values, "order_id")
    )

    if has_high_fanout_key(person_mapping, "customer_id"):
        contributions = _contributions_by_customer_id(
            person_mapping, orders_with_gmv, customer_orders
        )
        order_count_expr = "sum(orders)"
    else:
        contributions = join_dimension(
            orders_with_gmv,
            person_mapping,
            "customer_id",
            "inner",
            skew_from=customer_orders,
        )
        order_count_expr = "count(DISTINCT order_id)"
    return contributions.groupBy(PERSON_KEY).agg(
        *alias_columns(
            total_orders=order_count_expr,
            total_gmv=total("gmv"),
            first_order_date="min(first_order)",
            last_order_date="max(last_order)",
        )
    )


def _contributions_by_customer_id(
    person_mapping: DataFrame, orders_with_gmv: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Compute each customer id's contribution to its persons' totals, pre-aggregating to avoid join fan-out."""
    aggregates = alias_columns(
        orders="count(DISTINCT order_id)",
        gmv="sum(gmv)",
        first_order="min(first_order)",
        last_order="max(last_order)",
    )
    mapping_counts = materialize(
        person_mapping.groupBy("customer_id", PERSON_KEY).agg(
            *alias_columns(copies="count(*)")
        ),
        "persons",
    )
    contributions = join_dimension(
        mapping_counts,
        orders_with_gmv.groupBy("customer_id").agg(*aggregates),
        "customer_id",
        "inner",
    )
    return union_all(
        [
            contributions.selectExpr(
                PERSON_KEY, "orders", "gmv * copies AS gmv", "first_order", "last_order"
            ),
            distinct_overcounts(
                mapping_counts, customer_orders, "customer_id", PERSON_KEY, "order_id"
            ).selectExpr(PERSON_KEY, "-overcount AS orders"),
        ]
    )
