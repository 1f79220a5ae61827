"""Customer geography, retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.tables import clean_table
from tallyhouse.functions.calendar import month_index, month_of
from tallyhouse.functions.expressions import alias_columns, ratio, total
from tallyhouse.functions.sketches import hll_sketch
from tallyhouse.marts.core import order_totals
from tallyhouse.marts.facts import with_customer
from tallyhouse.marts.persons import PERSON_KEY
from tallyhouse.model import ORDERS, PURCHASED_AT
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import deduplicate_and_cast
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize


def aggregate_customers_by_location(staging: Tables) -> DataFrame:
    """Aggregate customers, orders and GMV by state and city, ignoring case and surrounding spaces."""
    orders = with_customer(
        _get_orders_with_gmv(staging),
        staging,
        PERSON_KEY,
        "customer_city",
        "customer_state",
        how="inner",
    )
    location_columns = alias_columns(
        customer_state="upper(trim(customer_state))",
        customer_city="lower(trim(customer_city))",
    )
    metrics = alias_columns(
        customer_count=f"count(DISTINCT {PERSON_KEY})",
        order_count="count(*)",
        gmv=total("gmv"),
    )
    return orders.groupBy(*location_columns).agg(*metrics)


def build_customer_cohorts(staging: Tables) -> DataFrame:
    """Compute monthly retention and GMV for cohorts of persons, grouped by first purchase month.

    Orders are pre-aggregated by person and month, so each window partition has at most one row per month.
    """
    orders = with_customer(
        _get_orders_with_gmv(staging, PURCHASED_AT), staging, PERSON_KEY, how="inner"
    )
    return (
        orders.dropna(subset=[PERSON_KEY, PURCHASED_AT])
        .groupBy(PERSON_KEY, *alias_columns(order_month=month_of(PURCHASED_AT)))
        .agg(*alias_columns(orders="count(*)", gmv="sum(gmv)"))
        .select(
            "*",
            *alias_columns(
                cohort_month=f"min(order_month) OVER (PARTITION BY {PERSON_KEY})"
            ),
        )
        .groupBy(
            "cohort_month",
            *alias_columns(
                months_since=f"{month_index('order_month')} - {month_index('cohort_month')}"
            ),
        )
        .agg(
            *alias_columns(
                active_customers="count(*)", order_count="sum(orders)", gmv=total("gmv")
            )
        )
        .select(
            "*",
            *alias_columns(
                cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)"
            ),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            *alias_columns(retention=ratio("active_customers", "cohort_size")),
            "order_count",
            "gmv",
        )
    )


def monthly_customer_sketches(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an HLL sketch of the persons who ordered in each month. Each is a few KB, regardless of cardinality."""
    customer_months = (
        orders.select("customer_id", *alias_columns(order_month=month_of(PURCHASED_AT)))
        .dropna()
        .distinct()
    )
    active = join_dimension(
        customers.select("customer_id", PERSON_KEY).dropna(),
        customer_months,
        "customer_id",
        "inner",
    )
    return active.groupBy("order_month").agg(
        *alias_columns(sketch=hll_sketch(PERSON_KEY))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct persons using only the monthly sketches."""

    def rolling_estimate_expr(preceding: str) -> str:
        window = f"ORDER BY {month_index('order_month')} RANGE BETWEEN {preceding} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window}))"

    return sketches.select(
        "order_month",
        *alias_columns(
            active_customers="hll_sketch_estimate(sketch)",
            trailing_12_customers=rolling_estimate_expr("11"),
            cumulative_customers=rolling_estimate_expr("UNBOUNDED"),
        ),
    )


def resolve_customer_identities(staging: Tables) -> DataFrame:
    """Group persons that are transitively linked by a shared customer id or review id.

    Persons sharing an id are linked to the one with the lowest key rather than pairwise, and that
    person represents them in later steps. This keeps the edge count below the row count, and ids
    that belong to a single person (nearly all of them) never enter the graph.
    """
    reviews = staging["order_reviews"].select("order_id", "review_id").dropna()
    orders = staging["orders"].select("customer_id", "order_id").dropna()
    reviewed_orders = join_dimension(
        orders, reviews.select("order_id").distinct(), "order_id", "inner"
    )

    id_to_person = staging["customers"].select("customer_id", PERSON_KEY).dropna()
    aggregations = alias_columns(
        least_holder=f"min({PERSON_KEY})",
        is_shared=f"min({PERSON_KEY}) <> max({PERSON_KEY})",
    )
    edges = []
    for join_key, bridge_table in (
        ("customer_id", reviewed_orders),
        ("order_id", reviews),
        ("review_id", None),
    ):
        representatives = materialize(
            id_to_person.groupBy(join_key).agg(*aggregations), "identities"
        )
        edges.append(
            join_dimension(
                id_to_person, representatives.where("is_shared"), join_key, "inner"
            ).select(PERSON_KEY, "least_holder")
        )
        if bridge_table is not None:
            propagated = join_dimension(
                bridge_table,
                representatives.selectExpr(join_key, f"least_holder AS {PERSON_KEY}"),
                join_key,
                "inner",
            )
            id_to_person = materialize(propagated.drop(join_key), "identities")

    members = connected_components(union_all(edges)).toDF(PERSON_KEY, "group_id")
    group_sizes = members.groupBy("group_id").agg(*alias_columns(group_size="count(*)"))
    return join_dimension(members, group_sizes, "group_id", "inner").select(
        PERSON_KEY, "group_id", "group_size"
    )


def _get_orders_with_gmv(staging: Tables, *columns: str) -> DataFrame:
    """Return deduplicated orders with their customer id, ``columns`` and GMV."""
    orders = deduplicate_and_cast(staging["orders"], ORDERS, "customer_id", *columns)
    return orders.join(
        order_totals(clean_table(staging["order_items"], "order_items")),
        "order_id",
        "left",
    )
