"""Delivery times, order backlog and the relationship between delivery time and review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.tables import HAS_VALID_SCORE
from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    day_of,
    month_of,
    seconds_between,
)
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.marts.facts import with_customer
from tallyhouse.model import (
    DELIVERED,
    ORDERS,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tallyhouse.operators.frames import unpivot_exprs, filter_without_pushdown
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.percentiles import exact_percentiles
from tallyhouse.operators.picking import deduplicate_and_cast
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize

# A delivery timestamp is valid if it is not before the purchase or the shipment (when known).
IS_DELIVERED = f"{DELIVERED} >= {PURCHASED_AT} AND {DELIVERED} >= coalesce({SHIPPED_AT}, {DELIVERED})"
IS_LATE = f"({day_of(DELIVERED)} > {day_of(ESTIMATED_DELIVERY_AT)}) IS TRUE"

# Orders with these statuses will never be delivered, so they are excluded from the backlog.
CLOSED_STATUSES = ("canceled", "unavailable")

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def deliveries(raw_orders: DataFrame) -> DataFrame:
    """Return deduplicated delivered orders with ``delivery_seconds``, ``delivery_days`` and ``is_late``."""
    return (
        filter_without_pushdown(deduplicate_and_cast(raw_orders, ORDERS), IS_DELIVERED)
        .select(
            "*",
            *alias_columns(
                delivery_seconds=seconds_between(PURCHASED_AT, DELIVERED),
                is_late=IS_LATE,
            ),
        )
        .select(
            "*", *alias_columns(delivery_days=f"delivery_seconds / {SECONDS_PER_DAY}")
        )
    )


def aggregate_delivery_by_month(raw_orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of delivery days per purchase month."""
    durations = deliveries(raw_orders).select(
        *alias_columns(order_month=month_of(PURCHASED_AT)),
        "delivery_seconds",
        "is_late",
    )
    orders = materialize(durations, "deliveries")
    metrics = alias_columns(
        delivered_orders="count(*)",
        average="avg(delivery_seconds)",
        late_orders="count_if(is_late)",
    )
    percentiles = exact_percentiles(
        orders, "order_month", "delivery_seconds", {"median": 0.5, "p90": 0.9}
    )
    metrics_in_days = alias_columns(
        **{
            f"{metric}_days": f"{metric} / {SECONDS_PER_DAY}"
            for metric in ("average", "median", "p90")
        }
    )
    joined = (
        orders.groupBy("order_month").agg(*metrics).join(percentiles, "order_month")
    )
    return joined.select(
        "order_month", "delivered_orders", *metrics_in_days, "late_orders"
    )


def estimate_delivery_quantiles_by_state(staging: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days by customer state, using one small sketch per state."""
    quantiles_expr = (
        f"percentile_approx(delivery_days, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    metrics = alias_columns(
        delivered_orders="count(*)",
        p50_days=f"{quantiles_expr}[0]",
        p90_days=f"{quantiles_expr}[1]",
        p99_days=f"{quantiles_expr}[2]",
    )
    orders = with_customer(deliveries(staging["orders"]), staging, "customer_state")
    return orders.groupBy("customer_state").agg(*metrics)


def aggregate_delivery_by_review_score(
    raw_orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate delivery days and late rate by review score, with the overall correlation of score and days.

    The rollup's grand total yields the correlation in the same pass; the window covers at most six rows.
    """
    delivery_times = deliveries(raw_orders).select(
        "order_id", "delivery_days", "is_late"
    )
    scored = join_dimension(
        reviews.where(HAS_VALID_SCORE), delivery_times, "order_id", "inner"
    ).selectExpr("*", "review_score AS score")
    correlation = """CASE WHEN min(score) < max(score) AND min(delivery_days) < max(delivery_days)
                     THEN covar_pop(score, delivery_days) / stddev_pop(score) / stddev_pop(delivery_days) END"""
    metrics = alias_columns(
        review_count="count(*)",
        average_days="avg(delivery_days)",
        late_share="avg(int(is_late))",
        correlation=correlation,
    )
    return (
        scored.rollup("review_score")
        .agg(*metrics)
        .selectExpr(
            "* EXCEPT (correlation)", "max(correlation) OVER () AS overall_correlation"
        )
        .where("review_score IS NOT NULL")
    )


def compute_daily_backlog(raw_orders: DataFrame) -> DataFrame:
    """Count orders placed, delivered and still open at the end of each day, including days with no activity.

    Each order expands to two events instead of one row per open day. The running sum covers one row per active day.
    """
    orders = filter_without_pushdown(
        deduplicate_and_cast(
            raw_orders, ORDERS, "order_status", PURCHASED_AT, SHIPPED_AT, DELIVERED
        ),
        f"{PURCHASED_AT} IS NOT NULL AND (order_status IN {CLOSED_STATUSES!r}) IS NOT TRUE",
    )
    events = [
        (day_of(PURCHASED_AT), "true"),
        (f"CASE WHEN {IS_DELIVERED} THEN {day_of(DELIVERED)} END", "false"),
    ]
    window_columns = alias_columns(
        open_orders="sum(placed - delivered) OVER (ORDER BY day)",
        quiet_until="coalesce(lead(day) OVER (ORDER BY day) - 1, day)",
    )
    daily_columns = alias_columns(
        calendar_day="date_add(day, quiet_days)",
        placed_orders="if(quiet_days = 0, placed, 0)",
        delivered_orders="if(quiet_days = 0, delivered, 0)",
    )
    return (
        unpivot_exprs(orders, ["day", "is_purchase"], events)
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *alias_columns(
                placed="count_if(is_purchase)", delivered="count_if(NOT is_purchase)"
            )
        )
        .select("*", *window_columns)
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, day))) AS quiet_days"
        )
        .select(*daily_columns, "open_orders")
    )
