"""Seller rankings by state and seller performance scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from tallyhouse.cleaning.tables import HAS_VALID_SCORE
from tallyhouse.functions.expressions import (
    alias_columns,
    ratio,
    sum_counts,
    total,
    sum_or_zero,
)
from tallyhouse.model import APPROVED_AT, ORDERS, SELLERS, SHIPPED_AT
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import (
    deduplicate_by_key,
    top_n_rows,
    deduplicate_and_cast,
)
from tallyhouse.sources.scratch import materialize


def get_top_sellers_by_state(
    items: DataFrame, raw_sellers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top sellers by GMV in each state, with their share of the state's GMV."""
    metrics = alias_columns(total_items="count(*)", gmv=sum_or_zero("price"))
    seller_sales = (
        items.where("seller_id IS NOT NULL").groupBy("seller_id").agg(*metrics)
    )
    locations = deduplicate_by_key(raw_sellers, SELLERS, "seller_city", "seller_state")
    sellers = materialize(seller_sales.join(locations, "seller_id", "left"), "sellers")
    state_totals = sellers.groupBy(*alias_columns(state="seller_state")).agg(
        *alias_columns(state_gmv=total("gmv"))
    )
    top_sellers = top_n_rows(
        sellers, [desc("gmv"), asc("seller_id")], top_n, per=["seller_state"]
    )
    return top_sellers.join(state_totals, expr("seller_state <=> state")).select(
        "seller_state",
        "row_no",
        "seller_id",
        "seller_city",
        "total_items",
        "gmv",
        "state_gmv",
        *alias_columns(state_share=ratio("gmv", "state_gmv")),
    )


def build_seller_scorecards(
    raw_orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate sales, items shipped after their deadline and order review scores by seller.

    Items are pre-aggregated by seller and order so that each review counts once per seller.
    """
    valid_shipped_at = (
        f"CASE WHEN {SHIPPED_AT} < {APPROVED_AT} THEN NULL ELSE {SHIPPED_AT} END"
    )
    events = [
        deduplicate_and_cast(raw_orders, ORDERS, APPROVED_AT, SHIPPED_AT).select(
            "order_id", *alias_columns(handover=valid_shipped_at)
        ),
        reviews.where(HAS_VALID_SCORE).select("order_id", "review_score"),
    ]
    order_metrics = alias_columns(
        handover="max(handover)",
        reviews="count(review_score)",
        points="sum(review_score)",
    )
    seller_order_metrics = alias_columns(
        items="count(*)",
        gmv="sum(price)",
        late_items="count_if(handover > shipping_limit_date)",
    )
    seller_metrics = alias_columns(
        total_items="sum(items)",
        order_count="count(order_id)",
        gmv=total("gmv"),
        late_items="sum(late_items)",
        review_count=sum_counts("reviews"),
        average_review_score=ratio("sum(points)", "sum(reviews)"),
    )
    return (
        join_dimension(
            items.where("seller_id IS NOT NULL"),
            union_all(events).groupBy("order_id").agg(*order_metrics),
            "order_id",
        )
        .groupBy("seller_id", "order_id", "reviews", "points")
        .agg(*seller_order_metrics)
        .groupBy("seller_id")
        .agg(*seller_metrics)
    )
