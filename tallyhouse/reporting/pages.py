"""Datasets for the report's pages and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_first

from tallyhouse.functions.calendar import month_label, month_index
from tallyhouse.functions.expressions import (
    cast_money,
    alias_columns,
    percentage,
    ratio,
    total,
    sum_or_zero,
)
from tallyhouse.marts.persons import PERSON_KEY
from tallyhouse.operators.frames import unpivot_metrics
from tallyhouse.operators.picking import top_n_rows

# Executive page card label -> KPI column.
EXECUTIVE_CARDS = {
    "Total Orders": "total_orders",
    "Customers": "total_customers",
    "GMV": "gmv",
    "AOV": "aov",
    "Repeat Customers": "repeat_customers",
    "Items Sold": "total_items",
    "Freight": "total_freight",
    "Avg Review": "average_review_score",
}


def executive_cards(order_kpis: DataFrame) -> DataFrame:
    """Return the executive page's eight KPIs with their display labels."""
    return unpivot_metrics(order_kpis, EXECUTIVE_CARDS)


def cards(one_row: DataFrame) -> DataFrame:
    """Unpivot a single-row mart to ``metric`` and ``value``, using the column names as metric names."""
    return unpivot_metrics(one_row, {column: column for column in one_row.columns})


def monthly_trend(monthly_sales: DataFrame) -> DataFrame:
    """Compute cumulative GMV with month-over-month and year-over-year growth.

    The unpartitioned windows run over the monthly mart, which has one row per month at any data volume.
    """

    def build_growth_expr(lag_months: int) -> str:
        window_spec = f"ORDER BY month_no RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
        return percentage(
            f"gmv - max(gmv) OVER ({window_spec})", f"max(gmv) OVER ({window_spec})"
        )

    indexed_df = monthly_sales.where("order_month IS NOT NULL").select(
        "*", *alias_columns(month_no=month_index("order_month"))
    )
    return indexed_df.select(
        *alias_columns(
            month_label=month_label("order_month"),
            total_orders="total_orders",
            gmv="gmv",
            cumulative_gmv=cast_money("sum(coalesce(gmv, 0)) OVER (ORDER BY month_no)"),
            mom_growth_pct=build_growth_expr(1),
            yoy_growth_pct=build_growth_expr(12),
        )
    )


def top_categories(category_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by GMV. Nulls sort as the highest value, as elsewhere in the report."""
    sort_order = [desc_nulls_first("gmv"), asc("product_category")]
    return top_n_rows(
        category_sales.select("product_category", "gmv"), sort_order, limit
    )


def customer_types(customer_analysis: DataFrame) -> DataFrame:
    """Compare one-time and repeat customers. A null person key adds to GMV but not to the customer count."""
    aggregates = alias_columns(
        total_customers=f"count({PERSON_KEY})", total_gmv=sum_or_zero("total_gmv")
    )
    return customer_analysis.groupBy("customer_type").agg(*aggregates)


def customer_detail(customer_analysis: DataFrame, limit: int = 500) -> DataFrame:
    """Return the top rows of the customer mart by GMV, with null GMV (no priced items) first."""
    return top_n_rows(
        customer_analysis,
        [desc_nulls_first("total_gmv"), asc_nulls_last(PERSON_KEY)],
        limit,
    )


def top_customers(customer_analysis: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top known customers by lifetime GMV, with each one's share of all known customers' GMV."""
    customers_df = customer_analysis.select(
        PERSON_KEY, "total_orders", "total_gmv", "customer_type"
    ).dropna()
    top_df = top_n_rows(customers_df, [desc("total_gmv"), asc(PERSON_KEY)], limit)
    with_total_df = top_df.withColumn(
        "all_gmv", customers_df.selectExpr("sum(total_gmv)").scalar()
    )
    return with_total_df.select(
        *top_df.columns, *alias_columns(gmv_share=ratio("total_gmv", "all_gmv"))
    )


def order_frequency(persons: DataFrame) -> DataFrame:
    """Count known customers by ``total_orders``."""
    return (
        persons.where(f"{PERSON_KEY} IS NOT NULL")
        .groupBy("total_orders")
        .agg(*alias_columns(customer_count="count(*)"))
    )


def gmv_histogram(customer_analysis: DataFrame, width: int = 100) -> DataFrame:
    """Bucket known customers by lifetime GMV, using half-open intervals between multiples of ``width``."""
    if width <= 0:
        raise ValueError("the bucket width must be positive")
    start_expr = f"total_gmv - pmod(total_gmv, {width})"
    return (
        customer_analysis.where(f"{PERSON_KEY} IS NOT NULL")
        .groupBy(
            *alias_columns(
                bucket_start=cast_money(start_expr),
                bucket_end=cast_money(f"{start_expr} + {width}"),
            )
        )
        .agg(*alias_columns(customer_count="count(*)", total_gmv=total("total_gmv")))
    )
