"""The nine sections of the business report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr

from tallyhouse.functions.calendar import month_label
from tallyhouse.functions.expressions import cast_money, alias_columns, total
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.reporting.pages import (
    cards,
    customer_detail,
    customer_types,
    executive_cards,
)
from tallyhouse.sources.datasets import LazyTables, Tables


@dataclass(frozen=True)
class Section:
    """A report section built from one mart. The ``control`` column is summed to verify a complete write."""

    title: str
    mart: str
    grain: str
    purpose: str
    lay_out: Callable[[DataFrame], DataFrame]
    control: str | None = None


def _sort_descending_by(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.orderBy(desc_nulls_first(column), df.columns[0])


def _label_and_sort_months(monthly_sales: DataFrame) -> DataFrame:
    labelled_df = monthly_sales.withColumn(
        "order_month", expr(month_label("order_month"))
    )
    return labelled_df.orderBy(asc_nulls_last("order_month"))


def _build_customer_section(customer_analysis: DataFrame) -> DataFrame:
    types_df = customer_types(customer_analysis).selectExpr("'type' AS line", "*")
    detail_df = customer_detail(customer_analysis).selectExpr("'customer' AS line", "*")
    # Two customer types and a bounded number of detail rows are small enough for a single output file.
    return (
        union_all([types_df, detail_df])
        .repartition(1)
        .sortWithinPartitions("row_no", "customer_type")
    )


MART_SECTIONS = (
    Section(
        title="Executive Summary",
        mart="v_order_kpis",
        grain="The whole business",
        purpose="Headline figures at a glance",
        lay_out=executive_cards,
    ),
    Section(
        title="Monthly Sales",
        mart="v_monthly_sales",
        grain="Month of purchase",
        purpose="How sales develop",
        lay_out=_label_and_sort_months,
        control="gmv",
    ),
    Section(
        title="Category Analysis",
        mart="v_category_sales",
        grain="Product category",
        purpose="What sells",
        lay_out=_sort_descending_by("gmv"),
        control="gmv",
    ),
    Section(
        title="Payment Analysis",
        mart="v_payment_analysis",
        grain="Payment method",
        purpose="How customers pay",
        lay_out=_sort_descending_by("total_payment_value"),
        control="total_payment_value",
    ),
    Section(
        title="Customer Analysis",
        mart="v_customer_analysis",
        grain="Person",
        purpose="Who buys, and who comes back",
        lay_out=_build_customer_section,
        control="total_gmv",
    ),
    Section(
        title="Review Analysis",
        mart="v_review_analysis",
        grain="Review score",
        purpose="How satisfied customers are",
        lay_out=_sort_descending_by("review_score"),
        control="review_count",
    ),
    Section(
        title="Order Status",
        mart="v_order_status",
        grain="Order status",
        purpose="How far orders have got",
        lay_out=_sort_descending_by("total_orders"),
        control="total_orders",
    ),
    Section(
        title="Data Quality",
        mart="v_data_quality_summary",
        grain="The whole load",
        purpose="How far the figures can be trusted",
        lay_out=cards,
    ),
)

# The final section documents the lineage of the other sections.
LINEAGE_TITLE = "Source Data"
SECTION_TITLES = (*(section.title for section in MART_SECTIONS), LINEAGE_TITLE)


def build_report_sections(spark: SparkSession, marts: Tables) -> Tables:
    """Return the lazily built sections keyed by title, in report order."""
    sections_by_title = {section.title: section for section in MART_SECTIONS}

    def build_section(title: str) -> DataFrame:
        if title == LINEAGE_TITLE:
            lineage = [
                (section.title, section.mart, section.grain, section.purpose)
                for section in MART_SECTIONS
            ]
            return literal_table(
                spark,
                lineage,
                "section STRING, source_mart STRING, grain STRING, purpose STRING",
            )
        return sections_by_title[title].lay_out(marts[sections_by_title[title].mart])

    return LazyTables(SECTION_TITLES, build_section)


def section_totals(spark: SparkSession, sections: Tables) -> DataFrame:
    """Return the row count and control total of each section."""
    control_columns = {section.title: section.control for section in MART_SECTIONS}
    numbered_titles = list(enumerate(SECTION_TITLES, start=1))
    section_dfs = []
    for section_no, title in numbered_titles:
        control_expr = cast_money(control_columns.get(title) or "NULL")
        columns = alias_columns(
            section_no=str(section_no),
            section=f"'{title}'",
            is_row="true",
            control=control_expr,
        )
        section_dfs.append(sections[title].select(*columns))
    return (
        union_all(
            [
                literal_table(spark, numbered_titles, "section_no INT, section STRING"),
                *section_dfs,
            ]
        )
        .groupBy("section_no", "section")
        .agg(*alias_columns(row_count="count(is_row)", control_total=total("control")))
    )
