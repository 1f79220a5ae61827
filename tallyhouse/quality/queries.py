"""Entry points for running data quality checks on a directory of raw Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.tables import clean_tables, read_clean
from tallyhouse.model import PURCHASED_AT
from tallyhouse.operators.frames import union_all
from tallyhouse.quality import (
    builtin,
    investigation,
    monitoring,
    profile,
    report,
    spellings,
)
from tallyhouse.quality.catalog import evaluate_catalog
from tallyhouse.quality.engine import evaluate_rules
from tallyhouse.quality.rules import Rule
from tallyhouse.quality.wholesale import WHOLESALE_RULES, WHOLESALE_TABLES
from tallyhouse.sources.datasets import (
    LazyTables,
    read_later_export,
    read_staging,
    read_table,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import QUALITY, Warehouse

# Key columns at risk of skew from a single seller, product, order or buyer.
MONITORED_KEY_COLUMNS = {
    "order_items": ("seller_id", "product_id", "order_id"),
    "customers": ("customer_unique_id",),
}

# The column holding each row's creation time, by table.
EVENT_TIME_COLUMNS = {"orders": PURCHASED_AT, "order_reviews": "review_creation_date"}

# Categorical columns that marts and analyses group by.
LABEL_COLUMNS = {
    "orders": ("order_status",),
    "order_payments": ("payment_type",),
    "products": ("product_category_name",),
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
}


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the 42 monitored columns for nulls."""
    return _evaluate_dimension_rules(spark, data_dir, builtin.COMPLETENESS_RULES)


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for duplicate keys."""
    return _evaluate_dimension_rules(spark, data_dir, builtin.UNIQUENESS_RULES)


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key for orphan rows."""
    return _evaluate_dimension_rules(spark, data_dir, builtin.REFERENTIAL_RULES)


def dq_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for out-of-range amounts, counts, scores and measurements."""
    return _evaluate_dimension_rules(spark, data_dir, builtin.VALIDITY_RULES)


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that order milestone timestamps are in sequence."""
    return _evaluate_dimension_rules(spark, data_dir, builtin.CONSISTENCY_RULES)


def dq_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Markdown quality report and return its data lines."""
    results = materialize(
        evaluate_rules(spark, read_staging(spark, data_dir), builtin.BUILTIN_RULES),
        "rules",
    )
    report.write_report(
        results,
        builtin.BUILTIN_RULES,
        Warehouse.at(spark, output_dir).root / report.REPORT_FILE,
    )
    return report.build_report_lines(results)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rules by status per table, per quality dimension and overall."""
    return report.build_scorecard(
        evaluate_rules(spark, read_staging(spark, data_dir), builtin.BUILTIN_RULES)
    )


def dq_catalog_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the custom rules defined in the ``quality_rules`` table."""
    return evaluate_catalog(
        read_table(spark, data_dir, "quality_rules"), read_staging(spark, data_dir)
    )


def dq_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules from all five quality dimensions on the typed wholesale tables."""
    tables = LazyTables(
        WHOLESALE_TABLES, lambda name: read_table(spark, data_dir, name)
    )
    return evaluate_rules(spark, tables, WHOLESALE_RULES).select(
        "rule_id", "total_records", "failed_records", "status"
    )


def dq_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for values that cannot be parsed as their column's numeric or timestamp type."""
    return profile.type_conformance(read_staging(spark, data_dir))


def dq_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses, payment types, categories and locations that are variants of a more frequent spelling."""
    return spellings.find_spelling_variants(
        read_staging(spark, data_dir), LABEL_COLUMNS
    )


def dq_delivered_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders that have no valid delivery timestamp, with the reason."""
    return investigation.delivered_without_date(read_staging(spark, data_dir)["orders"])


def dq_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nullified milestones per purchase month to show when timestamp quality degraded."""
    return investigation.nullified_milestones_by_month(
        read_clean(spark, data_dir)["orders"]
    )


def dq_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the failure rates of the 69 rules between the raw export and the later export."""
    exports = read_staging(spark, data_dir), read_later_export(spark, data_dir)
    return monitoring.rule_drift(
        *(evaluate_rules(spark, export, builtin.BUILTIN_RULES) for export in exports)
    )


def dq_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find days in either export with unusually low or high order or review volume for that weekday.

    ``as_of`` is the last day that the later export should cover.
    """
    exports = {
        "raw": (read_staging(spark, data_dir), None),
        "later": (read_later_export(spark, data_dir), as_of),
    }
    return union_all(
        monitoring.detect_volume_anomalies(
            clean_tables(tables), EVENT_TIME_COLUMNS, end_date
        ).selectExpr(f"'{name}' AS export", "*")
        for name, (tables, end_date) in exports.items()
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, lengths and approximate distinct counts for every staging column."""
    return profile.profile_columns(read_staging(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller, product, order and buyer keys that account for a disproportionate share of rows."""
    return profile.find_frequent_keys(
        read_staging(spark, data_dir), MONITORED_KEY_COLUMNS
    )


def anomaly_investigation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all milestone and product anomaly findings to the warehouse and return the overlap summary."""
    findings = investigation.investigate(read_staging(spark, data_dir))
    return Warehouse.at(spark, output_dir).replace(QUALITY, findings)["anomaly_overlap"]


def inv_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status distribution of orders with milestone timestamp violations."""
    return investigation.violation_statuses(
        investigation.find_timestamp_violations(read_staging(spark, data_dir)["orders"])
    )


def inv_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three example orders for each type of milestone timestamp violation."""
    return investigation.violation_examples(
        investigation.find_timestamp_violations(read_staging(spark, data_dir)["orders"])
    )


def inv_affected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with missing or invalid measurements."""
    return investigation.find_invalid_products(
        read_staging(spark, data_dir)["products"]
    )


def inv_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of high-severity rules that fail on the same rows, suggesting a shared root cause."""
    return investigation.rule_overlap(
        read_staging(spark, data_dir), builtin.SEVERE_ROW_RULES
    )


def _evaluate_dimension_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    return evaluate_rules(spark, read_staging(spark, data_dir), rules).drop(
        "quality_dimension", "severity"
    )
