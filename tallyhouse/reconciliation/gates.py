"""Quality gates that can block a refresh. Each gate evaluates all its checks before passing or failing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cast_money, alias_columns
from tallyhouse.operators.frames import (
    literal_table,
    unpivot_metrics,
    cross_join_aggregates,
    unpivot_exprs,
    union_all,
)
from tallyhouse.reconciliation.layers import roll_up_marts
from tallyhouse.sources.datasets import Tables

# Check name -> (expected column, actual column, tolerance, is_blocking).
CROSS_GRAIN_CHECKS = {
    "Category GMV": ("gmv", "category_gmv", "0.10", True),
    "Monthly GMV": ("gmv", "monthly_gmv", "0.10", True),
    "Monthly Orders": ("total_orders", "monthly_orders", "0.00", True),
    "Payment Total": ("paid", "paid_by_type", "0.10", False),
    "Customer Orders": ("total_orders", "customer_orders", "0.00", False),
}
BLOCKING_FAILURE_CONDITION = "is_blocking AND NOT passed"

# The 14 headline metrics, grouped by source mart.
HEADLINE_METRICS = {
    "v_order_kpis": {
        "Orders": "total_orders",
        "Customers": "total_customers",
        "Repeat customers": "repeat_customers",
        "GMV": "gmv",
        "Freight": "total_freight",
        "Merchandise + Freight": "merchandise_plus_freight",
        "Items sold": "total_items",
        "Average Review Score": "average_review_score",
    },
    "v_payment_analysis": {"Payment Value": "sum(total_payment_value)"},
    "v_data_quality_summary": {
        "Timestamp anomalies": "orders_with_timestamp_anomalies",
        "Missing product categories": "products_with_missing_category",
        "Invalid payment records": "invalid_payment_records",
        "Invalid product records": "invalid_product_records",
        "Total invalid records": "total_invalid_records",
    },
}
METRIC_NAMES = tuple(name for metrics in HEADLINE_METRICS.values() for name in metrics)

# Approved metric values for the original marketplace export. Any other dataset needs its own baseline.
ORIGINAL_BASELINE = {
    "Orders": 99441,
    "Customers": 96096,
    "Repeat customers": 2997,
    "GMV": 13591643.70,
    "Freight": 2251909.54,
    "Merchandise + Freight": 15843553.24,
    "Items sold": 112650,
    "Average Review Score": 4.09,
    "Payment Value": 16008683.49,
    "Timestamp anomalies": 1382,
    "Missing product categories": 610,
    "Invalid payment records": 2,
    "Invalid product records": 6,
    "Total invalid records": 8,
}

# The absolute difference from the baseline must be strictly less than this, so counts must match exactly.
BASELINE_TOLERANCE = "0.01"


class GateError(RuntimeError):
    """Raised when an enforced quality gate fails."""

    def __init__(self, gate_name: str, failed_checks: Sequence[str]) -> None:
        super().__init__(f"{gate_name} gate failed: {', '.join(failed_checks)}")
        self.failed_checks = tuple(failed_checks)


@dataclass(frozen=True)
class Checks:
    """Check results and their SQL failure condition. Each row is one check, with its name in the first column."""

    rows: DataFrame
    failed_when: str = "false"

    @cached_property
    def failed(self) -> tuple[str, ...]:
        """Names of the failed checks. Safe to collect because the number of checks is independent of the data."""
        return tuple(
            sorted(check[0] for check in self.rows.where(self.failed_when).collect())
        )

    def enforce(self, gate_name: str) -> None:
        """Raise a ``GateError`` listing all failed checks, if there are any."""
        if self.failed:
            raise GateError(gate_name, self.failed)


def cross_grain_checks(marts: Tables, payments: DataFrame) -> DataFrame:
    """Reconcile totals from marts of different grains against the headline metrics and clean payments."""
    totals = cross_join_aggregates(
        marts["v_order_kpis"].select("gmv", "total_orders"),
        payments.select(*alias_columns(paid="sum(payment_value)")),
        marts["v_customer_analysis"].select(
            *alias_columns(customer_orders="sum(total_orders)")
        ),
        *roll_up_marts(marts),
    )
    checks = [
        (
            f"'{name}'",
            cast_money(f"coalesce({expected}, 0)"),
            cast_money(f"coalesce({actual}, 0)"),
            tolerance,
            str(is_blocking),
        )
        for name, (
            expected,
            actual,
            tolerance,
            is_blocking,
        ) in CROSS_GRAIN_CHECKS.items()
    ]
    return unpivot_exprs(
        totals, ["check_name", "expected", "actual", "tolerance", "is_blocking"], checks
    ).select(
        "check_name",
        "expected",
        "actual",
        *alias_columns(
            difference=cast_money("actual - expected"),
            passed="abs(actual - expected) <= tolerance",
        ),
        "is_blocking",
    )


def headline_metrics(marts: Tables) -> DataFrame:
    """Return the headline metrics as rows of ``metric`` and ``value``."""
    return union_all(
        unpivot_metrics(marts[mart], metrics)
        for mart, metrics in HEADLINE_METRICS.items()
    )


def build_baseline_table(
    spark: SparkSession, expected: Mapping[str, float]
) -> DataFrame:
    """Build a DataFrame of approved values with the same schema as ``headline_metrics``."""
    if unknown_metrics := sorted(set(expected) - set(METRIC_NAMES)):
        raise ValueError(f"not headline metrics: {', '.join(unknown_metrics)}")
    rows = [(name, float(value)) for name, value in expected.items()]
    return literal_table(spark, rows, "metric STRING, value DOUBLE")


def baseline_checks(metrics: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare each baseline metric with its actual value, treating null as 0.

    Values are compared as decimals so that a difference of exactly one cent always fails.
    """
    expected = baseline.select("metric", *alias_columns(expected="coalesce(value, 0)"))
    actual = metrics.select("metric", *alias_columns(actual="coalesce(value, 0)"))
    difference_expr = (
        "abs(CAST(actual AS DECIMAL(37, 12)) - CAST(expected AS DECIMAL(37, 12)))"
    )
    status_expr = f"if({difference_expr} < {BASELINE_TOLERANCE}, 'PASS', 'FAIL')"
    return expected.join(actual, "metric").select(
        "*", *alias_columns(status=status_expr)
    )
