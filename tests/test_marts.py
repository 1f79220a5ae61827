"""Marts avoid double counting, and reconciliation checks detect it when dirty keys cause it."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tallyhouse.cleaning.tables import clean_tables
from tallyhouse.marts import core
from tallyhouse.marts.core import build_marts_from_staging
from tallyhouse.marts.facts import build_order_facts
from tallyhouse.model import ORDERS, PURCHASED_AT
from tallyhouse.operators.frames import literal_table
from tallyhouse.plans.stages import build_clean_layer, publish_stored_marts
from tallyhouse.reconciliation import queries
from tallyhouse.reconciliation.exports import diff_exports
from tallyhouse.reconciliation.gates import (
    GateError,
    baseline_checks,
    build_baseline_table,
)
from tallyhouse.reconciliation.layers import volumes
from tallyhouse.reporting.pages import customer_detail, monthly_trend, top_customers
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN, QUALITY
from tests.compare import collect_sorted_rows
from tests.support import make_raw_table, make_staging_tables


@pytest.fixture
def staging(spark):
    """One order with three items, two payments and two reviews, and one order with no child records."""
    return make_staging_tables(
        spark,
        customers=[
            {"customer_id": f"c{i}", "customer_unique_id": f"person{i}"} for i in (1, 2)
        ],
        orders=[
            {
                "order_id": "full",
                "customer_id": "c1",
                PURCHASED_AT: "2024-03-31 23:59:59",
            },
            {"order_id": "bare", "customer_id": "c2"},
        ],
        order_items=[
            {"order_id": "full", "price": "10", "freight_value": freight}
            for freight in ("1", "2", None)
        ],
        order_payments=[
            {"order_id": "full", "payment_installments": "1", "payment_value": "16.5"}
        ]
        * 2,
        order_reviews=[{"order_id": "full", "review_score": score} for score in "45"],
    )


def test_payments_and_reviews_do_not_fan_out_items(staging):
    assert collect_sorted_rows(build_marts_from_staging(staging)["v_order_kpis"]) == [
        (2, 2, 30, 3, 33, 15.0, 3, 0, 4.5)
    ]
    assert collect_sorted_rows(
        build_order_facts(staging).drop(
            "customer_unique_id", "order_status", PURCHASED_AT
        )
    ) == [
        ("bare", 0, None, None, 0, None, 0, None),
        ("full", 3, 30, 3, 2, 33, 2, 4.5),
    ]


def test_rows_with_unknown_month_or_category_are_kept(staging):
    marts = build_marts_from_staging(staging)
    assert collect_sorted_rows(marts["v_monthly_sales"]) == [
        (datetime(2024, 3, 1), 1, 30, 3, 33, 30.0),
        (None, 1, *[None] * 4),
    ]
    assert collect_sorted_rows(marts["v_category_sales"]) == [
        ("Unknown", 3, 30, 3, 23, 1)
    ]


def test_null_gmv_sorts_first_in_detail_and_is_excluded_from_top_customers(staging):
    customers = build_marts_from_staging(staging)["v_customer_analysis"]
    assert collect_sorted_rows(
        customer_detail(customers).select("row_no", "total_gmv")
    ) == [(1, None), (2, 30)]
    assert collect_sorted_rows(
        top_customers(customers).select("row_no", "total_gmv", "gmv_share")
    ) == [(1, 30, 1.0)]


def test_many_to_many_hot_keys_do_not_cause_join_explosion(spark):
    """A naive join of these tables would produce ten billion rows."""
    ids_df = spark.range(100_000).selectExpr("string(id) AS id")
    skewed = {
        "customers": ids_df.selectExpr(
            "'hot' AS customer_id", "id AS customer_unique_id"
        ),
        "orders": ids_df.selectExpr("id AS order_id", "'hot' AS customer_id"),
        "order_items": ids_df.selectExpr(
            "id AS order_id", "'hot' AS product_id", "'2' AS price"
        ),
        "products": ids_df.selectExpr(
            "'hot' AS product_id", "id AS product_category_name"
        ),
    }
    empty = make_staging_tables(spark)
    marts = build_marts_from_staging(
        {
            name: empty[name].unionByName(df, allowMissingColumns=True)
            for name, df in skewed.items()
        }
    )
    expected = [(100_000, 200_000, 100_000)]
    assert (
        collect_sorted_rows(
            marts["v_customer_analysis"].groupBy("total_orders", "total_gmv").count()
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            marts["v_category_sales"].groupBy("order_count", "gmv").count()
        )
        == expected
    )


def test_growth_compares_calendar_months_not_adjacent_rows(spark):
    rows = [
        (datetime(2023, 1, 1), 1, 100),
        (datetime(2023, 12, 1), 1, 50),
        (datetime(2024, 1, 1), 1, 150),
    ]
    trend_df = monthly_trend(
        literal_table(
            spark, rows, "order_month TIMESTAMP_NTZ, total_orders BIGINT, gmv BIGINT"
        )
    )
    assert collect_sorted_rows(trend_df.drop("total_orders", "gmv")) == [
        ("2023-01", 100, None, None),
        ("2023-12", 150, None, None),
        ("2024-01", 300, 200.0, 50.0),
    ]


@pytest.mark.parametrize("data_set", ["awkward_dir", "empty_dir"])
def test_volumes_recorded_during_cleaning_match_rescan(
    spark, warehouse, request, data_set
):
    staging = read_staging(spark, request.getfixturevalue(data_set))
    build_clean_layer(staging, warehouse)
    recorded = warehouse.table(QUALITY, "volumes").read()
    rescanned = volumes(staging, warehouse.read(CLEAN))
    assert recorded.dtypes == rescanned.dtypes and collect_sorted_rows(
        recorded
    ) == collect_sorted_rows(rescanned)


def test_volumes_detect_amounts_missing_from_clean_tables(staging):
    clean = dict(clean_tables(staging))
    clean["order_items"] = clean["order_items"].where("freight_value IS NOT NULL")
    matches = dict(volumes(staging, clean).select("measure", "is_match").collect())
    assert matches == {"price": False, "freight_value": True, "payment_value": True}


def test_differences_by_cause_sum_to_gate_differences(spark, awkward_dir):
    totals_by_check = Counter()
    for cause in queries.gate_difference_causes(spark, awkward_dir).collect():
        totals_by_check[cause.check_name] += cause.difference
    checks = queries.gate_cross_grain(spark, awkward_dir).where("is_blocking").collect()
    assert dict(totals_by_check) == {
        check.check_name: check.difference for check in checks
    }


def test_enforced_gate_reports_all_failed_blocking_checks(spark, sample_dir):
    with pytest.raises(GateError) as exc_info:
        queries.gate_cross_grain(spark, sample_dir, enforce=True)
    failed_checks = (
        queries.gate_cross_grain(spark, sample_dir)
        .where("is_blocking AND NOT passed")
        .collect()
    )
    assert exc_info.value.failed_checks == tuple(
        sorted(check.check_name for check in failed_checks)
    )


def test_baseline_tolerance_is_under_one_cent(spark):
    actual = [
        ("GMV", 13591643.71),
        ("Average Review Score", 4.0864),
        ("Freight", None),
        ("Orders", 6.0),
    ]
    expected = {
        "GMV": 13591643.70,
        "Average Review Score": 4.09,
        "Freight": 0,
        "Orders": 5,
    }
    metrics = literal_table(spark, actual, "metric STRING, value DOUBLE")
    statuses = dict(
        baseline_checks(metrics, build_baseline_table(spark, expected))
        .select("metric", "status")
        .collect()
    )
    assert statuses == {
        "GMV": "FAIL",
        "Average Review Score": "PASS",
        "Freight": "PASS",
        "Orders": "FAIL",
    }


def test_unknown_baseline_metric_raises(spark):
    with pytest.raises(ValueError, match="gmv"):
        build_baseline_table(spark, {"gmv": 1})


def test_diff_exports_classifies_changes(spark):
    before = [
        {"order_id": name, "order_status": "shipped"}
        for name in ("same", "same", "gone", "moved", None)
    ]
    after = [before[0], {"order_id": "moved", "customer_id": "c"}, {"order_id": "new"}]
    diff_df = diff_exports(
        make_raw_table(spark, "orders", *before),
        make_raw_table(spark, "orders", *after),
        ORDERS,
    )
    assert collect_sorted_rows(diff_df) == [
        ("added", None, 1),
        ("changed", "customer_id, order_status", 1),
        ("removed", None, 1),
        ("unchanged", None, 1),
    ]


def test_publishing_joins_customers_to_orders_once(spark, warehouse, monkeypatch):
    customer_rows = [
        ("c1", "twice"),
        ("c2", "twice"),
        ("c2", "once"),
        ("c3", None),
        ("c4", "no id"),
        ("c5", "never"),
    ]
    order_rows = [
        ("o1", "c1"),
        ("o2", "c2"),
        ("o2", "c2"),
        ("o3", "c3"),
        ("o4", "c3"),
        (None, "c4"),
        ("o5", None),
    ]
    staging = make_staging_tables(
        spark,
        customers=[
            {"customer_id": customer, "customer_unique_id": unique_id}
            for customer, unique_id in customer_rows
        ],
        orders=[
            {"order_id": order, "customer_id": customer}
            for order, customer in order_rows
        ],
    )
    expected = build_marts_from_staging(staging)["v_order_kpis"].first()
    assert (expected.total_customers, expected.repeat_customers) == (3, 1)

    monkeypatch.setattr(
        core,
        "person_counts",
        lambda *_: pytest.fail("customers and orders are joined again"),
    )
    build_clean_layer(staging, warehouse)
    publish_stored_marts(warehouse)
    assert warehouse.read(ANALYTICS)["v_order_kpis"].collect() == [expected]
