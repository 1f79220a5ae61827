"""Tests for which data the cleaning stage retains, sets to null and quarantines."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from tallyhouse.cleaning.cascade import cascade
from tallyhouse.cleaning.duplicates import (
    deduplicate_with_counts,
    split_duplicate_candidates,
    build_duplicate_records,
)
from tallyhouse.cleaning.quarantine import (
    find_invalid_payments,
    find_invalid_products,
    restore_staging_rows,
)
from tallyhouse.cleaning.tables import PREDECESSORS, clean_table, validity_flag
from tallyhouse.model import (
    CUSTOMERS,
    MEASUREMENT_COLUMNS,
    MILESTONE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
)
from tallyhouse.operators import sieves
from tallyhouse.quality.builtin import BUILTIN_RULES
from tallyhouse.quality.engine import evaluate_rules
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.support import make_raw_table, make_staging_tables


def cleaned_milestones(spark, *days):
    """Clean an order with four milestones on the given days of a month; return its validity flags and cleaned days."""
    order = {
        milestone: day and str(datetime(2024, 1, day))
        for milestone, day in zip(MILESTONE_COLUMNS, days, strict=True)
    }
    row = clean_table(make_raw_table(spark, "orders", order), "orders").first()
    return [row[validity_flag(name)] for name in PREDECESSORS], [
        row[name] and row[name].day for name in MILESTONE_COLUMNS
    ]


def test_milestone_is_validated_against_original_value_of_nulled_predecessor(spark):
    assert cleaned_milestones(spark, 9, 5, 3, 4) == (
        [False, False, True],
        [9, None, None, 4],
    )


def test_milestone_with_equal_or_null_predecessor_is_valid(spark):
    assert cleaned_milestones(spark, 9, 9, None, 1) == (
        [True, None, True],
        [9, 9, None, 1],
    )


def test_measurements_are_nulled_only_when_weight_is_invalid(spark):
    measurements = {
        "weightless": ["0", None, "2", "3"],
        "flat": ["5", None, "0", "3"],
        "fine": ["5", "-1", "2", "3"],
    }
    rows = (
        {"product_id": name, **dict(zip(MEASUREMENT_COLUMNS, values, strict=True))}
        for name, values in measurements.items()
    )
    raw_df = make_raw_table(spark, "products", *rows)
    assert collect_sorted_rows(
        clean_table(raw_df, "products").select("product_id", *MEASUREMENT_COLUMNS)
    ) == [
        ("fine", 5, -1, 2, 3),
        ("flat", 5, None, 0, 3),
        ("weightless", None, None, None, None),
    ]
    assert collect_sorted_rows(
        find_invalid_products(raw_df).select("record_identifier", "rule_id")
    ) == [
        ("flat", "COMP-products-dims"),
        ("weightless", "DOM-products-weight"),
    ]


def test_payment_with_null_or_unparseable_installments_is_dropped_without_quarantine(
    spark,
):
    payments = [
        {
            "order_id": "o",
            "payment_sequential": sequence,
            "payment_installments": installments,
            "payment_value": "9.5",
        }
        for sequence, installments in [
            ("1", "1"),
            ("02", "0"),
            (None, "-1"),
            ("4", None),
            ("5", "two"),
        ]
    ]
    raw_df = make_raw_table(spark, "order_payments", *payments)
    assert collect_sorted_rows(clean_table(raw_df, "order_payments")) == [
        ("o", 1, None, 1, Decimal("9.50"))
    ]
    assert collect_sorted_rows(
        find_invalid_payments(raw_df).select("record_identifier")
    ) == [("o-02",), (None,)]


def test_composite_keys_that_collide_when_concatenated_are_not_duplicates(spark):
    keys = [
        ("a-", "b"),
        ("a", "-b"),
        ("a#1/", "b"),
        ("", None),
        (None, ""),
        ("#", None),
        (None, None),
    ]
    raw_df = make_raw_table(
        spark,
        "order_items",
        *[dict(zip(ORDER_ITEMS.key, key, strict=True)) for key in keys] * 2,
    )
    duplicates_df = build_duplicate_records(
        {"order_items": raw_df},
        {"order_items": deduplicate_with_counts(raw_df, ORDER_ITEMS)},
    )
    assert collect_sorted_rows(duplicates_df.select("copy_no", "is_exact_copy")) == [
        (2, True)
    ] * len(keys)


def test_cascade_is_lossless_and_idempotent(spark, data_root):
    staging = read_staging(spark, str(data_root / "sf0.001"))
    result = cascade(spark, staging)
    removed_df = materialize(result.removed, "test")
    for name, spec in TABLES.items():
        combined_df = result.kept[name].unionByName(
            restore_staging_rows(removed_df, spec)
        )
        assert Counter(combined_df.collect()) == Counter(staging[name].collect())
    assert {row.reason for row in removed_df.collect()} == {
        "invalid",
        "duplicate",
        "orphan",
    }
    assert (
        evaluate_rules(spark, result.kept, BUILTIN_RULES)
        .where("status = 'FAIL'")
        .collect()
        == []
    )
    assert cascade(spark, result.kept).removed.collect() == []


def test_saturated_duplicate_filter_only_adds_false_positives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "MAX_WORDS", 1)
    raw_df = make_raw_table(
        spark, "customers", *({"customer_id": str(n % 200)} for n in range(220)), {}, {}
    )
    unique_rows, candidate_rows = (
        df.collect() for df in split_duplicate_candidates(raw_df, CUSTOMERS)
    )
    assert Counter(unique_rows + candidate_rows) == Counter(raw_df.collect())
    assert (
        len(candidate_rows) > 42
        and unique_rows
        and all(int(row.customer_id) >= 20 for row in unique_rows)
    )


def test_cascade_reports_removed_rows_without_rescanning_staging(spark):
    valid, other = (dict.fromkeys(CUSTOMERS.columns, name) for name in ("c1", "c2"))
    customers = [
        valid,
        valid,
        valid | {"customer_city": None},
        other | {"customer_state": None},
        {},
        {},
    ]
    orders = [
        dict.fromkeys(ORDERS.columns, f"o{n}") | {"customer_id": f"c{n}"}
        for n in (1, 2)
    ]
    staging = dict(
        make_staging_tables(
            spark,
            customers=customers,
            orders=[*orders, orders[0] | {"customer_id": None}],
        )
    )
    materialized = {
        name: materialize(staging[name], "test") for name in ("customers", "orders")
    }

    result = cascade(spark, staging | materialized)
    removed_rows = result.removed.selectExpr(
        "record_identifier", "reason", "rule_ids[0]"
    ).collect()
    assert Counter(map(tuple, removed_rows)) == {
        ("c1", "duplicate", "UNIQ-customers"): 1,
        ("c1", "invalid", "COMP-customers-customer_city"): 1,
        ("c2", "invalid", "COMP-customers-customer_state"): 1,
        (None, "invalid", "COMP-customers-customer_id"): 2,
        ("o1", "invalid", "COMP-orders-customer_id"): 1,
        ("o2", "orphan", "REF-orders-customers"): 1,
    }
    assert [
        row.asDict() for name in materialized for row in result.kept[name].collect()
    ] == [valid, orders[0]]
    assert all(
        set(result.removed.inputFiles()).isdisjoint(df.inputFiles())
        for df in materialized.values()
    )
