"""Tests for data quality rule evaluation, reporting and monitoring."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tallyhouse.model import (
    APPROVED_AT,
    DELIVERED,
    PURCHASED_AT,
    SHIPPED_AT,
    ColumnKind,
)
from tallyhouse.operators.frames import literal_table
from tallyhouse.plans import stages
from tallyhouse.quality.builtin import (
    BUILTIN_RULES,
    CONSISTENCY_RULES,
    SEVERE_ROW_RULES,
)
from tallyhouse.quality.engine import evaluate_rules, find_failing_rows
from tallyhouse.quality.monitoring import rule_drift, detect_volume_anomalies
from tallyhouse.quality.queries import dq_rule_drift
from tallyhouse.quality.report import REPORT_FILE, build_report_lines
from tallyhouse.quality.rules import (
    QualityDimension,
    Severity,
    foreign_key,
    not_null,
    unique,
    valid,
)
from tallyhouse.quality.spellings import find_spelling_variants
from tallyhouse.sources.warehouse import QUALITY
from tests.compare import later_export_sql, collect_sorted_rows, get_expected_rows
from tests.support import make_staging_tables


def get_rule_results(spark, tables, *rules):
    results = {
        row.rule_id: row for row in evaluate_rules(spark, tables, rules).collect()
    }
    assert len(results) == len(rules)
    return [
        (row.total_records, row.failed_records, row.status)
        for row in (results[rule.rule_id] for rule in rules)
    ]


def make_single_column_df(spark, *values, schema="value STRING"):
    return literal_table(spark, [[value] for value in values], schema)


def test_builtin_rule_counts():
    assert [
        count for _, count in Counter(rule.dimension for rule in BUILTIN_RULES).items()
    ] == [42, 8, 6, 10, 3]
    assert len({rule.rule_id for rule in BUILTIN_RULES}) == 69
    assert len(SEVERE_ROW_RULES) == 55


def test_not_null_counts_only_nulls_and_severity_sets_status(spark):
    tables = {"t": make_single_column_df(spark, None, "", " ", "NA")}
    warning_rule = replace(not_null("t", "value", Severity.LOW), rule_id="lenient")
    assert get_rule_results(spark, tables, not_null("t", "value"), warning_rule) == [
        (4, 1, "FAIL"),
        (4, 1, "WARN"),
    ]


def test_uniqueness_counts_duplicate_keys_and_treats_nulls_as_equal(spark):
    tables = {"t": make_single_column_df(spark, "a", "a", "a", "A", "a ", None, None)}
    assert get_rule_results(spark, tables, unique("t", "value")) == [(7, 2, "FAIL")]


def test_null_foreign_key_is_orphan_even_if_parent_has_null_key(spark):
    tables = {
        "child": make_single_column_df(spark, "a", "a", "b", None),
        "parent": make_single_column_df(spark, "a", "a", None),
    }
    assert get_rule_results(spark, tables, foreign_key("child", "value", "parent")) == [
        (4, 2, "FAIL")
    ]


def test_unparseable_values_are_counted_but_do_not_fail_range_check(spark):
    rule = valid("t", "value", "{value} < 0", read_as=ColumnKind.NUMBER)
    assert get_rule_results(
        spark, {"t": make_single_column_df(spark, "-1", "-0.004", "-1,50", None)}, rule
    ) == [(3, 1, "FAIL")]


def test_order_timestamps_are_compared_only_when_all_four_are_present(spark):
    order = {
        PURCHASED_AT: "2024-01-02",
        APPROVED_AT: "2024-01-01",
        SHIPPED_AT: "2024-01-01",
        DELIVERED: "2024-01-09",
    }
    staging = make_staging_tables(spark, orders=[order, order | {DELIVERED: None}])
    assert get_rule_results(spark, staging, *CONSISTENCY_RULES) == [
        (2, 1, "FAIL"),
        (2, 0, "PASS"),
        (2, 0, "PASS"),
    ]


def test_single_run_handles_mixed_key_types_and_special_column_names(spark):
    tables = {
        "texts": make_single_column_df(spark, "1", "01", "x"),
        "wide": make_single_column_df(spark, 1, 1, 2, schema="`the key` BIGINT"),
        "narrow": make_single_column_df(spark, 1, 3, schema="`a.b` INT"),
    }
    rules = (
        unique("texts", "value"),
        unique("wide", "the key"),
        foreign_key("narrow", "a.b", "wide", "the key"),
    )
    expected = [(3, 0, "PASS"), (3, 1, "FAIL"), (2, 1, "FAIL"), (2, 0, "PASS")]
    assert (
        get_rule_results(spark, tables, *rules, not_null("narrow", "a.b")) == expected
    )


def test_empty_rule_set_returns_no_results(spark):
    assert get_rule_results(spark, {}) == []


def test_find_failing_rows_rejects_uniqueness_rules(spark):
    with pytest.raises(ValueError, match="does not single out rows"):
        find_failing_rows(
            {"t": make_single_column_df(spark)}, "t", [unique("t", "value")]
        )


def test_report_percentages_round_half_to_even(spark):
    tables = {
        "t": spark.range(800).selectExpr(
            "nullif(id, 0) AS one", "if(id < 3, NULL, id) AS three"
        )
    }
    lines = dict(
        build_report_lines(
            evaluate_rules(
                spark, tables, [not_null("t", "one"), not_null("t", "three")]
            )
        ).collect()
    )
    assert (
        lines["COMP-t-one"]
        == "| COMP-t-one | t | one | COMPLETENESS | 800 | 1 | 0.12% | FAIL |"
    )
    assert "| 0.38% |" in lines["COMP-t-three"]
    assert lines["WARN"] == "- WARN: 0"


def test_validation_overwrites_previous_results_and_report(spark, warehouse):
    stages.validate(
        make_staging_tables(spark, sellers=[{}]),
        warehouse,
        [not_null("sellers", "seller_id")],
    )
    assert (
        stages.validate(
            make_staging_tables(spark), warehouse, BUILTIN_RULES[::-1]
        ).failed
        == ()
    )

    stored_results = (
        warehouse.table(QUALITY, stages.RULE_RESULTS_TABLE).read().collect()
    )
    assert len(stored_results) == len({row.result_id for row in stored_results}) == 69
    assert all(row.detected_at for row in stored_results)
    drift_df = warehouse.table(QUALITY, stages.RULE_DRIFT_TABLE).read()
    assert collect_sorted_rows(drift_df.select("rule_id", "trend")) == [
        ("COMP-sellers-seller_id", "fixed")
    ]
    report_lines = (warehouse.root / REPORT_FILE).read_text().splitlines()
    assert report_lines[0] == "# Data Quality Report" and "- PASS: 69" in report_lines
    assert list(
        dict.fromkeys(line.split(" | ")[3] for line in report_lines[-69:])
    ) == list(QualityDimension)


def test_variants_map_to_most_frequent_spelling(spark):
    canonical = "s\u00e3o luz"
    decomposed = "sa\u0303o luz"
    tables = {
        "t": make_single_column_df(
            spark,
            canonical,
            canonical,
            canonical,
            decomposed,
            " S\u00c3O LUZ",
            "sao luz",
            None,
        )
    }
    variants_df = find_spelling_variants(tables, {"t": ["value"]}).drop(
        "table_name", "column_name"
    )
    assert collect_sorted_rows(variants_df) == [
        (" S\u00c3O LUZ", 1, canonical, 3),
        (decomposed, 1, canonical, 3),
    ]


def test_drift_distinguishes_significant_changes_from_noise(spark):
    null_counts = {
        "stable": (90, 99),
        "worse": (90, 200),
        "better": (200, 90),
        "newly_failing": (0, 1),
        "fixed": (1, 0),
    }
    rules = [not_null("t", column) for column in null_counts]

    def evaluate_load(load_index):
        exprs = [
            f"if(id < {counts[load_index]}, NULL, id) AS {column}"
            for column, counts in null_counts.items()
        ]
        return evaluate_rules(
            spark, {"t": spark.range(1_000).selectExpr(*exprs)}, rules
        )

    trends = dict(
        rule_drift(evaluate_load(0), evaluate_load(1))
        .select("rule_id", "trend")
        .collect()
    )
    assert trends == {f"COMP-t-{trend}": trend for trend in null_counts}


def test_drift_compares_every_rule_across_exports(spark, sample_dir):
    before, after = (
        {
            row[0]: row[6]
            for row in get_expected_rows("quality_validation", sample_dir, overrides)
        }
        for overrides in ({}, later_export_sql())
    )
    drift = {
        row.rule_id: (row.failed_before, row.failed_after)
        for row in dq_rule_drift(spark, sample_dir).collect()
    }
    assert drift == {
        rule.rule_id: (before[rule.rule_id], after[rule.rule_id])
        for rule in BUILTIN_RULES
    }


def test_detects_volume_surges_and_missing_last_day_in_noisy_series(spark):
    rng = random.Random(0)
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(700)]
    surge_days = set(rng.sample(days[:-1], 40))
    counts = [
        (day, round(rng.gauss(2_000, 100)) * (1 + (day in surge_days)))
        for day in days[:-1]
    ]
    df = literal_table(spark, counts, "day DATE, n INT").selectExpr(
        "day", "explode(sequence(1, n))"
    )
    anomalies_df = detect_volume_anomalies(
        {"t": df}, {"t": "day"}, as_of=days[-1]
    ).select("calendar_day", "finding")
    assert dict(anomalies_df.collect()) == dict.fromkeys(surge_days, "surge") | {
        days[-1]: "gap"
    }


def test_detects_volume_gap_and_surge_but_ignores_weekly_seasonality(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(100)]
    counts = {day: 20 if day.weekday() >= 5 else 100 for day in days} | {
        days[56]: 0,
        days[64]: 200,
    }
    df = make_single_column_df(
        spark,
        None,
        *(day for day, count in counts.items() for _ in range(count)),
        schema="day DATE",
    )
    assert collect_sorted_rows(detect_volume_anomalies({"t": df}, {"t": "day"})) == [
        ("t", days[56], 0, 100, "gap"),
        ("t", days[64], 200, 100, "surge"),
    ]
