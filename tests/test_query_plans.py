"""Tests for the physical plan properties that determine how jobs perform at scale."""

from __future__ import annotations

import re

import pytest

from tallyhouse.analysis.delivery import deliveries
from tallyhouse.cleaning.quarantine import invalid_records
from tallyhouse.cleaning.tables import clean_tables
from tallyhouse.marts.core import MARTS, build_marts_from_staging
from tallyhouse.quality.builtin import BUILTIN_RULES
from tallyhouse.quality.engine import evaluate_rules
from tallyhouse.quality.investigation import investigate
from tallyhouse.registry import discover_queries
from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.scratch import materialize_bucketed
from tallyhouse.streaming.items import get_referenced_rows
from tests.support import get_query_plan


@pytest.fixture
def staging(spark, sample_dir):
    """Yield the sample tables with automatic broadcast joins disabled to simulate large inputs."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield read_staging(spark, sample_dir)


def steps(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def columns_read(df) -> list[list[str]]:
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", get_query_plan(df))
    )


def test_cleaning_and_quarantine_never_shuffle(staging):
    for df in (*clean_tables(staging).values(), invalid_records(staging)):
        assert "Exchange" not in steps(df)


def test_rule_evaluation_shuffles_only_key_columns_once(spark, staging):
    partition_exprs = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_query_plan(evaluate_rules(spark, staging, BUILTIN_RULES)),
    )
    shuffle_columns = [
        set(re.findall(r"(\w+)#", expr)) - {"group_no", "slot"}
        for expr in partition_exprs
    ]
    assert list(filter(None, shuffle_columns)) == [{"part_0", "part_1"}]


@pytest.mark.parametrize("name", MARTS)
def test_marts_avoid_broadcasts_cross_joins_windows_and_python_udfs(staging, name):
    forbidden = ("Broadcast", "Cartesian", "Window", "Python")
    assert [
        node
        for node in steps(build_marts_from_staging(staging)[name])
        if any(keyword in node for keyword in forbidden)
    ] == []


def test_mart_scans_prune_unused_columns(staging):
    assert columns_read(build_marts_from_staging(staging)["v_monthly_sales"]) == [
        ["order_id", "order_purchase_timestamp"],
        ["order_id", "price", "freight_value"],
    ]


def test_publishing_aggregates_items_per_order_once(staging):
    marts = build_marts_from_staging(staging, share_totals=True)
    monthly_files, customer_files = (
        set(marts[name].inputFiles())
        for name in ("v_monthly_sales", "v_customer_analysis")
    )
    assert monthly_files < customer_files and not customer_files & set(
        staging["order_items"].inputFiles()
    )


def test_investigation_shuffles_only_rows_related_to_affected_orders(spark, large_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        plan = (
            investigate(read_staging(spark, large_dir))["anomaly_overlap"]
            ._jdf.queryExecution()
            .executedPlan()
        )
    lines = plan.toString().splitlines()
    for table in ("raw_order_items", "raw_order_payments", "raw_customers"):
        (scan_index,) = (i for i, line in enumerate(lines) if table in line)
        assert "BroadcastHashJoin" in next(
            line for line in lines[scan_index::-1] if re.search("Join|Exchange", line)
        )


def test_micro_batch_lookup_shuffles_only_batch_keys(staging):
    orders_df = materialize_bucketed(
        staging["orders"].select("order_id").distinct(), "order_id", "test"
    )
    referenced_df = get_referenced_rows(staging["order_items"], orders_df, "order_id")
    assert steps(referenced_df).count("Exchange") == 1
    assert (
        referenced_df.count()
        == orders_df.intersect(staging["order_items"].select("order_id"))
        .dropna()
        .count()
    )


def test_string_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(
        discover_queries()["dq_delivered_without_date"](spark, sample_dir)
    )
    assert "EqualTo(order_status,delivered)" in plan


def test_filtered_timestamps_are_parsed_once_each(staging):
    assert get_query_plan(deliveries(staging["orders"])).count("RLIKE") == 5


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    queries = discover_queries()
    assert (
        steps(queries["top_products"](spark, sample_dir)).count("WindowGroupLimit") == 2
    )
    assert "TakeOrderedAndProject" in steps(
        queries["report_customer_detail"](spark, sample_dir)
    )
