"""Approximate query results stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from tallyhouse.analysis.queries import (
    approx_active_customers,
    approx_delivery_quantiles,
)
from tallyhouse.quality.profile import find_frequent_keys
from tallyhouse.quality.queries import approx_column_profile, approx_hot_keys
from tests.compare import get_expected_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= (max(0.05 * truth, 2) if truth else 0)


def test_column_profile(spark, data_dir):
    exact = {
        row[:-1]: row[-1] for row in get_expected_rows("exact_column_profile", data_dir)
    }
    estimated = {
        row[:-1]: row[-1] for row in approx_column_profile(spark, data_dir).collect()
    }
    assert len(estimated) == 47 and estimated.keys() == exact.keys()
    assert all(is_near(estimated[column], exact[column]) for column in exact)


def test_active_customers(spark, data_dir):
    exact = {
        month: counts
        for month, *counts in get_expected_rows("exact_active_customers", data_dir)
    }
    estimated = {
        month: counts
        for month, *counts in approx_active_customers(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(all(map(is_near, estimated[month], exact[month])) for month in exact)


def test_delivery_quantiles(spark, data_dir):
    days_by_state = dict(get_expected_rows("sorted_delivery_days", data_dir))
    estimated = approx_delivery_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(days_by_state)
    for state, count, *quantiles in estimated:
        days = days_by_state[state]
        assert count == len(days) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lowest_rank = max(math.floor((probability - 0.005) * count), 1)
            highest_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert (
                days[lowest_rank - 1] - 1e-9
                <= quantile
                <= days[highest_rank - 1] + 1e-9
            )


def test_hot_keys(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in get_expected_rows("exact_key_counts", data_dir)
        if row[1] is not None
    }
    reported = {row[:2]: row[2:] for row in approx_hot_keys(spark, data_dir).collect()}
    assert reported.keys() >= {
        key
        for key, (key_rows, table_rows) in exact.items()
        if key_rows >= 0.005 * table_rows
    }
    for key, (estimate, reported_table_rows) in reported.items():
        key_rows, table_rows = exact[key]
        assert reported_table_rows == table_rows and key_rows >= 0.004 * table_rows
        assert abs(estimate - key_rows) <= 0.001 * table_rows


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id < 2000 THEN 'early' WHEN id % 199 = 0 THEN 'spread' WHEN id % 263 = 0 THEN 'too rare' END"
    df = spark.range(400_000, numPartitions=3).selectExpr(
        f"coalesce({key_expr}, string(id)) AS key"
    )
    assert {
        row.key_value for row in find_frequent_keys({"t": df}, {"t": ["key"]}).collect()
    } == {"early", "spread"}
