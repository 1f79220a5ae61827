"""Compare the operators with brute-force implementations on skewed data."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import desc

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import literal_table
from tallyhouse.operators.percentiles import exact_percentiles
from tallyhouse.operators.picking import first_row_per_key, last_row_per_key, top_n_rows
from tallyhouse.operators.windows import SortedGroups, following, previous, sum_before
from tests.compare import assert_same_rows, collect_sorted_rows


def test_first_and_last_row_per_key_prefer_non_null_values(spark):
    rows = [
        ("k", None, "a"),
        ("k", "b", None),
        ("k", "b", "z"),
        ("k", "\uff21", "a"),
        ("k", "\U0001f381", "a"),
    ]
    df = literal_table(
        spark, [*rows, (None, None, None)], "key STRING, x STRING, y STRING"
    )
    assert collect_sorted_rows(
        first_row_per_key(df, ["key"], ["x", "y"], rows="count(*)")
    ) == [("k", "b", "z", 5), (*[None] * 3, 1)]
    assert collect_sorted_rows(last_row_per_key(df, ["key"], ["x"])) == [
        ("k", "\U0001f381", "a"),
        (None, None, None),
    ]


def test_top_n_rows_overall_and_per_group(spark):
    df = spark.range(100).selectExpr("id", "nullif(id % 2, 1) AS team")
    assert collect_sorted_rows(top_n_rows(df, [desc("id")], 2)) == [
        (1, 99, None),
        (2, 98, 0),
    ]
    assert collect_sorted_rows(top_n_rows(df, [desc("id")], 1, per=["team"])) == [
        (1, 98, 0),
        (1, 99, None),
    ]


def test_sliced_windows_match_native_window_functions(spark, as_if_huge):
    df = spark.range(600, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 5, id % 37) AS key", "id AS at", "id % 7 AS v"
    )
    window = "OVER (PARTITION BY key ORDER BY at)"
    expected_df = df.selectExpr(
        "*", f"lag(v) {window}", f"lead(v) {window}", f"sum(v) {window} - v"
    )
    groups = SortedGroups.of(df, "key", ["at"], largest_group=300)
    sliced_df = groups.with_columns(
        before=previous("v"), after=following("v"), so_far=sum_before("v")
    ).rows
    assert groups.rows.where("key = 5").select("_slice").distinct().count() >= 4
    assert collect_sorted_rows(sliced_df.drop("_slice")) == collect_sorted_rows(
        expected_df
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [42],
        "equal": [7] * 300,
        "far apart": [0, 10**11],
        "clumped": [
            rng.choice([65_535, 65_536, rng.randrange(-(10**6), 10**7)])
            for _ in range(501)
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual_df = exact_percentiles(
        literal_table(spark, rows, "name STRING, value BIGINT"),
        "name",
        "value",
        quantiles,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = random.Random(4).sample(range(1000, 1150), k=150)
    star_edges = [(500, leaf) for leaf in range(400, 480)]
    edges = [
        *pairwise(path),
        *star_edges,
        *star_edges,
        (3, 1),
        (2, 3),
        (1, 2),
        (9, 9),
        (8, None),
    ]
    expected = (
        dict.fromkeys(path, 1000)
        | dict.fromkeys([500, *range(400, 480)], 400)
        | dict.fromkeys([1, 2, 3], 1)
    )
    assert collect_sorted_rows(
        connected_components(literal_table(spark, edges, "a INT, b INT"))
    ) == sorted(expected.items())
