"""Join operators match a plain join and spread skewed keys across tasks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators.fanout import (
    MAX_LISTINGS_PER_KEY,
    has_high_fanout_key,
    distinct_overcounts,
)
from tallyhouse.operators.frames import literal_table
from tallyhouse.operators.joins import (
    join_dimension,
    prefilter_by_batch_keys,
    with_membership,
)
from tallyhouse.session import session_settings
from tests.compare import collect_sorted_rows
from tests.support import get_query_plan

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
FORCE_SHUFFLE_CONF = {
    BROADCAST_LIMIT: "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share one key, a third have a null key, and key -1 is also hot."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE int(id % 20) - 1 END AS key"
    )
    return spark.range(300, numPartitions=6).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    """Dimension table whose join key has duplicates, a null, and a wider type than the fact table's key."""
    rows = [
        (7, "first"),
        (7, "second"),
        (None, "never"),
        (-1, "negative"),
        (3, "three"),
        (99, "unused"),
    ]
    return literal_table(spark, rows, "key BIGINT, label STRING")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(as_if_huge, facts, dimension, how):
    joined_df = join_dimension(facts, dimension, "key", how)
    assert "_salt" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(dimension, "key", how)
    )


def test_inaccurate_skew_hint_does_not_change_results(
    spark, as_if_huge, facts, dimension
):
    hinted_df = join_dimension(
        facts, dimension, "key", skew_from=spark.range(50).selectExpr("3 AS key")
    )
    assert collect_sorted_rows(hinted_df) == collect_sorted_rows(
        facts.join(dimension, "key", "left")
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
@pytest.mark.parametrize(
    ("partitions", "other_id"),
    [(16, "'same'"), (1, "id")],
    ids=["copies", "one partition"],
)
def test_hot_key_is_spread_across_tasks(spark, hot_key, partitions, other_id):
    key_expr = f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    skewed_df = spark.range(600_000, numPartitions=partitions).selectExpr(
        key_expr, f"{other_id} AS other_id"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = join_dimension(
            skewed_df,
            spark.range(-1, 5000).selectExpr("id AS key", "id AS label"),
            "key",
        )
        task_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task", "label")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(row_count for _, row_count in task_sizes) == 600_000
    assert max(row_count for _, row_count in task_sizes) < 600_000 / 4


def test_dimension_is_broadcast_only_below_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_query_plan(
        join_dimension(facts, dimension, "key")
    )
    with session_settings(spark, {BROADCAST_LIMIT: "10"}):
        plan = get_query_plan(join_dimension(facts, dimension, "key"))
    assert "Broadcast" not in plan and "_salt" not in plan


def test_membership_preserves_row_count_and_never_matches_null(
    as_if_huge, facts, dimension
):
    flagged_rows = with_membership(
        facts, "key", dimension.select("key"), "is_known"
    ).collect()
    assert len(flagged_rows) == 300
    assert all(row.is_known == (row.key in (-1, 3, 7)) for row in flagged_rows)


def test_large_table_is_prefiltered_only_for_small_batches(spark):
    df = spark.range(10_000_000)
    assert collect_sorted_rows(
        prefilter_by_batch_keys(
            df, literal_table(spark, [[5], [5], [None]], "id BIGINT"), "id"
        )
    ) == [(5,)]
    assert prefilter_by_batch_keys(df, spark.range(5_000_000), "id") is df


def test_key_is_high_fanout_only_above_threshold(spark):
    rows = [["a"]] * MAX_LISTINGS_PER_KEY + [[None]] * 100
    assert not has_high_fanout_key(literal_table(spark, rows, "key STRING"), "key")
    assert has_high_fanout_key(
        literal_table(spark, [*rows, ["a"]], "key STRING"), "key"
    )


def test_overcounts_correct_per_key_sums_to_distinct_counts(spark, as_if_huge):
    rng = random.Random(5)
    dim_rows = {
        (f"k{rng.choice([0, rng.randrange(12)])}", rng.choice([None, *"abcdef"]))
        for _ in range(50)
    }
    fact_rows = [
        (f"k{rng.choice([0, rng.randrange(14)])}", rng.choice([None, *"0123456789"]))
        for _ in range(90)
    ]
    values_by_team = defaultdict(list)
    for key, team in dim_rows:
        values_by_team[team] += {
            value
            for fact_key, value in fact_rows
            if fact_key == key and value is not None
        }

    dfs = literal_table(spark, dim_rows, "k STRING, team STRING"), literal_table(
        spark, fact_rows, "k STRING, v STRING"
    )
    overcounts = Counter()
    for team, overcount in distinct_overcounts(*dfs, "k", "team", "v").collect():
        overcounts[team] += overcount
    assert overcounts == Counter(
        {
            team: len(values) - len(set(values))
            for team, values in values_by_team.items()
        }
    )


def test_high_fanout_keys_with_shared_values_are_joined_in_blocks(spark, as_if_huge):
    dim_df = spark.range(200).selectExpr("string(id % 2) AS k", "id DIV 2 AS team")
    fact_df = spark.range(2_000).selectExpr(
        "string(id % 2) AS k", "string(id DIV 2) AS v"
    )
    overcounts_df = (
        distinct_overcounts(dim_df, fact_df, "k", "team", "v")
        .groupBy("team")
        .sum("overcount")
    )
    assert dict(overcounts_df.collect()) == dict.fromkeys(range(100), 1_000)
