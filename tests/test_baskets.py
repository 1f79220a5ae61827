"""Compare market basket analyses with brute-force implementations that enumerate every pair."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain, combinations

import pytest

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.operators.pagerank import page_rank
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def contents():
    """Map orders to products, with several overlapping bulk baskets, many small ones and two hot products."""
    rng = random.Random(6)
    return {"alone": {"p0"}} | {
        f"o{index}": {
            f"p{product}" for product in [index % 2, *rng.sample(range(60), size)]
        }
        for index, size in enumerate([40, 30, 30, 12, 6, *[3, 2, 1] * 15])
    }


@pytest.fixture(scope="module")
def shared(contents):
    return Counter(
        pair
        for products in contents.values()
        for pair in combinations(sorted(products), 2)
    )


@pytest.fixture(scope="module")
def baskets(spark, contents):
    items = [
        (order, product) for order, products in contents.items() for product in products
    ]
    items += [*items[::3], (None, "p0"), (None, "p1"), ("o1", None), ("empty", None)]
    return Baskets(
        literal_table(spark, items, "order_id STRING, product_id STRING"), bulk_size=4
    )


def test_count_includes_single_product_baskets(baskets, contents):
    assert baskets.count() == len(contents)


@pytest.mark.parametrize("min_together", [1, 2, 3])
def test_frequent_pairs(baskets, contents, shared, min_together):
    support = Counter(chain.from_iterable(contents.values()))
    expected = [
        (a, b, support[a], support[b], count)
        for (a, b), count in shared.items()
        if count >= min_together
    ]
    assert collect_sorted_rows(baskets.frequent_pairs(min_together)) == sorted(expected)


def test_neighbour_counts(baskets, shared):
    assert dict(baskets.neighbour_counts().collect()) == Counter(
        chain.from_iterable(shared)
    )


def test_page_rank(baskets, shared):
    edges = [
        (*pair[::step], weight) for pair, weight in shared.items() for step in (1, -1)
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        prev_scores, scores = scores, dict.fromkeys(
            out_weights, 0.15 / len(out_weights)
        )
        for source, target, weight in edges:
            scores[target] += 0.85 * prev_scores[source] * weight / out_weights[source]

    expected = [
        (product, out_weights[product], score) for product, score in scores.items()
    ]
    assert_same_rows(page_rank(baskets, iterations=6, damping=0.85).collect(), expected)


def test_large_basket_avoids_pair_explosion(spark):
    """The basket has five billion pairs, so the test would not finish if they were enumerated."""
    large_basket_df = spark.range(100_000).selectExpr(
        "'huge' AS order_id", "string(id) AS product_id"
    )
    baskets = Baskets(
        large_basket_df.union(spark.range(-1, 2).selectExpr("'small'", "string(id)"))
    )
    assert collect_sorted_rows(baskets.frequent_pairs(2)) == [("0", "1", 2, 2, 2)]
    histogram_df = baskets.neighbour_counts().groupBy("neighbour_count").count()
    assert collect_sorted_rows(histogram_df) == [(2, 1), (99_999, 99_998), (100_000, 2)]


def test_repeated_large_basket_avoids_pair_explosion(spark):
    orders = {
        "first": (0, 100_000),
        "again": (0, 100_000),
        "shifted": (60_000, 110_000),
        "small": (-1, 2),
    }
    items_df = union_all(
        spark.range(*ids).selectExpr(f"'{name}' AS name", "string(id)")
        for name, ids in orders.items()
    )
    histogram_df = (
        Baskets(items_df.toDF("order_id", "product_id"))
        .neighbour_counts()
        .groupBy("neighbour_count")
        .count()
    )
    assert collect_sorted_rows(histogram_df) == [
        (2, 1),
        (49_999, 10_000),
        (99_999, 59_998),
        (100_000, 2),
        (109_999, 40_000),
    ]
