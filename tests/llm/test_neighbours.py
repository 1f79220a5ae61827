"""Test quantised nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from tallyhouse.llm.queries import embedding_neighbours
from tallyhouse.operators.frames import literal_table
from tests.compare import (
    assert_matches_specification,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.llm.support import with_conflicting_columns
from tests.support import get_query_plan

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


@pytest.mark.parametrize("dimensions", [1, 64, 2500])
def test_score_bounds_are_tight_and_contain_exact_score(dimensions):
    rng = np.random.default_rng(0)
    left, right = (
        rng.normal(size=(50, dimensions)) * 10.0 ** rng.integers(-20, 20, (50, 1))
        for _ in range(2)
    )
    lower, upper = QuantisedVectors.of(left).score_bounds(QuantisedVectors.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.06
        * np.outer(*(np.linalg.norm(vectors, axis=1) for vectors in (left, right)))
    ).all()


def test_full_recall_across_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(600, 16)) * rng.uniform(0.1, 3, (600, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] * 4
    df = literal_table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = find_nearest_neighbours(df.where("vec_id % 5 = 0"), df, k=7, block_rows=50)

    expected = []
    vectors_f64 = vectors.astype(np.float64)
    for query in range(0, 600, 5):
        scored = sorted(
            (-math.fsum(vectors_f64[query] * vectors_f64[candidate]), candidate)
            for candidate in range(600)
            if candidate != query
        )
        expected += [
            (query, rank, candidate, -score)
            for rank, (score, candidate) in enumerate(scored[:7], start=1)
        ]
    assert_same_rows(result.collect(), expected)
    assert "Cartesian" not in get_query_plan(
        result
    ) and "Broadcast" not in get_query_plan(result)


def test_search_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [9.0, 0.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (None, [7.0, 7.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = with_conflicting_columns(
        literal_table(spark, rows, VECTOR_SCHEMA), "score", "rank", "dimensions"
    )
    result = find_nearest_neighbours(df.where("vec_id = 1 OR vec_id >= 5"), df, k=20)
    assert collect_sorted_rows(result) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]

    single_row_df = df.where("vec_id = 1")
    empty_df = df.where("false")
    for queries, candidates in (
        (single_row_df, single_row_df),
        (empty_df, df),
        (df, empty_df),
    ):
        assert find_nearest_neighbours(queries, candidates, k=3).collect() == []


def test_embedding_neighbours_report_matches_specification(spark, sample_dir):
    assert_matches_specification(
        embedding_neighbours(spark, sample_dir), "embedding_neighbours", sample_dir
    )
