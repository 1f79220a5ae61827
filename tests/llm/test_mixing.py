"""Test that targets follow source weights and that rounding preserves totals and expected copies per document."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from tallyhouse.llm.mixing import apply_mix, pivotal_sample, plan_mix
from tallyhouse.llm.queries import source_mix
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    stored,
    with_conflicting_columns,
)


def redistributed_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(
    plan: list, doc_stats: dict[int, tuple[str | None, int]]
) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert {row.doc_id: (row.source, row.size) for row in plan} == doc_stats and len(
        plan
    ) == len(doc_stats)
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = redistributed_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies <= 3
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def test_pivotal_sampling_preserves_total_size_and_inclusion_probabilities():
    sizes = [50, 20, 20, 7, 0, 3, 1]
    probabilities = [0.3, 0.9, 0.5, 0.1, 0.4, 1.0, 0.6]
    rng = random.Random(0)
    rounded = np.array(
        [
            pivotal_sample(sizes, probabilities, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert rounded @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert (((rounded > 0) & (rounded < 1)).sum(axis=1) <= 1).all()
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_skewed_plan_with_low_fan_in_meets_targets_and_is_deterministic(
    spark, as_if_huge
):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["Zebra"] * 2 + ["big"] * 80 + ["tiny", "é"] + [None] * 30
    doc_stats = {
        doc_id: (source, rng.randint(0, 40)) for doc_id, source in enumerate(sources)
    } | {-1: ("mute", 0)}
    docs = documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in doc_stats.items()
        ],
    )
    plan = plan_mix(docs, (5, 2, 1), fan_in=7)
    assert_meets_targets(plan.collect(), doc_stats)
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), (5, 2, 1), fan_in=7)
    ) == collect_sorted_rows(plan)


def test_handles_edge_case_rows_with_per_source_weights(spark):
    rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "en", "x"),
        (None, "a\tb", None, "x"),
        (2, None, None, "x"),
    ]
    rows += [(3, "w " * 12, None, None), (4, "w " * 100_000, None, "unweighted")]
    docs = with_conflicting_columns(documents(spark, rows), "target", "origin")
    plan = plan_mix(docs, {"x": 1, None: 2}, max_copies=2)
    assert collect_sorted_rows(plan.select("doc_id", "size", "target", "copies")) == [
        *[
            (1, 4, 12, 2),
            (2, 0, 12, 2),
            (3, 12, 24, 2),
            (4, 100_000, 0, 0),
            (None, 2, 12, 2),
        ]
    ]
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 4, 2: 2, 3: 2, None: 2}
    assert_conflicting_columns_preserved(mixed)


def test_handles_empty_input_and_null_text(spark):
    assert plan_mix(documents(spark, []), (1,)).collect() == []
    assert collect_sorted_rows(plan_mix(documents(spark, [(1, None)]), (1,))) == [
        (1, None, 0, 0, 0.0, 0)
    ]


def test_source_mix_report_meets_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    docs = stored(sample_dir, "documents")
    assert_meets_targets(
        plan, {doc["doc_id"]: (doc["source"], len(doc["text"].split())) for doc in docs}
    )
    assert all(row.taken == row.size * row.copies for row in plan)
