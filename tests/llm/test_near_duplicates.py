"""Test that signatures give unbiased similarity estimates and clusters match a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.bagminhash import Bags, signatures
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.queries import duplicate_classes
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    bags, inverted_index, classes = (
        {},
        defaultdict(list),
        {doc_id: doc_id for doc_id in texts},
    )
    for doc_id, text in texts.items():
        words = text.split()
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        overlap = (bags[a] & bags[b]).total()
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            low, high = sorted((classes[a], classes[b]))
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return classes


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([5], [6]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1000, 7, 2], [700, 9, 0]),
        ([2, 1] * 200, [1, 3] * 200),
    ],
)
def test_signature_slots_match_independently_at_weighted_jaccard_rate(first, second):
    trials = 400
    slots = 64
    weights = np.array([first, second])
    element_ids = np.random.default_rng(0).integers(
        0, 2**63, (trials, 1, len(first)), np.uint64
    )
    elements, counts = (
        array.reshape(2 * trials, -1)
        for array in np.broadcast_arrays(element_ids, weights)
    )
    minhashes = signatures(
        Bags(2 * trials, counts.nonzero()[0], elements[counts > 0], counts[counts > 0]),
        slots,
    )

    estimates = (minhashes[::2] == minhashes[1::2]).mean(axis=1)
    similarity = weights.min(0).sum() / weights.max(0).sum()
    expected_std = np.sqrt(similarity * (1 - similarity) / slots)
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * expected_std / np.sqrt(trials)
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)


@pytest.mark.parametrize("block_texts", [512, 6])
def test_large_clusters_match_brute_force(spark, block_texts):
    shared_passage = random_text(1, 120)
    base_text = random_text(2, 150)
    revisions = [random_text(3, 150)]
    for seed in range(40):
        revisions.append(
            apply_random_edits(
                random.Random(seed).choice(revisions), seed, 2 + seed % 3
            )
        )
    overlapping_texts = [
        f"{random_text(seed, 20 + seed % 30)} {shared_passage}"
        for seed in range(10, 70)
    ]
    texts = [
        *[base_text] * 80,
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(60)),
        *revisions,
        *overlapping_texts,
        *(apply_random_edits(text, 0, 2) for text in overlapping_texts[::6]),
    ]
    result = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert dict(result.select("doc_id", "class_id").collect()) == brute_force_classes(
        dict(enumerate(texts))
    )


def test_similarity_counts_repeated_shingles_and_threshold_is_inclusive(spark):
    phrase = random_text(1, 10)
    words = random_text(2, 104).split()
    texts = [
        f"{phrase} " * 3,
        f"{phrase} " * 30,
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
    ]
    result = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result.select("doc_id", "class_id")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_deduplication_handles_edge_case_rows(spark, as_if_huge):
    long_text = random_text(1, 100_000)
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (5, "two words"),
        (6, "two\twords "),
        (7, "Two words"),
        (None, "two words"),
    ]
    rows += [
        (8, long_text),
        (9, apply_random_edits(long_text, 0, 50)),
        (10, "twice"),
        (10, "twice"),
        (10, "same id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "class_id")
    classes = cluster_near_duplicates(docs)
    assert collect_sorted_rows(classes.select("doc_id", "class_id", "class_size")) == [
        *[
            (2, 2, 3),
            (3, 2, 3),
            (4, 2, 3),
            (5, 5, 3),
            (6, 5, 3),
            (7, 7, 1),
            (8, 8, 2),
            (9, 8, 2),
        ],
        *[(10, 10, 1), (10, 10, 2), (10, 10, 2), (None, 5, 3), (None, None, 1)],
    ]
    assert_conflicting_columns_preserved(classes)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(
        map(tuple, deduplicated.select("doc_id", "text").collect())
    ) == Counter(
        [
            (2, ""),
            (5, "two words"),
            (7, "Two words"),
            (8, long_text),
            (10, "twice"),
            (10, "same id"),
            (None, "no id"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_duplicate_classes_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_classes(
        {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    )
    sizes = Counter(expected.values())
    assert collect_sorted_rows(duplicate_classes(spark, sample_dir)) == sorted(
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in expected.items()
    )
