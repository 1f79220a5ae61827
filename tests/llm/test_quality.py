"""Test quality signals against a plain Python reference and the label model against ground truth."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.columns import WORD_PATTERN
from tallyhouse.llm.quality import LabelModel, LabelingRule, score_quality, with_signals
from tallyhouse.llm.queries import document_quality
from tallyhouse.operators.frames import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import get_query_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_for_edge_case_rows(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "#", "\n", "\r"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a " * 5,
        "a " * 6,
        f"{random_text(1, 60_000)} {random_text(2, 99)} {random_text(1, 60_000)}",
    ]
    signals = with_signals(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "n_words", "lines"
        )
    )
    rows = signals.collect()
    assert len(rows) == len(texts)
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        reference_counts(row.text) for row in rows
    ]
    assert_conflicting_columns_preserved(signals)


def test_label_model_recovers_accuracies_without_labels_and_beats_veto_baseline(spark):
    rng = random.Random(1)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.85, "d": 0.75, "coin": 0.5}

    def simulate_votes(is_good: bool) -> list[bool | None]:
        return [
            is_good == (rng.random() < p) if rng.random() < 0.8 else None
            for p in accuracies.values()
        ]

    rows = [
        (is_good, *simulate_votes(is_good))
        for is_good in (rng.random() < 0.7 for _ in range(20_000))
    ]
    votes_df = literal_table(
        spark, rows, ", ".join(f"{name} BOOLEAN" for name in ("is_good", *accuracies))
    )
    model = LabelModel.fit(
        votes_df, [LabelingRule(name, f"NOT {name}", name) for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)

    model_correct = model.score(votes_df).where("is_good = (quality >= 0.5)").count()
    veto_correct = sum(is_good == (False not in votes) for is_good, *votes in rows)
    assert model_correct > 0.95 * len(rows) > 0.7 * len(rows) > veto_correct


def test_scoring_handles_edge_case_rows(spark):
    clean_text = " ".join(f"{word} of the" for word in random_text(1, 40).split())
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, clean_text.upper().replace(" ", "!!! ")),
    ]
    scores = (
        score_quality(with_conflicting_columns(documents(spark, rows), "quality"))
        .select("doc_id", "quality")
        .collect()
    )
    assert (
        len(scores) == len(rows)
        and len({row.quality for row in scores if row.doc_id in (1, None)}) == 1
    )
    assert {row.doc_id for row in scores if row.quality >= 0.9} == {1, None}
    assert score_quality(documents(spark, [])).collect() == []


def test_clean_corpus_has_no_low_quality_scores(spark):
    texts = [
        " of the ".join(random_text(seed, 5 + seed).split()) for seed in range(150)
    ] + [random_text(0, 12), random_text(1, 300)]
    assert (
        score_quality(documents(spark, enumerate(texts)))
        .where("quality < 0.5")
        .isEmpty()
    )


def test_document_quality_report_matches_reference_and_labels(spark, sample_dir):
    report = document_quality(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in report.collect()}
    for doc in stored(sample_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            doc["text"]
        )
        assert row.base_failed == (
            row.n_words < 10 or row.n_repeat_words > 0.2 * row.n_words
        )
        assert not (row.base_failed and row.kept)

    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in stored(sample_dir, "labels")
    ]
    for quality in (0, 1):
        is_correct = [
            row.kept == quality
            for row, label in labeled_rows
            if label == quality and not row.base_failed
        ]
        assert sum(is_correct) > 0.95 * len(is_correct)


def test_signals_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_query_plan(
        with_signals(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
