"""Test n-gram features against a plain Python reference and the classifier on held-out texts."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import ngrams
from tallyhouse.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from tallyhouse.llm.language import LanguageIdModel
from tallyhouse.llm.queries import document_languages
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "αβγδε"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 40, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(60)
    ]
    invalid_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, random_text(0, 9, "xyz"), None),
    ]
    return LanguageIdModel.fit(
        with_conflicting_columns(
            documents(spark, rows + rows[:5] + invalid_rows), "label", "docs", "shard"
        )
    )


@pytest.mark.parametrize("at_once", [7, 1000])
def test_ngram_counts_cover_full_texts_without_crossing_boundaries(
    at_once, monkeypatch
):
    monkeypatch.setattr(ngrams, "CHARACTERS_AT_ONCE", at_once)
    (counts,) = ngrams.count_ngrams(pa.array(["Abab, ab!", "", "ÉTÉ 12 été"]))
    for row, normalized in enumerate([" abab ab ", " ", " été été "]):
        expected = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(counts.values[counts.rows == row]) == sorted(expected.values())


def test_l1_penalty_produces_sparse_weights():
    texts = [
        random_text(seed, 30, ("abcdef", "defghi")[seed % 2]) for seed in range(100)
    ]
    (counts,) = ngrams.count_ngrams(pa.array(texts))
    features = counts.tf_idf(np.ones(ngrams.NUM_FEATURES))
    labels = np.arange(100) % 2
    nonzero_counts = []
    for ftrl in (FtrlOptimizer(l1=0), FtrlOptimizer(l1=0.1)):
        state = np.zeros((2, 2, ngrams.NUM_FEATURES))
        ftrl.learn(state, features, labels)
        assert (features.times(ftrl.weights(state)).argmax(axis=1) == labels).all()
        nonzero_counts.append(np.count_nonzero(ftrl.weights(state)))
    assert nonzero_counts[1] < nonzero_counts[0] / 10


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_predict_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, random_text(99, 300_000, "abcdef"), "bb"),
        *[(5, "ΑΒΓ ΔΕΑ")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, random_text(98, 20, "defghi"))]), "score"
    )
    predictions = model.predict(docs)
    assert model.languages == list(ALPHABETS)
    assert collect_sorted_rows(
        predictions.selectExpr("doc_id", "lang_pred", "round(score)")
    ) == [
        *[
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "aa", 1),
            (5, "cc", 1),
            (5, "cc", 1),
            (None, "bb", 1),
        ]
    ]
    assert_conflicting_columns_preserved(predictions)


def test_filters_out_texts_in_unknown_languages(spark, model):
    docs = documents(
        spark,
        [
            (1, random_text(77, 30, "abcdef")),
            (2, random_text(1, 30, "жзклмн")),
            (3, "42"),
            (4, None),
        ],
    )
    assert collect_sorted_rows(model.keep_identified(docs).select("doc_id")) == [(1,)]


def test_handles_empty_training_set(spark):
    empty_model = LanguageIdModel.fit(documents(spark, []))
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert (
        collect_sorted_rows(empty_model.predict(docs).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(empty_model.keep_identified(docs).select("doc_id")) == [
        (1,)
    ]
    assert empty_model.predict(documents(spark, [])).collect() == []


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            n,
            random_text(n, 9),
            "held" if zlib.crc32(str(n).encode()) % 4 == 2 else "seen",
        )
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = document_languages(spark, str(tmp_path))
    assert collect_sorted_rows(predictions) == [
        (doc_id, lang == "held", "seen", 1.0) for doc_id, _, lang in rows
    ]


def test_document_languages_report_is_accurate_and_calibrated(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    predictions = document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(predictions) == len(labels) and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)
