"""Test the corpus pipeline end to end, stage by stage. The injected documents are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tallyhouse.llm.identifiers import find_base_spans
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)


def collect_stage_results(spark, docs) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes or name == "packing"
        results.append(docs.collect())
    return results


def test_each_stage_applies_its_transformation(spark, sample_dir):
    rows = [tuple(doc.values())[:4] for doc in stored(sample_dir, "documents")]
    _, text, lang, source = max(rows, key=lambda row: len(set(row[1].split())))
    injected_rows = [
        (-1, "12345 !!!"),
        (5001, text),
        (5002, f"{text} and more"),
        (5003, f"{text[:900]} ann@example.org"),
    ]
    docs = documents(spark, rows + [(*row, lang, source) for row in injected_rows])
    identified, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, docs
    )

    assert -1 not in {row.doc_id for row in identified} and len(
        identified
    ) > 0.99 * len(rows)
    assert {row.doc_id for row in deduplicated} & {5001, 5002, 5003} == {5003}
    assert (
        len({row.text for row in deduplicated}) == len(deduplicated) > 0.9 * len(rows)
    )

    unredacted_by_id = {row.doc_id: row for row in deduplicated}
    assert sorted(row.doc_id for row in redacted) == sorted(unredacted_by_id)
    for row in redacted:
        assert not find_base_spans(row.text) and row.n_chars == len(row.text)
        assert row == unredacted_by_id[row.doc_id] or "[" in row.text

    copies = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(redacted) and 1 < max(copies.values()) <= 3
    assert (
        Counter(
            piece.doc_id
            for sequence in packed
            for piece in sequence.pieces
            if piece.start == 0
        )
        == copies
    )


def test_pipeline_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, random_text(1, 30)),
        *[(50, random_text(2, 30), "en")] * 2,
        (51, random_text(3, 50_000), None, "a"),
    ]
    identified, deduplicated, *_, packed = collect_stage_results(
        spark, with_conflicting_columns(documents(spark, rows), "score", "pii")
    )
    assert (
        len(identified) == len(rows) - 4
        and len(deduplicated) == len(identified) - 1
        and packed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
