"""Splitting, batching and caching produce the same output as the reference tokenizer library."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.queries import COUNTING_VOCABULARY, token_counts
from tallyhouse.llm.tokens import Encoder, count_tokens, resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import get_query_plan

FRAGMENTS = [
    *"    \n\n\t\rab'sÉ1.!\u0301\u00a0\u0085\u2003\u3000▁漢😀",
    "ll",
    "<|endoftext|>",
    "</s>",
]


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("batch_bytes", [97, 1 << 20])
@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_ids_and_lengths_match_reference(name, batch_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        random_text(1, 2000),
        *fuzz_texts,
    ]
    expected = reference_token_ids(resolve_tokenizer_path(name), texts)
    encoder = Encoder(resolve_tokenizer_path(name), batch_bytes)

    sliced = pa.array(["not part of it", *texts])[1:]
    ids, lengths = encoder.encode(sliced)
    assert [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])] == expected
    assert encoder.lengths(sliced).tolist() == list(map(len, expected))


def test_split_sensitive_tokenizer_receives_unsplit_text(tmp_path):
    config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = random_text(2, 50)
    assert (
        Encoder(str(path), 40).encode(pa.array([text]))[0].tolist()
        == reference_token_ids(str(path), [text])[0]
    )


def test_count_tokens_handles_edge_case_rows(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, random_text(3, 200_000)),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"),
        path,
        batch_bytes=100_000,
    )
    actual = counts_df.select("text", "n_tokens").collect()
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == list(
        map(len, reference_token_ids(path, [row.text or "" for row in actual]))
    )
    assert_conflicting_columns_preserved(counts_df.drop("n_tokens"))
    assert count_tokens(documents(spark, []), path).isEmpty()
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, None)]), path).select("n_tokens")
    ) == [(0,)]


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    # Deliberately corrupted for the test.
    corrupt_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(corrupt_df, path).first().n_tokens == len(
        reference_token_ids(path, ["a\ufffdb"])[0]
    )


def test_token_counts_report_matches_reference_without_shuffle(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    report_df = token_counts(spark, sample_dir)
    encoded = reference_token_ids(
        resolve_tokenizer_path(COUNTING_VOCABULARY), [doc["text"] for doc in docs]
    )
    assert collect_sorted_rows(report_df) == sorted(
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 2048)
        for doc, ids in zip(docs, encoded, strict=True)
    )
    assert "Exchange" not in get_query_plan(report_df)


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(monkeypatch):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    words = random_text(4, 500, "abcdeéñßжλ").split()
    text = "".join(
        f" {word}{suffix}" for suffix in ("", ".", ",", "!", "?", ":") for word in words
    )
    encoder = Encoder(path)
    seen = []
    original_method = Encoder._told_apart

    def spy(self, runs, pieces):
        seen.extend(pieces.to_pylist())
        return original_method(self, runs, pieces)

    monkeypatch.setattr(Encoder, "_told_apart", spy)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == reference_token_ids(path, [text])[0]
    )
    stems = [stem for piece in seen if (stem := piece.rstrip(".,!?:"))[-1].isascii()]
    assert len(stems) == len(set(stems)) > 100


def test_pieces_with_same_prefix_and_suffix_do_not_collide():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encoder = Encoder(path)
    for middle in ("one", "two", "one", "six"):
        text = f"a beginning{middle}andthesameend"
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference_token_ids(path, [text])[0]
        )


@pytest.mark.parametrize("added", ["abc", "b.c", "<a1>"])
def test_added_tokens_inside_words_are_preserved(tmp_path, added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    path = str(tmp_path / "added.json")
    tokenizer.add_tokens([added])
    tokenizer.save(path)
    text = f"{random_text(5, 200, 'abc')} x{added}y {added}"
    assert (
        Encoder(path).encode(pa.array([text]))[0].tolist()
        == reference_token_ids(path, [text])[0]
    )


def test_encoding_of_low_code_points_matches_reference():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "".join(
        f" a{char}b {char}{char} the{char}s" for char in map(chr, range(0x600))
    )
    assert (
        Encoder(path, 1000).encode(pa.array([text]))[0].tolist()
        == reference_token_ids(path, [text])[0]
    )
