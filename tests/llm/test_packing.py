"""Test that sequence packing is lossless and places related documents next to each other."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import arrays, bm25, packing, routing
from tallyhouse.llm.bm25 import K1, B, Bm25Index, count_pairs, split_terms
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.queries import PACKING_VOCABULARY, packed_pieces
from tallyhouse.llm.tokens import Encoder, resolve_tokenizer_path
from tallyhouse.llm.workers import prepare_workers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("words", [8, 300])
def test_index_ranking_matches_bm25_formula(words):
    texts = [random_text(seed, words + seed % 15, "ab") for seed in range(40)]
    bags = [Counter(text.split()) for text in texts]
    avg_doc_length = np.mean([len(text.split()) for text in texts])

    def score(bag: Counter) -> float:
        length_norm = K1 * (1 - B + B * bag.total() / avg_doc_length)
        doc_freqs = {term: sum(term in other for other in bags) for term in bags[0]}
        idf = {
            term: math.log1p((len(bags) - count + 0.5) / (count + 0.5))
            for term, count in doc_freqs.items()
        }
        return sum(
            idf[term] * bag[term] * (K1 + 1) / (bag[term] + length_norm)
            for term in bags[0]
        )

    is_unused = np.arange(40) > 3
    expected = sorted(
        (doc for doc in range(4, 40) if score(bags[doc])),
        key=lambda doc: -round(score(bags[doc]), 9),
    )
    assert list(Bm25Index(pa.array(texts)).neighbours(0, is_unused)) == expected


def test_finds_neighbours_sharing_only_a_low_idf_term():
    rare_words = random_text(0, 200)
    index = Bm25Index(pa.array([f"{rare_words} The", rare_words, "the.", "the", "x"]))
    is_unused = np.arange(5) > 0
    neighbours = []
    for doc in index.neighbours(0, is_unused):
        is_unused[doc] = False
        neighbours.append(doc)
    assert neighbours == [1, 2, 3]


def test_skips_per_seed_search_when_best_neighbour_is_unambiguous(monkeypatch):
    index = Bm25Index(
        pa.array(
            [
                f"the {random_text(n // 2, 20)} {random_text(1000 + n, 5)}"
                for n in range(200)
            ]
        )
    )
    monkeypatch.setattr(
        index,
        "_sparse_scores",
        lambda *_: pytest.fail("postings were read for a single seed"),
    )
    assert [next(index.neighbours(n, np.arange(200) != n)) for n in range(200)] == [
        n ^ 1 for n in range(200)
    ]


def test_on_demand_ranking_matches_precomputed_ranking(monkeypatch):
    texts = pa.array(
        [*(random_text(n % 170, 5 + n % 170, "abc") for n in range(200)), "", "alone"]
    )
    monkeypatch.setattr(bm25, "PAIRS_PER_STEP", 100)
    precomputed = Bm25Index(texts)
    monkeypatch.setattr(bm25, "ALL_SCORES_BYTES", 1000)
    on_demand = Bm25Index(texts)
    assert precomputed._all_scores is not None and on_demand._all_scores is None
    for seed in range(len(texts)):
        is_unused = np.arange(len(texts)) % 7 != seed % 7
        assert list(precomputed.neighbours(seed, is_unused)) == list(
            on_demand.neighbours(seed, is_unused)
        )


def test_each_distinct_word_is_split_into_terms_once_per_shard(path, monkeypatch):
    texts = [f"{random_text(0, 300)} {random_text(n, 1)}" for n in range(1, 51)]
    split_inputs = []
    slices_by_bytes = bm25.slices_by_bytes

    def spy_slices_by_bytes(strings, size):
        split_inputs.extend(strings.to_pylist())
        return slices_by_bytes(strings, size)

    monkeypatch.setattr(bm25, "slices_by_bytes", spy_slices_by_bytes)
    shard = pa.table(
        {"doc_id": range(50), "text": texts, "copy": pa.nulls(50, pa.int64())}
    )
    packing._pack_shard(0, shard, Encoder(path), 1024, 0)
    assert sorted(" ".join(split_inputs).split()) == sorted(
        set(" ".join(texts).split())
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunking_preserves_token_ids_and_terms(name, monkeypatch):
    monkeypatch.setattr(bm25, "SLICE_BYTES", 300)
    encoder = Encoder(resolve_tokenizer_path(name), 97)
    edge_cases = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "-- (Word), ... a.b\x0bword\x0c!",
        random_text(1, 500, "aB."),
    ]
    for texts in (edge_cases, [""], [" ", "\n"], []):
        full_texts = pa.array(["not part of it", *texts])[1:]
        chunks = encoder.split(full_texts)
        actual = arrays.joined(chunks, *encoder.encode(chunks.values.dictionary))
        assert [values.tolist() for values in actual] == [
            values.tolist() for values in encoder.encode(full_texts)
        ]

        words = [
            (n, word.decode())
            for n, text in enumerate(texts)
            for word in text.encode().split()
        ]
        expected = [
            (n, "".join(char.lower()[0] for char in word.strip(string.punctuation)))
            for n, word in words
        ]
        for doc_indices, term_ids, terms in map(split_terms, (full_texts, chunks)):
            assert (
                list(
                    zip(
                        doc_indices.tolist(),
                        terms.take(term_ids).to_pylist(),
                        strict=True,
                    )
                )
                == expected
            )
            assert terms.to_pylist() == list(
                dict.fromkeys(term for _, term in expected)
            )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_dictionary_encode_matches_arrow(monkeypatch, hashes_collide):
    monkeypatch.setattr(arrays, "KEYS_PER_STEP", 50)
    if hashes_collide:
        monkeypatch.setattr(arrays, "scramble", np.zeros_like)
    similar_strings = [
        "x" * size + suffix for size in range(20) for suffix in ("", "\x00", "y", "ÿ")
    ]
    for strings in (
        [
            *similar_strings,
            *random_text(0, 500, "ab").split(),
            *reversed(similar_strings),
        ],
        [""],
        [],
    ):
        sliced = pa.array(["not part of it", *strings])[1:]
        assert arrays.dictionary_encode(sliced).equals(sliced.dictionary_encode())


@pytest.mark.parametrize(
    "largest",
    [(0, 0), (2**15 - 1, 2**16 - 1), (2**16 - 1, 2**16 - 1), (2**31 - 1, 2**31 - 1)],
)
def test_count_pairs_handles_different_bit_widths(largest):
    pairs = [largest, (0, largest[1]), (largest[0], 0), (0, 0), largest]
    first, second, counts = count_pairs(*np.array(pairs, np.int32).T)
    assert list(zip(zip(first, second, strict=True), counts, strict=True)) == sorted(
        Counter(pairs).items()
    )


def test_edge_case_rows_round_trip(spark, path, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, random_text(0, 9))] * 3,
        (51, random_text(1, 30_000)),
    ]
    rows += [(100 + seed, random_text(seed % 7, 20)) for seed in range(60)]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "topic", "start")
    sequences = pack_sequences(docs, path, window=100, shard_bytes=10_000).collect()

    pieces = defaultdict(list)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces[piece.doc_id, piece["copy"]].append(
                (piece.start, ids[piece.offset : offset], piece.doc_tokens)
            )
        assert offset == sequence.n_tokens and not any(ids[offset:])
        assert len(ids) == (offset if offset.bit_count() == 1 else 100)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    assert pieces.keys() == {(doc_id, 0) for doc_id, _ in rows} | {(50, 1), (50, 2)}
    for (doc_id, _), doc_pieces in pieces.items():
        expected = ids_of(dict(rows)[doc_id])
        assert [token for _, ids, _ in sorted(doc_pieces) for token in ids] == expected
        assert all(
            ids == expected[start : start + len(ids)] and total == len(expected)
            for start, ids, total in doc_pieces
        )

    rerun = pack_sequences(
        docs.repartition(5), path, window=100, shard_bytes=10_000
    ).collect()
    assert sorted(rerun) == sorted(sequences)
    assert pack_sequences(documents(spark, []), path).collect() == []


def test_sequences_group_documents_by_topic(spark, path):
    topics = ["abc", "def", "ghi", "jkl"]
    docs = documents(
        spark,
        [
            (n, f"{topics[n % 4]} {random_text(n, 30, topics[n % 4])}")
            for n in range(200)
        ],
    )
    sequences = pack_sequences(docs, path, window=256).collect()
    mixed = [
        sequence
        for sequence in sequences
        if len({piece.doc_id % 4 for piece in sequence.pieces}) > 1
    ]
    assert len(mixed) < len(topics) and len(sequences) > 70


def test_related_documents_share_a_shard_despite_corpus_wide_common_words(spark, path):
    rows = [
        (
            n,
            f"{random_text(1000, 150)} {random_text(2000 + n // 2, 40)} {random_text(n, 5)}",
        )
        for n in range(400)
    ]
    sequences = pack_sequences(
        documents(spark, rows), path, shard_bytes=75_000
    ).collect()
    shard_by_doc = {
        piece.doc_id: row.sequence_id >> 32 for row in sequences for piece in row.pieces
    }
    shard_sizes = Counter(shard_by_doc.values())
    assert len(shard_by_doc) == len(rows) and max(shard_sizes.values()) < 45
    # Each shard boundary may split one pair of related documents.
    assert sum(shard_by_doc[n] != shard_by_doc[n + 1] for n in range(0, 400, 2)) < len(
        shard_sizes
    )


@pytest.mark.parametrize("parts", [1, 7])
def test_finds_common_words_by_exact_document_frequency(spark, parts):
    prepare_workers(spark)
    min_docs = routing.COMMON_WORD_MIN_DOCUMENTS
    rows = [
        (
            n,
            f"{random_text(n, 5)} {'often Often! ' * (n <= min_docs)} {'less less ' * (n < min_docs)}",
        )
        for n in range(60)
    ]
    word_sets = routing._build_word_sets(
        documents(spark, [*rows, (60, "")]).withColumnRenamed("doc_id", "key")
    )
    expected = routing._unpack_word_hashes(
        routing._hash_distinct_words(pa.array(["often"]))
    )
    assert (
        routing._find_common_words(word_sets, len(rows), parts).to_pylist()
        == expected.tolist()
    )


@pytest.mark.parametrize("parts", [1, 7])
def test_finds_band_collisions_within_and_across_batches(spark, parts):
    prepare_workers(spark)
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, 2000)
    rows = [
        (key, rng.choice(hashes, routing.NUM_BANDS).tolist())
        for key in hashes[:60].tolist()
    ]
    bands_df = spark.createDataFrame(
        rows, "key BIGINT, bands ARRAY<BIGINT>"
    ).repartition(3)
    counts = Counter(band for _, bands in rows for band in bands)
    expected = sorted(
        (key, band) for key, bands in rows for band in bands if counts[band] > 1
    )
    assert (
        sorted(map(tuple, routing._find_band_collisions(bands_df, parts).collect()))
        == expected
    )


def test_hot_band_entries_are_distributed_across_partitions():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    batch = pa.record_batch(
        {"key": keys, "bands": [list(range(routing.NUM_BANDS))] * len(keys)}
    )
    partitioned = routing._partition_band_entries(batch, 20)
    sizes = [
        len(entries) // routing.BAND_ENTRY_DTYPE.itemsize
        for entries in partitioned["holders"].to_pylist()
    ]
    assert sum(sizes) == routing.NUM_BANDS * len(keys) and max(sizes) < 0.1 * sum(sizes)


def test_duplicate_texts_are_distributed_across_shards(spark, path):
    docs = documents(spark, [(doc_id, random_text(0, 80)) for doc_id in range(400)])
    shard_sizes = Counter(
        row.sequence_id >> 32
        for row in pack_sequences(docs, path, shard_bytes=50_000).collect()
    )
    assert max(shard_sizes.values()) < 0.25 * shard_sizes.total()


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_and_assigned_copy_numbers(
    spark, path, as_if_huge, doc_id
):
    docs = documents(
        spark,
        [
            *[(doc_id, random_text(0, 80))] * 400,
            (doc_id, "other"),
            (8, "twice"),
            (8, "twice"),
        ],
    )
    sequences = pack_sequences(docs, path, shard_bytes=50_000).collect()
    shard_sizes = Counter(row.sequence_id >> 32 for row in sequences)
    assert max(shard_sizes.values()) < 0.25 * shard_sizes.total()
    first_pieces = Counter(
        (piece.doc_id, piece["copy"])
        for row in sequences
        for piece in row.pieces
        if piece.start == 0
    )
    assert first_pieces == Counter(
        [*((doc_id, copy) for copy in range(400)), (doc_id, 0), (8, 0), (8, 1)]
    )


@pytest.mark.parametrize("rows", [1, 3])
def test_small_duplicate_groups_with_null_ids_are_assigned_copy_numbers(
    spark, path, rows
):
    (sequence,) = pack_sequences(
        documents(spark, [(None, "same")] * rows), path
    ).collect()
    assert [piece["copy"] for piece in sequence.pieces] == list(range(rows))


def test_packed_pieces_report_covers_all_tokens_with_minimal_padding(
    spark, sample_dir, ids_of
):
    encoded = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in stored(sample_dir, "documents")
    }
    pieces = sorted(packed_pieces(spark, sample_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        ids = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length].tobytes()
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert token_counts.total() > 0.995 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
