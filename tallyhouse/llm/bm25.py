"""An inverted index with BM25 weights over one shard of documents."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    joined,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
    split_words_with_whitespace,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

# Terms in more than this fraction of documents are faster to score as dense rows than as posting lists.
DENSE_TERM_FRACTION = 0.125
# The equivalent threshold for approximate (float32) scoring.
APPROX_SCORING_FRACTION = 0.0625
FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
# Batch scoring is faster than per-seed scoring, so precompute the score matrix if it fits in this budget.
ALL_SCORES_BYTES = 48 << 20
PAIRS_PER_STEP = 1 << 15
# Tokenization uses many times the memory of its input, so texts are processed in slices.
SLICE_BYTES = 2 << 20


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return each token's document index, each token's term ID, and the vocabulary.

    Terms are lowercased and stripped of surrounding punctuation. Each text is either a string or a list of
    dictionary-encoded chunks split at ASCII whitespace, in which case each distinct chunk is tokenized only once.
    """
    is_chunked = pa.types.is_large_list(texts.type)
    token_counts, token_batches = [], []
    for batch in slices_by_bytes(
        texts.values.dictionary if is_chunked else texts, SLICE_BYTES
    ):
        counts, words = split_words_with_whitespace(pc.utf8_lower(batch))
        token_counts.append(counts)
        token_batches.append(
            pc.ascii_trim(words, string.punctuation + string.whitespace).cast(
                batch.type
            )
        )
    terms = pc.dictionary_encode(pa.concat_arrays(token_batches))
    term_ids = terms.indices.to_numpy()
    token_counts = np.concatenate(token_counts)
    if is_chunked:
        term_ids, token_counts = joined(texts, term_ids, token_counts)
    return (
        np.repeat(np.arange(len(texts), dtype=np.int32), token_counts),
        term_ids,
        terms.dictionary,
    )


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two integer arrays and their counts. Values must be in [0, 2**31)."""
    first_bits, second_bits = (
        int(values.max(initial=0)).bit_length() for values in (first, second)
    )
    # 32-bit keys sort twice as fast as 64-bit keys.
    keys = first.astype(np.int32 if first_bits + second_bits < 32 else np.int64)
    keys <<= second_bits
    keys |= second
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    distinct_keys = keys.take(boundaries[:-1])
    return (
        distinct_keys >> second_bits,
        distinct_keys & ((1 << second_bits) - 1),
        np.diff(boundaries),
    )


class Bm25Index:
    """Index for finding similar documents within a shard. Accepts the same input formats as ``split_terms``."""

    def __init__(self, texts: pa.Array) -> None:
        self._size = size = len(texts)
        self._frequencies, self._docs, self._weights = _build_postings(texts)
        self._term_starts = lengths_to_offsets(self._frequencies)
        self._terms_of = _build_forward_index(self._frequencies, self._docs, size)
        self._exact, self._rough = self._dense_rows(
            DENSE_TERM_FRACTION, np.float64
        ), self._dense_rows(APPROX_SCORING_FRACTION, np.float32)
        self._all_scores = (
            self._score_all()
            if size * size * np.float32().itemsize <= ALL_SCORES_BYTES
            else None
        )

    def neighbours(self, seed: int, is_unused: np.ndarray) -> Iterator[int]:
        """Yield unused documents that share a term with ``seed``, by descending score and then ascending index.

        The query consists of all the seed's terms. The caller marks each document as used before requesting the next.
        """
        approx_scores = (
            self._score_one(seed)
            if self._all_scores is None
            else self._all_scores[seed]
        ) * is_unused

        # Use float32 scores while the top score leads by more than the rounding error, then fall back to float64.
        tie_ratio = 1 - 2 * (len(self._terms_of[seed]) + 1) * FLOAT32_EPSILON
        best = int(approx_scores.argmax())
        while (best_score := approx_scores[best]) > 0:
            approx_scores[best] = 0
            if (
                approx_scores[second := int(approx_scores.argmax())]
                >= best_score * tie_ratio
            ):
                approx_scores[best] = best_score
                break
            yield best
            best = second

        term_to_row, dense_weights = self._exact
        scores, rows = self._sparse_scores(seed, term_to_row)
        for row in rows.tolist():
            scores += dense_weights[row]
        scores *= approx_scores > 0
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            yield best

    def _score_one(self, seed: int) -> np.ndarray:
        """Score every document against ``seed`` with at least float32 precision."""
        term_to_row, dense_weights = self._rough
        scores, rows = self._sparse_scores(seed, term_to_row)
        return scores + dense_weights.take(rows, axis=0).sum(axis=0)

    def _score_all(self) -> np.ndarray:
        """Compute the float32 score matrix, with one row per seed."""
        term_to_row, dense_weights = self._rough
        scores = np.sign(dense_weights).T @ dense_weights
        sparse_terms = np.flatnonzero(term_to_row < 0)
        doc_freqs = self._frequencies[sparse_terms]
        # Terms with the same document frequency produce the same number of (seed, document) pairs, so batch them.
        for doc_freq in np.unique(doc_freqs).tolist():
            starts = self._term_starts[sparse_terms[doc_freqs == doc_freq]]
            batch_size = PAIRS_PER_STEP // doc_freq**2 + 1
            for offset in range(0, len(starts), batch_size):
                postings = starts[offset : offset + batch_size, None] + np.arange(
                    doc_freq
                )
                doc_ids = self._docs[postings].astype(np.intp)
                weights = self._weights[postings].astype(np.float32)
                pair_indices = doc_ids[:, :, None] * self._size + doc_ids[:, None, :]
                np.add.at(
                    scores.ravel(),
                    pair_indices.ravel(),
                    weights.repeat(doc_freq, axis=0).ravel(),
                )
        return scores

    def _dense_rows(self, share: float, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return a term-to-row map (-1 if sparse) and a weight matrix for terms in over ``share`` of the documents."""
        is_dense = self._frequencies > share * self._size
        posting_mask = is_dense.repeat(self._frequencies)
        dense_weights = np.zeros((is_dense.sum(), self._size), dtype)
        dense_weights[
            np.arange(len(dense_weights)).repeat(self._frequencies[is_dense]),
            self._docs[posting_mask],
        ] = self._weights[posting_mask]
        return (
            np.where(is_dense, is_dense.cumsum() - 1, -1).astype(np.int32),
            dense_weights,
        )

    def _sparse_scores(
        self, seed: int, term_to_row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores from the sparse terms of ``seed`` and the row indices of its dense terms."""
        rows = term_to_row.take(self._terms_of[seed])
        sparse_terms = self._terms_of[seed][rows < 0]
        postings = concat_ranges(
            self._term_starts.take(sparse_terms), self._frequencies.take(sparse_terms)
        )
        scores = np.bincount(self._docs[postings], self._weights[postings], self._size)
        return scores.astype(float, copy=False), rows[rows >= 0]


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shared term's document frequency, and the postings' document IDs and weights ordered by term."""
    size = len(texts)
    doc_ids, term_ids, _ = split_terms(texts)
    term_ids, doc_ids, term_freqs = count_pairs(term_ids, doc_ids)
    doc_lengths = np.bincount(doc_ids, term_freqs, size)
    doc_freqs = np.bincount(term_ids)

    # Drop terms that occur in only one document, since they cannot match a neighbour.
    shared_postings = np.flatnonzero(np.repeat(doc_freqs > 1, doc_freqs))
    doc_freqs = doc_freqs[doc_freqs > 1]
    doc_ids = doc_ids[shared_postings]
    term_freqs = term_freqs[shared_postings]

    length_norm = K1 * (1 - B + B * doc_lengths * size / max(doc_lengths.sum(), 1))
    idf = np.log1p((size - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf.repeat(doc_freqs)
        * term_freqs
        * (K1 + 1)
        / (term_freqs + length_norm.take(doc_ids))
    )
    return doc_freqs, doc_ids.astype(np.min_scalar_type(size)), weights


def _build_forward_index(
    doc_freqs: np.ndarray, doc_ids: np.ndarray, size: int
) -> list[np.ndarray]:
    """Convert posting lists into an array of sorted term IDs for each of the ``size`` documents."""
    term_ids = np.arange(len(doc_freqs), dtype=np.int32).repeat(doc_freqs)[
        np.argsort(doc_ids, kind="stable")
    ]
    return [
        term_ids[start:end]
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(doc_ids, minlength=size)).tolist()
        )
    ]
