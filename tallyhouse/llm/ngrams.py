"""Extract hashed character n-gram features from full texts as sparse matrix rows."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import slices_by_bytes

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS

# Slices are small enough that a row index and a feature index can be packed into 32 bits.
SLICE_BYTES = 128 << 10
CHARACTERS_AT_ONCE = 1 << 19
SEPARATOR_CODE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``size`` rows in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to sublinear TF-IDF weights, L2-normalized per row."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.bincount(self.rows, weights * weights, self.size))
        return replace(self, values=weights / np.where(norms > 0, norms, 1)[self.rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of each row with each row of a dense matrix."""
        return np.column_stack(
            [
                np.bincount(self.rows, self.values * vector[self.features], self.size)
                for vector in weights
            ]
        )


def count_ngrams(texts: pa.Array) -> Iterator[SparseRows]:
    """Count the n-grams in each text, yielding one sparse matrix per slice of the input.

    Letters are lowercased, each run of other characters is collapsed to one separator, and each text is
    padded with a separator at both ends.
    """
    for batch in slices_by_bytes(texts, SLICE_BYTES):
        codes, rows = _normalize_code_points(batch.to_pylist())
        starts = range(0, max(len(codes), 1), CHARACTERS_AT_ONCE)
        partial_counts = [
            np.unique(
                _hash_ngrams_to_cells(codes[start:], rows[start:]), return_counts=True
            )
            for start in starts
        ]
        cells, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        if len(partial_counts) > 1:
            cells, inverse_indices = np.unique(cells, return_inverse=True)
            counts = np.bincount(inverse_indices, counts)
        cells = cells.astype(np.int64)
        yield SparseRows(
            len(batch),
            cells >> FEATURE_BITS,
            cells & (NUM_FEATURES - 1),
            counts.astype(np.float32),
        )


def _normalize_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of all texts and the row index of each code point."""
    codes = _build_normalization_table()[
        np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
        )
    ]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    keep_mask = codes != SEPARATOR_CODE
    keep_mask[1:] |= (codes[:-1] != SEPARATOR_CODE) | (rows[1:] != rows[:-1])
    keep_mask[:1] = True
    return codes[keep_mask], rows[keep_mask]


def _hash_ngrams_to_cells(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a packed (row, feature) index for each n-gram starting in the first ``CHARACTERS_AT_ONCE`` characters."""
    hashes = np.zeros(min(len(codes), CHARACTERS_AT_ONCE), np.uint32)
    cells = []
    for offset in range(MAX_NGRAM_LENGTH):
        last_codes = codes[offset : offset + len(hashes)]
        hashes = (hashes[: len(last_codes)] ^ last_codes) * HASH_MULTIPLIER
        start_rows = rows[: len(last_codes)]
        packed = (start_rows << FEATURE_BITS) | (hashes >> (32 - FEATURE_BITS))
        cells.append(packed[start_rows == rows[offset : offset + len(last_codes)]])
        hashes ^= hashes >> 15
    return np.concatenate(cells)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to the separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in "LM"
            else SEPARATOR_CODE
        )
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)
