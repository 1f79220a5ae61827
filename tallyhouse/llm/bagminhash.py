"""Bags (multisets) of word shingles and their BagMinHash signatures.

The signature follows Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights
are discretised into unit levels, each level of each element has a Poisson process, and each point is
assigned to a random slot. A slot keeps the minimum arrival time over the levels up to each element's
weight. The probability that two bags match in a slot is then exactly their weighted Jaccard similarity.

To avoid iterating over every level, levels are grouped into the tiers 1, 2, 3-4, 5-8 and so on. Each
tier has one process whose rate is the sum of its levels' rates, and a point's level is chosen by
bisecting the tier with one random bit per split. The cost per element is logarithmic in its weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    scramble,
    split_words,
)

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
STRIDE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Bags:
    """A batch of ``size`` multisets, storing a bag index, hash and count for each distinct element of each bag."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the size of each bag, including duplicates."""
        return np.bincount(self.owners, self.counts, self.size).astype(np.int64)

    def as_sets(self) -> pa.ListArray:
        """Expand each bag to a set with one member per occurrence, so set overlap equals multiset overlap."""
        occurrence_indices = concat_ranges(
            np.zeros_like(self.counts), self.counts
        ).astype(np.uint64)
        members = np.repeat(self.elements, self.counts) + occurrence_indices * STRIDE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.totals()), members.view(np.int64)
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build a bag of ``shingle_size``-word shingles per text. A shorter or empty text produces one shingle."""
    text_indices, words = split_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.zeros(len(text_indices) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + shingle_size * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes *= STRIDE
        window_hashes += padded[shift : shift - shingle_size]

    word_counts = np.bincount(text_indices, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    shingles = scramble(
        window_hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts
            )
        ]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1]] = True
    first_indices = np.flatnonzero(is_first)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    return Bags(
        len(texts),
        text_indices[first_indices],
        shingles[first_indices],
        np.diff(first_indices, append=len(shingles)),
    )


def signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute one BagMinHash signature row per bag, holding the minimum arrival time in each slot."""
    # Run one Poisson process per element and tier that its weight at least partly covers.
    tier_counts = np.frexp(bags.counts - 1)[1].astype(np.int64) + 1
    tiers = concat_ranges(np.zeros_like(tier_counts), tier_counts)
    levels_below = (1 << tiers) >> 1
    bag_indices, rates = np.repeat(bags.owners, tier_counts), np.maximum(
        levels_below, 1
    )
    remaining_weights = np.repeat(bags.counts, tier_counts) - levels_below
    seeds = scramble(np.repeat(bags.elements, tier_counts) + tiers.astype(np.uint64))

    min_times = np.full((bags.size, num_slots), np.inf)
    last_times = np.zeros(len(seeds))
    num_draws = 0
    while len(seeds):
        # Double the draw count on the same schedule for every bag, so identical points get identical times.
        draw_indices = np.arange(
            num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64
        )[:, None]
        num_draws += len(draw_indices)
        random_bits = scramble(seeds + draw_indices * STRIDE)
        uniform = ((random_bits >> np.uint64(12)).view(np.int64) + 0.5) / 2.0**52
        arrival_times = last_times - np.cumsum(np.log(uniform), axis=0) / rates

        selector_bits = (scramble(random_bits) >> np.uint64(1)).view(np.int64)
        is_within_weight = (selector_bits & (rates - 1)) < remaining_weights
        flat_indices = bag_indices * num_slots + (
            (selector_bits >> 32) * num_slots >> 31
        )
        np.minimum.at(
            min_times.ravel(),
            flat_indices.ravel(),
            np.where(is_within_weight, arrival_times, np.inf).ravel(),
        )

        # Drop processes that have passed their bag's largest slot value, as they cannot change the signature.
        is_active = arrival_times[-1] < min_times.max(axis=1)[bag_indices]
        seeds, bag_indices, rates, remaining_weights, last_times = (
            array[is_active]
            for array in (
                seeds,
                bag_indices,
                rates,
                remaining_weights,
                arrival_times[-1],
            )
        )
    return min_times


def compute_lsh_buckets(bags: Bags, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one row of LSH bucket hashes per bag, with one hash per band of ``rows_per_band`` slots."""
    banded_signatures = (
        signatures(bags, num_bands * rows_per_band)
        .view(np.uint64)
        .reshape(bags.size, num_bands, rows_per_band)
    )
    return scramble(banded_signatures).sum(axis=2).view(np.int64)
