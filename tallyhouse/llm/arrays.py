"""Executor-side helpers for ragged arrays, stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead in bytes, so that slices of empty texts are also bounded in size.
ROW_BYTES = 64

BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

KEY_BYTES = 16
# Key padding, indexed by string length. Uses 0xFF because that byte never occurs in UTF-8.
KEY_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view("<u8")
# Chunk size that keeps the keys in the CPU cache between operations.
KEYS_PER_STEP = 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = lengths.cumsum()
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary view of the flat ``values``, with one entry per list of the given lengths."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def joined(
    texts: pa.LargeListArray, values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the values of each text's parts, returning the flat values and their count per text.

    Each text is a list of dictionary-encoded parts; ``values`` and ``lengths`` describe the dictionary entries.
    """
    data, offsets = get_string_buffers(
        to_binary_array(values, lengths).take(texts.flatten().indices)
    )
    return (
        data.view(values.dtype),
        np.diff(offsets[lengths_to_offsets(texts.value_lengths().to_numpy())])
        // values.itemsize,
    )


def slices_by_bytes(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split texts into one or more consecutive slices of about ``size`` bytes, exceeded by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    split_indices = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace, returning each word's text index and the dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return pc.list_parent_indices(word_lists).filter(
        is_word
    ).to_numpy(), pc.dictionary_encode(words).filter(is_word)


def split_words_with_whitespace(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the word count per text and the words, each including its trailing ASCII whitespace.

    The words are a zero-copy view of the input buffer.
    """
    data, offsets = get_string_buffers(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[offsets] = True
    is_boundary[:-1] &= ~is_space
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return np.diff(np.searchsorted(word_offsets, offsets)), words


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string array, which must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode(strings: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode UTF-8 strings by sorting. Matches Arrow's encoding but is faster at high cardinality."""
    keys = _to_integer_keys(strings)
    order = np.arange(len(strings))
    index_mask = (1 << len(strings).bit_length()) - 1
    chunks = [
        slice(start, start + KEYS_PER_STEP)
        for start in range(0, len(strings), KEYS_PER_STEP)
    ]
    for chunk in chunks:
        order[chunk] |= (
            scramble(keys[chunk, 0] ^ scramble(keys[chunk, 1])).view(np.int64)
            & ~index_mask
        )
    order.sort()
    is_first = np.ones(len(order), bool)
    is_first[1:] = (order[1:] ^ order[:-1]).view(np.uint64) > index_mask
    order &= index_mask

    group_starts = np.flatnonzero(is_first)
    first_indices = np.sort(order[group_starts])
    codes = np.empty(len(order), np.int32)
    codes[first_indices] = np.arange(len(first_indices))
    codes[order] = codes[order[group_starts]].repeat(
        np.diff(group_starts, append=len(order))
    )
    distinct_keys = keys.take(first_indices, axis=0)
    if all(
        np.array_equal(distinct_keys.take(codes[chunk], axis=0), keys[chunk])
        for chunk in chunks
    ):
        return pa.DictionaryArray.from_arrays(
            codes, strings.take(first_indices), safe=False
        )
    # Fall back to Arrow's implementation on a hash collision.
    return pc.dictionary_encode(strings)


def _to_integer_keys(strings: pa.Array) -> np.ndarray:
    """Map strings to collision-free integer pairs: padded bytes if short, padding and a dictionary index if long."""
    data, offsets = get_string_buffers(strings)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    keys = (
        np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,))[offsets[:-1]]
        .view("<u8")
        .reshape(-1, 2)
    )
    for start in range(0, len(keys), KEYS_PER_STEP):
        keys[start : start + KEYS_PER_STEP] |= KEY_PADDING.take(
            lengths[start : start + KEYS_PER_STEP], axis=0, mode="clip"
        )
    long_indices = np.flatnonzero(lengths > KEY_BYTES)
    keys[long_indices, 0], keys[long_indices, 1] = (
        KEY_PADDING[0, 0],
        pc.dictionary_encode(strings.take(long_indices)).indices.to_numpy(),
    )
    return keys


def compute_fast_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string using only its length and its first and last eight bytes."""
    data, offsets = get_string_buffers(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    masks = BYTE_MASKS.take(lengths, mode="clip")
    prefixes = uint64_windows[starts] & masks
    suffixes = uint64_windows[np.maximum(offsets[1:] - 8, starts)] & masks
    return scramble(
        scramble(prefixes) + suffixes + (lengths.view(np.uint64) << np.uint64(60))
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
