"""Compute token counts and token ids that exactly match the tokenizer library's output.

Texts are split at whitespace that no token can span, and the pieces are processed in batches of equal
byte size regardless of text length, so a very long text needs no more working memory than many short
ones. Most pieces are repeated words, so results are cached and only cache misses are tokenized.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    dictionary_encode,
    lengths_to_offsets,
    compute_fast_hashes,
    get_string_buffers,
)
from tallyhouse.llm.columns import sanitized_text
from tallyhouse.llm.workers import prepare_workers

BATCH_BYTES = 8 << 20
PIECES_PER_CALL = 1024
CACHE_BYTES = 16 << 20
# Appending copies the cache, so new pieces are buffered until they would grow it by this fraction.
CACHE_GROWTH = 0.2
POSITION_MASK = np.uint64((1 << 27) - 1)

# In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
TWO_BYTE_SPACE_LEAD = 0xC2
THREE_BYTE_SPACE_LEADS = range(0xE1, 0xE4)
SPACED_WORD_PATTERN = r"\A[ \n][^\pZ\pC]+\z"

# A byte-level pre-tokenizer keeps a space followed by Latin, Greek or Cyrillic letters in one piece,
# and always splits between a letter and a following punctuation mark or digit.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u03a3-\u03f5\u0400-\u0481"
PLAIN_WORD_PATTERN = rf"\A [{LETTERS}]+\z"
FIRST_MARK, LAST_MARK = "!", "?"
WORDS_PER_RUN = 128
# It maps each byte to a visible character: its Latin-1 character, or else the next free code point from 256.
IS_VISIBLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100])
BYTE_TO_UNICODE = np.where(
    IS_VISIBLE, np.arange(256), 255 + np.cumsum(~IS_VISIBLE)
).astype("<u2")

# Each tokenizer uses the first delimiter set for which splitting does not change the probe text's token ids.
SPLIT_DELIMITER_CANDIDATES = (b" \n", b" ")
PROBE_TEXT = " It's  a probe.\nLine two\n\nof 1234 5, café ΟΔΟΣ 漢字 \u0301x  <|endoftext|> </s> end?!\r\n\t'll \n "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text, excluding BOS, EOS and padding tokens.

    No shuffle is needed, and the Python workers return only counts. A null or empty text has 0 tokens.
    Rows are counted independently, so duplicates and null ids need no special handling. Empty input gives
    empty output. An existing ``n_tokens`` column is replaced, and all other columns pass through.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_path, batch_bytes)
    )

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.lengths(texts))

    return docs.withColumn("n_tokens", token_count(sanitized_text()))


class Encoder:
    """A broadcastable encoder for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary.

    It stores the file's contents, so only the driver needs access to the file.
    """

    def __init__(self, path: str, batch_bytes: int = BATCH_BYTES) -> None:
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
        self._vocabulary = Path(path).read_bytes()
        self._is_sentencepiece = path.endswith(".model")
        self._batch_bytes = batch_bytes

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        token_counts = np.zeros(len(texts), np.int64)
        for pieces, piece_offsets in self._batches(texts, self._cut_before):
            token_counts += np.diff(
                lengths_to_offsets(self._length_cache.get(pieces).to_numpy())[
                    piece_offsets
                ]
            )
        return token_counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = [np.empty(0, np.uint32)]
        token_counts = np.zeros(len(texts), np.int64)
        for pieces, piece_offsets in self._batches(
            texts, self._cut_before, self._word_tokenizer is not None
        ):
            data, offsets = get_string_buffers(self._id_cache.get(pieces))
            ids.append(data.view(np.uint32))
            token_counts += np.diff(offsets[piece_offsets]) // ids[-1].itemsize
        return np.concatenate(ids), token_counts

    def split(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into a list of dictionary-encoded pieces at ASCII whitespace that no token spans.

        Concatenating the pieces' token ids gives the text's ids, so a repeated piece only needs encoding once.
        """
        batches = [pa.array([], pa.large_string())]
        counts = np.zeros(len(texts), np.int64)
        for pieces, piece_offsets in self._batches(texts, self._cut_before):
            batches.append(pieces)
            counts += np.diff(piece_offsets)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), dictionary_encode(pa.concat_arrays(batches))
        )

    def _batches(
        self, texts: pa.Array, delimiters: bytes, split_punctuation: bool = False
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield batches of pieces, along with the offsets of each text's pieces within the batch."""
        texts = texts.cast(pa.large_string())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        start, end = int(offsets[0]), int(offsets[-1])
        batch_bounds = (
            np.linspace(start, end, -((start - end) // self._batch_bytes) + 1)
            .round()
            .astype(np.int64)
        )
        for low, high in pairwise(batch_bounds):
            ends = _find_piece_boundaries(
                np.frombuffer(data, np.uint8),
                offsets,
                low,
                high,
                delimiters,
                split_punctuation,
            )
            bounds = np.append(start, ends)
            start = bounds[-1]
            pieces = pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), data
            )
            if self._is_sentencepiece:
                # SentencePiece prepends a space to its input, so drop the one at the split point.
                pieces = pc.if_else(
                    np.isin(bounds[:-1], offsets),
                    pieces,
                    pc.utf8_slice_codeunits(pieces, 1),
                )
            yield pieces, np.searchsorted(bounds[:-1], offsets)

    @cached_property
    def _cut_before(self) -> bytes:
        added_tokens = (
            {} if self._is_sentencepiece else self._tokenizer.get_added_tokens_decoder()
        )
        probe = PROBE_TEXT + "".join(
            f"a {token.content} b " for token in added_tokens.values()
        )
        (expected_ids,) = self._encode_batch([probe])
        for delimiters in SPLIT_DELIMITER_CANDIDATES:
            pieces = [
                piece
                for batch, _ in self._batches(pa.array([probe]), delimiters)
                for piece in batch.to_pylist()
            ]
            if [
                token_id for ids in self._encode_batch(pieces) for token_id in ids
            ] == expected_ids:
                return delimiters
        return b""

    @cached_property
    def _tokenizer(self) -> Tokenizer | SentencePieceProcessor:
        if self._is_sentencepiece:
            return SentencePieceProcessor(model_proto=self._vocabulary, num_threads=1)
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        if self._is_sentencepiece:
            return self._tokenizer.encode(texts)
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _length_cache(self) -> _PieceCache:
        return _PieceCache(
            lambda pieces: _compute_in_batches(self._lengths_one_by_one, pieces)
        )

    @cached_property
    def _id_cache(self) -> _PieceCache:
        return _PieceCache(self._ids)

    def _lengths_one_by_one(self, pieces: pa.Array) -> pa.Array:
        return pa.array(map(len, self._encode_batch(pieces.to_pylist())), pa.int32())

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as one binary value, using the fastest exact strategy for that piece."""
        strategies = [
            self._ids_one_by_one,
            self._ids_in_one_run,
            self._ids_of_plain_words,
        ]
        strategy_indices = np.zeros(len(pieces), np.int8)
        if self._token_bytes is not None:
            strategy_indices[
                pc.match_substring_regex(pieces, SPACED_WORD_PATTERN).to_numpy(False)
            ] = 1
        if self._word_tokenizer is not None:
            strategy_indices[
                pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN).to_numpy(False)
            ] = 2
        used_indices = sorted({0, *np.unique(strategy_indices).tolist()})
        ids = pa.concat_arrays(
            [
                _compute_in_batches(
                    strategies[index], pieces.filter(strategy_indices == index)
                )
                for index in used_indices
            ]
        )
        values = ids.values.to_numpy()
        buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy().astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)
        return packed.take(
            np.argsort(np.argsort(strategy_indices, kind="stable"), kind="stable")
        )

    def _ids_one_by_one(self, pieces: pa.Array) -> pa.ListArray:
        return pa.array(self._encode_batch(pieces.to_pylist()), pa.list_(pa.uint32()))

    def _ids_in_one_run(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one string, which is twice as fast, then split the ids per word by byte length."""
        return self._told_apart(
            self._encode_batch(["".join(words.to_numpy(False))]), words
        )

    def _ids_of_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words that need no pre-tokenization. Skipping it is twice as fast as ``_ids_in_one_run``."""
        data, offsets = get_string_buffers(words)
        byte_level_text = BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        chunks = [
            byte_level_text[low:high]
            for low, high in pairwise([*offsets[:-1:WORDS_PER_RUN].tolist(), len(data)])
        ]
        encodings = self._word_tokenizer.encode_batch_fast(
            chunks, add_special_tokens=False
        )
        return self._told_apart([encoding.ids for encoding in encodings], words)

    def _told_apart(self, id_chunks: list[list[int]], words: pa.Array) -> pa.ListArray:
        ids = np.fromiter(chain.from_iterable(id_chunks), np.uint32)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)

    @cached_property
    def _word_tokenizer(self) -> Tokenizer | None:
        """A model-only tokenizer, or None unless it is a byte-level BPE that is exact on concatenated plain words."""
        if self._token_bytes is None:
            return None
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        if (
            not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            return None
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if not isinstance(model, BPE) or any(
            getattr(model, option) for option in unsupported_options
        ):
            return None
        wordlike_pattern = re.compile(
            rf"\A[ {LETTERS}]*\Z|[A-Za-z][{FIRST_MARK}-{LAST_MARK}]"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.single_word or wordlike_pattern.search(token.content)
            for token in added_tokens
        ):
            return None
        space, *non_ascii_chars = map(
            chr,
            BYTE_TO_UNICODE[[0x20, *(set(range(0x80, 0x100)) - {TWO_BYTE_SPACE_LEAD})]],
        )
        word_char_class = f"[A-Za-z{''.join(non_ascii_chars)}]"
        cross_word_pattern = re.compile(
            f"{space}?({word_char_class}+{space})+{word_char_class}*"
        )
        tokens = filter(
            None, map(model.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        return (
            None if any(map(cross_word_pattern.fullmatch, tokens)) else Tokenizer(model)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """The byte length of each token, indexed by id, or None unless the tokenizer preserves every input byte."""
        if (
            self._is_sentencepiece
            or self._tokenizer.normalizer is not None
            or self._cut_before != SPLIT_DELIMITER_CANDIDATES[0]
        ):
            return None
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        byte_lengths = np.array([len(token or "") for token in tokens])
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            if added_token.lstrip or added_token.rstrip:
                return None
            byte_lengths[token_id] = len(added_token.content.encode())
        return (
            byte_lengths
            if byte_lengths[self._encode_batch([PROBE_TEXT])[0]].sum()
            == len(PROBE_TEXT.encode())
            else None
        )


class _PieceCache:
    """A size-bounded, per-worker cache of results keyed by text piece."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._pieces = pa.array([], pa.large_string())
        self._results = compute(self._pieces)
        # Sorted keys, each with a piece's hash in the high bits and its position in the low bits.
        self._keys = np.empty(0, np.uint64)
        self._waiting: list[tuple[pa.Array, np.ndarray, pa.Array]] = []
        self._free_bytes = CACHE_BYTES

    def get(self, pieces: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(pieces)
        hashes = compute_fast_hashes(encoded.dictionary) & ~POSITION_MASK
        is_cached, positions = self._find(encoded.dictionary, hashes)
        misses = encoded.dictionary.filter(~is_cached)
        computed = self._compute(misses)
        results = pa.concat_arrays([self._results.take(positions), computed])
        self._remember(misses, hashes[~is_cached], computed)
        result_indices = (
            np.where(
                is_cached, is_cached.cumsum(), len(positions) + (~is_cached).cumsum()
            )
            - 1
        )
        return results.take(result_indices.take(encoded.indices.to_numpy()))

    def _find(
        self, pieces: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache hit mask and the hits' positions. Hash matches are verified by comparing the pieces."""
        if not len(self._keys):
            return np.zeros(len(pieces), bool), np.empty(0, np.int64)
        sort_order = np.argsort(hashes)
        positions = np.empty(len(pieces), np.int64)
        positions[sort_order] = (
            self._keys.take(
                np.searchsorted(self._keys, hashes[sort_order]), mode="clip"
            )
            & POSITION_MASK
        )
        is_cached = pc.equal(self._pieces.take(positions), pieces).to_numpy(False)
        return is_cached, positions[is_cached]

    def _remember(
        self, pieces: pa.Array, hashes: np.ndarray, results: pa.Array
    ) -> None:
        """Cache new results until the cache is full. Nothing is evicted, because common words appear early."""
        cumulative_bytes = lengths_to_offsets(
            pc.binary_length(pieces).to_numpy() + hashes.itemsize
        )
        num_admitted = (
            int(np.searchsorted(cumulative_bytes, self._free_bytes, "right")) - 1
        )
        self._free_bytes -= cumulative_bytes[num_admitted]
        if num_admitted:
            self._waiting.append(
                (pieces[:num_admitted], hashes[:num_admitted], results[:num_admitted])
            )
        num_pending = sum(len(batch) for batch, _, _ in self._waiting)
        if num_pending > CACHE_GROWTH * len(self._keys) or (
            num_pending and num_admitted < len(pieces)
        ):
            self._add(*zip(*self._waiting, strict=True))
            self._waiting = []

    def _add(
        self,
        pieces: Sequence[pa.Array],
        hashes: Sequence[np.ndarray],
        results: Sequence[pa.Array],
    ) -> None:
        self._pieces = pa.concat_arrays([self._pieces, *pieces])
        self._results = pa.concat_arrays([self._results, *results])
        keys = np.concatenate(hashes) | np.arange(
            len(self._keys), len(self._pieces), dtype=np.uint64
        )
        self._keys = np.concatenate([self._keys, keys])
        self._keys.sort()
        pa.default_memory_pool().release_unused()


def _compute_in_batches(
    compute: Callable[[pa.Array], pa.Array], pieces: pa.Array
) -> pa.Array:
    """Apply ``compute`` to all pieces in small batches to bound the memory used by the tokenizer's output."""
    starts = range(0, max(len(pieces), 1), PIECES_PER_CALL)
    return pa.concat_arrays(
        [compute(pieces[start : start + PIECES_PER_CALL]) for start in starts]
    )


def _find_piece_boundaries(
    data: np.ndarray,
    offsets: np.ndarray,
    low: int,
    high: int,
    delimiters: bytes,
    split_punctuation: bool,
) -> np.ndarray:
    """Return the text ends and safe split points between byte positions ``low`` and ``high``.

    It is safe to split before a single whitespace character between two visible ones. ``split_punctuation``
    also splits an ASCII letter from following punctuation or digits, so each suffix is not a new cache miss.
    """
    is_boundary = np.zeros(high - low + 1, bool)
    is_boundary[offsets[(offsets > low) & (offsets <= high)] - low] = True
    padded = np.pad(
        data[max(low - 3, 0) : high + 1],
        (max(3 - low, 0), max(high + 1 - len(data), 0)),
        "edge",
    )
    lag3, lag2, lag1, current, lead1 = (
        padded[shift:][: high - low] for shift in range(5)
    )
    may_follow_space = (lag2 == TWO_BYTE_SPACE_LEAD) | _in_range(
        lag3, THREE_BYTE_SPACE_LEADS
    )
    is_isolated = (lag1 > 0x20) & (lead1 > 0x20) & ~may_follow_space & ~is_boundary[1:]
    for delimiter in delimiters:
        is_boundary[:-1] |= (current == delimiter) & is_isolated
    if split_punctuation:
        follows_letter = _in_range(lag1 | 0x20, range(ord("a"), ord("z") + 1))
        is_boundary[:-1] |= follows_letter & _in_range(
            current, range(ord(FIRST_MARK), ord(LAST_MARK) + 1)
        )
    return np.flatnonzero(is_boundary) + low


def _in_range(data: np.ndarray, values: range) -> np.ndarray:
    return (data >= values.start) & (data < values.stop)
