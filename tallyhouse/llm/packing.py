"""Sequence packing that places related documents in the same context window.

Documents are partitioned into size-bounded shards by their rare words (see ``routing``), and each
shard builds a BM25 index. The first document in a window is the seed, and the window is filled with
its highest-ranked unused neighbours in the shard. A document that overflows is split and its
remainder seeds the next window, so only the last window of a shard needs padding.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import joined, lengths_to_offsets
from tallyhouse.llm.bm25 import Bm25Index
from tallyhouse.llm.columns import digest, sanitized_text
from tallyhouse.llm.routing import with_shards
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.workers import prepare_workers, release_memory
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.windows import SortedGroups, sum_before
from tallyhouse.sources.scratch import materialize

SHARD_BYTES = 8 << 20
# Tokenization uses many times the input size in memory, so shards are encoded in chunks of this size.
ENCODING_BYTES = 2 << 20
# Maximum rows per id routed to one shard together. Ids with more are pre-numbered and spread across shards.
MAX_COLOCATED_COPIES = 16

ID_BYTES = 4
SEQUENCE_SCHEMA = """sequence_id BIGINT, n_tokens BIGINT, input_ids BINARY, pieces ARRAY<STRUCT<
    doc_id: BIGINT, copy: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per packed sequence of up to ``window`` tokens, shuffling the text at most twice.

    ``input_ids`` holds little-endian uint32 token ids, padded to ``window`` with ``eos_id`` unless
    ``n_tokens`` is a power of two. Each entry in ``pieces`` maps ``length`` tokens from position ``start``
    of a document to an ``offset`` in the sequence. Every document ends with ``eos_id``, so null or empty
    text yields only that token. Long documents span multiple sequences.

    Duplicate rows are all packed, with a zero-based ``copy`` number. Up to ``MAX_COLOCATED_COPIES`` copies
    are excluded from each other's neighbour search; larger groups are spread across shards. A null
    ``doc_id`` is treated as a regular id. Ties between neighbours are broken by id, so the output is
    deterministic. Other columns are ignored, and empty input produces no sequences.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_path, ENCODING_BYTES)
    )

    def pack(key: tuple, shard: pa.Table) -> pa.Table:
        sequences = _pack_shard(key[0].as_py(), shard, encoder.value, window, eos_id)
        release_memory()
        return sequences

    return (
        _assign_shards(docs, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack, SEQUENCE_SCHEMA)
    )


def _pack_shard(
    shard_id: int, shard: pa.Table, encoder: Encoder, window: int, eos_id: int
) -> pa.Table:
    """Tokenize one shard and pack its documents into sequences."""
    shard = shard.sort_by([(name, "ascending") for name in ("doc_id", "text", "copy")])
    copy_numbers = _compute_copy_numbers(shard)
    doc_keys = pa.table(
        {
            "doc_id": shard["doc_id"],
            "copy": pc.coalesce(shard["copy"], pa.array(copy_numbers)),
        }
    )
    # Scan the text once: both token ids and BM25 terms are derived from its distinct segments.
    segments = encoder.split(shard["text"].combine_chunks())
    token_ids, lengths = joined(segments, *encoder.encode(segments.values.dictionary))
    release_memory()
    order = _compute_packing_order(
        shard["text"],
        segments,
        copy_numbers % MAX_COLOCATED_COPIES,
        lengths + 1,
        window,
    )
    tokens_by_doc = np.split(token_ids, lengths.cumsum()[:-1])
    eos = np.array([eos_id], np.uint32)
    token_stream = np.concatenate(
        [chunk for doc in order for chunk in (tokens_by_doc[doc], eos)]
    )
    pieces = _pieces(doc_keys.take(order), lengths[order] + 1, window)
    return _split_into_sequences(shard_id, token_stream, window, eos_id).append_column(
        "pieces", pieces
    )


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, ``text``, ``copy`` and ``shard``."""
    rows = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return with_shards(_number_hot_key_copies(rows), shard_bytes)


def _number_hot_key_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy`` for ids with too many rows for one shard, null otherwise. Hot key detection scans only ids."""
    keyed = rows.select("*", *alias_columns(key="struct(doc_id)"))
    hot_keys = materialize(
        keyed.groupBy("key").count().where(f"count > {MAX_COLOCATED_COPIES}"), "repeats"
    )
    max_count = hot_keys.selectExpr("max(count)").first()[0]
    if max_count is None:
        return rows.select("*", *alias_columns(copy="bigint(NULL)"))
    with_counts = join_dimension(keyed, hot_keys, "key")
    hot_rows = with_counts.where("count IS NOT NULL").withColumn(
        "key", struct("doc_id", digest(col("text")))
    )
    numbered = (
        SortedGroups.of(hot_rows, "key", ["doc_id"], max_count)
        .with_columns(copy=sum_before("1"))
        .rows
    )
    return union_all([with_counts.where("count IS NULL"), numbered]).select(
        *rows.columns, "copy"
    )


def _compute_copy_numbers(shard: pa.Table) -> np.ndarray:
    """Return each row's zero-based index among its duplicates. The shard must be sorted."""
    ids, texts = shard["doc_id"], shard["text"]
    # Nulls sort last, so any id after a null is also null.
    is_same_id = pc.coalesce(pc.equal(ids[1:], ids[:-1]), pc.is_null(ids[:-1]))
    is_duplicate = pc.and_(is_same_id, pc.equal(texts[1:], texts[:-1]))
    indices = np.arange(len(shard))
    return indices - np.maximum.accumulate(
        np.where(np.r_[False, is_duplicate.to_numpy()], 0, indices)
    )


def _compute_packing_order(
    texts: pa.ChunkedArray,
    segments: pa.LargeListArray,
    copy_numbers: np.ndarray,
    lengths: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return row indices in packing order: all first copies, then all second copies, and so on."""
    order, window_offset = [], 0
    for copy_number in range(copy_numbers.max() + 1):
        indices = np.flatnonzero(copy_numbers == copy_number)
        if copy_number:
            # Later copies may use only a few of the shard's segments, so they are split separately.
            corpus = texts.take(indices).combine_chunks()
        else:
            corpus = (
                segments
                if len(indices) == len(copy_numbers)
                else segments.take(indices)
            )
        order.append(
            indices[
                _fill_windows(
                    Bm25Index(corpus), lengths[indices].tolist(), window, window_offset
                )
            ]
        )
        window_offset = int(window_offset + lengths[indices].sum()) % window
    return np.concatenate(order)


def _fill_windows(
    index: Bm25Index, lengths: list[int], window: int, window_offset: int
) -> list[int]:
    """Order the documents greedily, starting in a window that already holds ``window_offset`` tokens."""
    is_unused = np.ones(len(lengths), bool)
    unused_docs = (doc for doc in range(len(lengths)) if is_unused[doc])
    order, seed = [], None
    while len(order) < len(lengths):
        for doc in (
            unused_docs
            if seed is None
            else chain(index.neighbours(seed, is_unused), unused_docs)
        ):
            is_unused[doc] = False
            order.append(doc)
            completed_windows, window_offset = divmod(
                window_offset + lengths[doc], window
            )
            if completed_windows or seed is None:
                seed = doc if window_offset else None
                break
    return order


def _pieces(docs: pa.Table, lengths: np.ndarray, window: int) -> pa.ListArray:
    """Split the concatenated documents at window boundaries and return the piece metadata for each window."""
    doc_offsets = lengths_to_offsets(lengths)
    window_starts = np.arange(0, doc_offsets[-1], window)
    boundaries = np.union1d(doc_offsets, window_starts)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    fields = {
        **{
            name: docs[name].take(doc_indices).combine_chunks()
            for name in docs.column_names
        },
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": lengths[doc_indices],
        "offset": starts % window,
    }
    list_offsets = np.append(np.searchsorted(starts, window_starts), len(starts))
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )


def _split_into_sequences(
    shard_id: int, token_stream: np.ndarray, window: int, pad_id: int
) -> pa.Table:
    """Split a shard's token stream into sequences. Sequence ids include ``shard_id`` to be globally unique."""
    starts = np.arange(0, len(token_stream), window)
    lengths = np.diff(starts, append=len(token_stream))
    if int(lengths[-1]).bit_count() > 1:
        token_stream = np.pad(
            token_stream, (0, window - lengths[-1]), constant_values=pad_id
        )
    offsets = pa.array(
        np.append(starts, len(token_stream)) * ID_BYTES, pa.int32()
    ).buffers()[1]
    ids = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, offsets, pa.py_buffer(np.asarray(token_stream, "<u4"))],
    )
    return pa.table(
        {
            "sequence_id": (shard_id << 32) + np.arange(len(starts)),
            "n_tokens": lengths,
            "input_ids": ids,
        }
    )
