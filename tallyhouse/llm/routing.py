"""Assign documents to shards of equal byte size, co-locating similar documents.

Each text gets a MinHash signature of its rare words. Texts are sorted globally by the first MinHash,
then the second, and so on. A text that shares an LSH band with an earlier text moves to that text's
position, so near-duplicates are co-located even if their leading MinHashes differ. The sorted texts are
then split into equal byte ranges. The row hash only breaks ties between identical texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from xxhash import xxh3_64_intdigest

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import (
    to_binary_array,
    scramble,
    slices_by_bytes,
    get_string_buffers,
)
from tallyhouse.llm.bm25 import count_pairs, split_terms
from tallyhouse.llm.workers import release_memory
from tallyhouse.operators.joins import join_dimension, get_shuffle_partitions
from tallyhouse.operators.windows import SortedGroups, sum_before
from tallyhouse.sources.scratch import briefly_stored, materialize

# Fixed overhead added to each document's text size, which also bounds the row count per shard.
DOCUMENT_BYTES = 512
# A word is common if its document frequency exceeds both of these thresholds.
COMMON_WORD_MIN_FRACTION = 0.01
COMMON_WORD_MIN_DOCUMENTS = 16
# Hash counts are aggregated with at least one partition per this many bytes of documents.
BYTES_PER_PARTITION = 16 << 20
HASH_COUNT_DTYPE = np.dtype([("hash", "<i8"), ("count", "<i4")])
BAND_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("band", "<i8"), ("is_repeated", "?")])

NUM_BANDS = 24
HASHES_PER_BAND = 3
SLICE_BYTES = 8 << 20
MINHASH_MULTIPLIERS = scramble(
    np.arange(1, NUM_BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
).astype(np.uint32) | np.uint32(1)


def with_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column. ``text`` must not be null. Exact duplicate rows get the same shard."""
    keyed = df.withColumn("key", xxhash64(*df.columns))
    with briefly_stored(_build_word_sets(keyed), "words") as word_sets:
        num_documents, total_bytes = word_sets.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        num_partitions = max(
            get_shuffle_partitions(df), total_bytes // BYTES_PER_PARTITION
        )
        signatures = _compute_signatures(
            word_sets, _find_common_words(word_sets, num_documents, num_partitions)
        )
    positions = signatures.drop("bands").join(
        _min_candidate_positions(signatures, num_partitions), "key", "left"
    )
    positions = positions.select(
        "key",
        "size",
        "place",
        *alias_columns(line="0", leader="coalesce(leader, place)"),
    )
    ordered = SortedGroups.of(
        materialize(positions, "line"),
        "line",
        ["leader", "place", "key"],
        signatures.count(),
    )
    offsets = ordered.with_columns(start=sum_before("size")).rows
    shards = materialize(
        offsets.select("key", *alias_columns(shard=f"start DIV {shard_bytes}")),
        "shards",
    )
    return keyed.join(shards, "key").drop("key")


def _build_word_sets(df: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``size``, text hash (``own``) and packed distinct word hashes (``words``)."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.concat_arrays(
                [
                    _hash_distinct_words(chunk)
                    for chunk in slices_by_bytes(batch["text"], SLICE_BYTES)
                ]
            )
            yield batch.drop_columns("text").append_column("words", words)
        release_memory()

    texts = df.select(
        "key",
        "text",
        *alias_columns(
            size=f"bigint(octet_length(text)) + {DOCUMENT_BYTES}", own="hash(text)"
        ),
    )
    return texts.mapInArrow(
        hash_words, "key BIGINT, size BIGINT, own INT, words BINARY"
    )


def _compute_signatures(word_sets: DataFrame, common_words: pa.Array) -> DataFrame:
    """Compute the total ``size``, sort position (``place``) and LSH band hashes (``bands``) per ``key``."""
    common_words_bc = word_sets.sparkSession.sparkContext.broadcast(common_words)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = slices_by_bytes(batch["words"], SLICE_BYTES)
            minhashes = np.concatenate(
                [_compute_minhashes(chunk, common_words_bc.value) for chunk in chunks]
            )
            bands = np.zeros((len(batch), NUM_BANDS), np.uint64)
            for column in range(HASHES_PER_BAND):
                bands = scramble(bands + minhashes[:, column::HASHES_PER_BAND])
            prefixes = pa.array(
                [prefix.tobytes() for prefix in minhashes[:, :HASHES_PER_BAND]],
                pa.binary(),
            )
            band_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * NUM_BANDS, bands.view(np.int64).ravel()
            )
            yield batch.drop_columns("words").append_column(
                "topic", prefixes
            ).append_column("bands", band_lists)

    signatures = word_sets.mapInArrow(
        add_signatures,
        "key BIGINT, size BIGINT, own INT, topic BINARY, bands ARRAY<BIGINT>",
    )
    min_signature_expr = "min(struct(concat(topic, unhex(hex(own))) AS place, bands))"
    by_key = signatures.groupBy("key").agg(
        *alias_columns(size="sum(size)", first=min_signature_expr)
    )
    return materialize(by_key.select("key", "size", "first.*"), "signatures")


def _min_candidate_positions(signatures: DataFrame, num_partitions: int) -> DataFrame:
    """For each ``key`` with LSH candidates, return the minimum sort position among them and the key itself."""
    members = materialize(
        _find_band_collisions(signatures, num_partitions).join(
            signatures.select("key", "place"), "key"
        ),
        "band-members",
    )
    bands = members.groupBy("band").agg(
        *alias_columns(leader="min(place)", last="max(place)")
    )
    shared_bands = materialize(bands.where("leader < last").drop("last"), "bands")
    return (
        join_dimension(members, shared_bands, "band", "inner")
        .groupBy("key")
        .agg(*alias_columns(leader="min(leader)"))
    )


def _find_band_collisions(signatures: DataFrame, num_partitions: int) -> DataFrame:
    """Return the (``key``, ``band``) pairs for every band hash that occurs more than once."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_partition_band_entries(batch, num_partitions) for batch in batches)

    def find_collisions(partition: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(partition["holders"].to_numpy()), BAND_ENTRY_DTYPE
        )
        _, band_indices, counts = np.unique(
            entries["band"], return_inverse=True, return_counts=True
        )
        entries = entries[entries["is_repeated"] | (counts > 1)[band_indices]]
        return pa.table({name: entries[name].copy() for name in ("key", "band")})

    partitioned = signatures.select("key", "bands").mapInArrow(
        partition_batches, "part BIGINT, holders BINARY"
    )
    return partitioned.groupBy("part").applyInArrow(
        find_collisions, "key BIGINT, band BIGINT"
    )


def _partition_band_entries(
    batch: pa.RecordBatch, num_partitions: int
) -> pa.RecordBatch:
    """Pack a batch's band entries into one row per partition.

    Only a band's first entry needs to be compared across batches. The rest are already flagged as repeated
    and are partitioned by key, so that heavily duplicated texts do not cause partition skew.
    """
    keys = batch["key"].to_numpy().repeat(NUM_BANDS)
    bands = batch["bands"].flatten().to_numpy()
    _, first_indices, counts = np.unique(bands, return_index=True, return_counts=True)
    partition_keys = keys.copy()
    is_repeated = np.ones(len(keys), bool)
    partition_keys[first_indices], is_repeated[first_indices] = (
        bands[first_indices],
        counts > 1,
    )
    entry_partitions = _partition_ids(partition_keys, num_partitions)
    partition_ids, sizes = np.unique(entry_partitions, return_counts=True)
    entries = np.rec.fromarrays([keys, bands, is_repeated], BAND_ENTRY_DTYPE).take(
        np.argsort(entry_partitions)
    )
    return pa.record_batch(
        {
            "part": partition_ids,
            "holders": to_binary_array(entries, sizes).cast(pa.binary()),
        }
    )


def _find_common_words(
    word_sets: DataFrame, num_documents: int, num_partitions: int
) -> pa.Array:
    """Collect the common word hashes: at most ``1 / COMMON_WORD_MIN_FRACTION`` times the mean words per text.

    Each batch emits one row of counts per partition, because shuffling a row per hash costs more than counting.
    """
    threshold = max(COMMON_WORD_MIN_FRACTION * num_documents, COMMON_WORD_MIN_DOCUMENTS)

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.rec.fromarrays(
                np.unique(_unpack_word_hashes(batch["words"]), return_counts=True),
                HASH_COUNT_DTYPE,
            )
            partition_ids, sizes = np.unique(
                _partition_ids(counts["hash"], num_partitions), return_counts=True
            )
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "counts": to_binary_array(counts, sizes).cast(pa.binary()),
                }
            )

    def select_common_hashes(partition: pa.Table) -> pa.Table:
        counts = np.frombuffer(
            b"".join(partition["counts"].to_numpy()), HASH_COUNT_DTYPE
        )
        hashes = pc.dictionary_encode(counts["hash"].copy())
        totals = np.bincount(hashes.indices.to_numpy(), counts["count"])
        return pa.table({"hash": hashes.dictionary.filter(totals > threshold)})

    partial_counts = word_sets.select("words").mapInArrow(
        count_hashes, "part BIGINT, counts BINARY"
    )
    common_words = partial_counts.groupBy("part").applyInArrow(
        select_common_hashes, "hash BIGINT"
    )
    return pa.array([row.hash for row in common_words.collect()], pa.int64())


def _partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (hashes >> 32) * num_partitions >> 32


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    """Hash each text's distinct words and pack the hashes into one binary value per text."""
    doc_indices, word_ids, vocabulary = split_terms(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_numpy(False)),
        "<u8",
    )
    doc_indices, word_ids, _ = count_pairs(doc_indices, word_ids)
    return to_binary_array(
        hashes.take(word_ids), np.bincount(doc_indices, minlength=len(texts))
    ).cast(pa.binary())


def _unpack_word_hashes(word_sets: pa.Array) -> np.ndarray:
    return get_string_buffers(word_sets)[0].view("<i8")


def _compute_minhashes(word_sets: pa.Array, common_words: pa.Array) -> np.ndarray:
    """Compute a MinHash signature per word set from its rare words, or from all its words if none are rare."""
    hashes = _unpack_word_hashes(word_sets)
    doc_indices = np.repeat(
        np.arange(len(word_sets)), pc.binary_length(word_sets).to_numpy() // 8
    )
    is_rare = ~pc.is_in(hashes, common_words).to_numpy(False)
    selected = np.flatnonzero(
        is_rare | (np.bincount(doc_indices, is_rare, len(word_sets)) == 0)[doc_indices]
    )
    doc_indices = doc_indices[selected]
    values = hashes[selected].astype(np.uint32)
    starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    minhashes = np.zeros((len(word_sets), len(MINHASH_MULTIPLIERS)), "<u4")
    minhashes[doc_indices[starts]] = np.column_stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in MINHASH_MULTIPLIERS
        ]
    )
    return minhashes
