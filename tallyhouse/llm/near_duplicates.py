"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. The distinct texts are assigned to LSH buckets using banded
BagMinHash signatures. Buckets with the same minimum key are merged into a *candidate group* to avoid
verifying a pair once per band. Each task computes exact multiset intersections for a bounded block of a
group and returns a spanning forest rather than all similar pairs. The connected components are the clusters.

Groups too large for one block are split without dropping any candidates. If such a group is a single
cluster, overlapping blocks connect it in linear time. If it is caused by shared boilerplate, prefix
filtering on its members' rarest shingles breaks it up. The remaining candidates are compared one tile
(pair of blocks) at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, struct

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import slices_by_bytes
from tallyhouse.llm.bagminhash import compute_lsh_buckets, build_shingle_bags
from tallyhouse.llm.columns import join_lookup, digest, sanitized_text
from tallyhouse.llm.overlaps import LINKS_SCHEMA, find_spanning_links
from tallyhouse.llm.workers import prepare_workers, release_memory
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

BAND_ROWS = 4
# The band count is chosen so that a pair exactly at the threshold shares no bucket with at most this probability.
MISS_PROBABILITY = 1e-6
SLICE_BYTES = 256 << 10

TEXTS_PER_BLOCK = 512
# A text occupies one extra slot in a block per this many shingles.
SHINGLES_PER_SLOT = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add ``class_id`` (the minimum ``doc_id`` in the document's cluster) and ``class_size`` (its row count).

    Two documents are in the same cluster if they are connected by a chain of pairs with a similarity of at
    least ``threshold``. Words are compared exactly. A text shorter than one shingle only matches texts with
    the same words, and all texts with no words, including nulls, form one cluster.

    Clustering depends only on the text, so ids may be duplicated or null. A cluster with only null ids has
    a null ``class_id``. Texts are never truncated. Empty input gives empty output, and input columns are
    preserved unless they are named ``class_id`` or ``class_size``.
    """
    clusters, signatures = _cluster_distinct_texts(
        docs, threshold, shingle_size, block_texts
    )
    return join_lookup(
        docs,
        digest(sanitized_text()),
        clusters.select("key", "class_id", "class_size"),
        skew_from=signatures,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the one with the minimum ``doc_id``."""
    clusters, _ = _cluster_distinct_texts(
        docs, threshold, shingle_size, TEXTS_PER_BLOCK
    )
    representatives = clusters.where("is_leader").select(
        *alias_columns(identity="struct(class_id AS doc_id, key)")
    )
    dedup_key = struct("doc_id", digest(sanitized_text()).alias("key"))
    rows = docs.select(dedup_key.alias("identity"), struct("*").alias("row"))
    return (
        rows.dropDuplicates(["identity"])
        .join(representatives, "identity", "left_semi")
        .select("row.*")
    )


def _cluster_distinct_texts(
    docs: DataFrame, threshold: float, shingle_size: int, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster of each distinct text by its digest ``key``, and a narrow table with every row's key."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepare_workers(docs.sparkSession)
    keyed = docs.select(
        "doc_id", digest(sanitized_text()).alias("key"), sanitized_text().alias("text")
    )
    signatures = keyed.select(
        "doc_id",
        "key",
        _compute_signature(col("text"), shingle_size, threshold).alias("signature"),
    )
    signatures = materialize(signatures, "signatures")
    texts = signatures.groupBy("key").agg(
        *alias_columns(
            first_id="min(doc_id)", copies="count(*)", signature="first(signature)"
        )
    )
    texts = materialize(
        texts.select("key", "first_id", "copies", "signature.*"), "distinct-texts"
    )

    members = _assign_bucket_anchors(
        texts.select("key", "places", explode("buckets").alias("bucket"))
    )
    # Exact duplicates are combined map-side, before the shuffle, so a heavily duplicated text cannot cause skew.
    candidates = (
        keyed.select("key", "text")
        .dropDuplicates(["key"])
        .join(members.select("key").distinct(), "key")
    )
    shingles = materialize(
        candidates.select(
            "key", _build_shingle_set(col("text"), shingle_size).alias("shingles")
        ),
        "shingles",
    )
    components = _find_verified_components(members, shingles, threshold, block_texts)

    labelled = materialize(
        _with_components(texts.select("key", "first_id", "copies"), components),
        "text-classes",
    )
    representative = "min(struct(first_id IS NULL, first_id, key))"
    cluster_stats = labelled.groupBy("component").agg(
        *alias_columns(leader=representative, class_size="sum(copies)")
    )
    clusters = join_dimension(labelled, cluster_stats, "component")
    return (
        clusters.select(
            "key",
            "class_size",
            *alias_columns(class_id="leader.first_id", is_leader="leader.key = key"),
        ),
        signatures,
    )


def _compute_signature(text: Column, shingle_size: int, threshold: float) -> Column:
    """Compute a text's LSH bucket for each band and the number of block slots it occupies (``places``)."""
    num_bands = math.ceil(
        math.log(MISS_PROBABILITY)
        / math.log(max(1 - threshold**BAND_ROWS, MISS_PROBABILITY))
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, shingle_size)
        buckets = compute_lsh_buckets(bags, num_bands, BAND_ROWS).ravel()
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(bags.size + 1) * num_bands, buckets
        )
        return pa.StructArray.from_arrays(
            [1 + bags.totals() // SHINGLES_PER_SLOT, bucket_lists],
            ["places", "buckets"],
        )

    @arrow_udf("places BIGINT, buckets ARRAY<BIGINT>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [compute_signatures(batch) for batch in slices_by_bytes(texts, SLICE_BYTES)]
        )

    return signature_udf(text)


def _build_shingle_set(text: Column, shingle_size: int) -> Column:
    @arrow_udf("ARRAY<BIGINT>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [
                build_shingle_bags(batch, shingle_size).as_sets()
                for batch in slices_by_bytes(texts, SLICE_BYTES)
            ]
        )

    return shingle_set_udf(text)


def _assign_bucket_anchors(entries: DataFrame) -> DataFrame:
    """Pair each text with the ``anchor`` (minimum key) of every bucket it shares with another text."""
    buckets = entries.groupBy("bucket").agg(
        *alias_columns(anchor="min(key)", texts="count(*)")
    )
    shared_buckets = materialize(buckets.where("texts > 1").drop("texts"), "buckets")
    return materialize(
        join_dimension(entries, shared_buckets, "bucket", "inner")
        .drop("bucket")
        .distinct(),
        "neighbourhoods",
    )


def _find_verified_components(
    members: DataFrame, shingles: DataFrame, threshold: float, block_texts: int
) -> DataFrame:
    """Find the connected components of all similar pairs that share a candidate group."""

    def verify_candidates(assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        tiles = join_dimension(assignments, shingle_sets, "key", "inner").groupBy(
            "anchor", "tile"
        )
        return tiles.applyInArrow(
            lambda tile: find_spanning_links(tile, threshold), LINKS_SCHEMA
        )

    block_counts = members.groupBy("anchor").agg(
        *alias_columns(blocks=f"ceil(sum(places) / {block_texts})")
    )
    members = materialize(
        join_dimension(members, block_counts, "anchor"), "neighbourhoods"
    )
    components = materialize(
        connected_components(
            verify_candidates(_assign_overlapping_blocks(members), shingles)
        ),
        "components",
    )

    oversized = _with_components(members.where("blocks > 1"), components)
    disconnected = (
        oversized.groupBy("anchor")
        .agg(*alias_columns(is_divided="min(component) <> max(component)"))
        .where("is_divided")
    )
    disconnected = materialize(disconnected, "crowds")
    if disconnected.isEmpty():
        return components
    unresolved = (
        join_dimension(members, disconnected, "anchor", "inner")
        .select("key", "places")
        .distinct()
    )
    unresolved = materialize(unresolved.join(shingles, "key"), "shingles")
    regrouped = _assign_bucket_anchors(_build_prefix_buckets(unresolved, threshold))
    links = verify_candidates(
        _build_remaining_block_pairs(
            _with_components(regrouped, components), block_texts
        ),
        unresolved.drop("places"),
    )
    return connected_components(components.union(links))


def _with_components(texts: DataFrame, components: DataFrame) -> DataFrame:
    joined = texts.join(components.withColumnRenamed("node", "key"), "key", "left")
    return joined.withColumn("component", coalesce("component", "key"))


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Partition each oversized group with two independent hashes, so that a large cluster connects all its blocks."""
    block_ids = "array(pmod(xxhash64(anchor, key), blocks), blocks + pmod(xxhash64(key, anchor, 1), blocks))"
    return members.select(
        "anchor",
        "key",
        *alias_columns(
            component="key", tile=f"explode(if(blocks = 1, array(0L), {block_ids}))"
        ),
    )


def _build_prefix_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Bucket texts by their rarest shingles using prefix filtering.

    Under any fixed ordering, the prefixes of two similar sets share at least one element.
    """
    prefix_length = f"int(size(shingles) * (1 - {threshold}D) + 1e-6) + 1"
    entries = texts.select(
        "key",
        "places",
        *alias_columns(prefix=prefix_length, bucket="explode(shingles)"),
    )
    frequencies = materialize(
        entries.groupBy("bucket").count().where("count > 1"), "shingle-counts"
    )
    by_frequency = "sort_array(collect_list(struct(count, bucket)))"
    ranked = (
        join_dimension(entries, frequencies, "bucket")
        .groupBy("key", "places", "prefix")
        .agg(*alias_columns(ranked=by_frequency))
    )
    prefixes = ranked.selectExpr("key", "places", "inline(slice(ranked, 1, prefix))")
    return materialize(prefixes.where("count > 1").drop("count"), "rare-shingles")


def _build_remaining_block_pairs(members: DataFrame, block_texts: int) -> DataFrame:
    """Build block pairs that cover every pair in a group, except pairs within its largest component."""
    members = materialize(members, "neighbourhoods")
    component_sizes = members.groupBy("anchor", "component").agg(
        *alias_columns(places="sum(places)")
    )
    layouts = component_sizes.groupBy("anchor").agg(
        *alias_columns(
            core="max(struct(places, component)).component",
            core_blocks=f"ceil(max(places) / {block_texts})",
            stray_blocks=f"ceil((sum(places) - max(places)) / {block_texts})",
        )
    )
    key_hash = "xxhash64(anchor, key)"
    block = f"if(component = core, stray_blocks + pmod({key_hash}, core_blocks), pmod({key_hash}, stray_blocks))"
    other_block = (
        "explode(sequence(0, stray_blocks + if(component = core, 0, core_blocks) - 1))"
    )
    with_layout = join_dimension(
        members, layouts.where("stray_blocks > 0"), "anchor", "inner"
    )
    paired = with_layout.select(
        "anchor", "key", "component", *alias_columns(block=block, other=other_block)
    ).where("block <> other")
    tile_id = "shiftleft(least(block, other), 32) + greatest(block, other)"
    return paired.select("anchor", "key", "component", *alias_columns(tile=tile_id))
