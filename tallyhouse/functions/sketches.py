"""Mergeable, bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

# 2 ** 14 registers or entries give a standard error of 0.8%.
SKETCH_BITS = 14

# Sketches of a whole table are merged within these shards first, so that no single task has to
# merge one sketch from every input partition.
SHARD_EXPR = "spark_partition_id() % 256"


def hll_sketch(column: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values."""
    return f"hll_sketch_agg({_hash_column(column)}, {SKETCH_BITS})"


def theta_sketch(column: str) -> str:
    """Return SQL for a theta sketch of the non-null values. It is larger than HLL but supports intersection."""
    return f"theta_sketch_agg({_hash_column(column)}, {SKETCH_BITS})"


def union_theta_sketches(sketch_column: str) -> str:
    """Return SQL for the union of a column of theta sketches."""
    return f"theta_union_agg({sketch_column}, {SKETCH_BITS})"


def _hash_column(column: str) -> str:
    """Return SQL that hashes non-null values, because sketches would otherwise skip empty strings."""
    return f"CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END"
