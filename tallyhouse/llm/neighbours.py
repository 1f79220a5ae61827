"""Exact nearest neighbour search by inner product, using a block matrix join with int8 quantisation.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a tile. Multiplying a
tile's int8 codes estimates every score with a known error bound. Pairs whose upper bound is below the
k-th largest lower bound are pruned, and the few that remain are rescored from the original vectors.
A heap then merges each query's results across tiles. The bounds always hold, so no neighbour is missed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.workers import prepare_workers

BLOCK_ROWS = 8192
# These two batch sizes limit the working memory per tile.
QUERY_BATCH_SIZE = 128
PRODUCTS_PER_BATCH = 1 << 20

INT8_MAX = 127
# A sum of this many int8 products stays below 2**24, so it is exact in float32, which is much faster than int32.
MAX_EXACT_DIMENSIONS = 1024
ROUNDING_TOLERANCE = 1e-9

TOP_K_SCHEMA = "query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs must have ``vec_id`` and ``embedding``. Ties go to the smaller id, and a query never matches
    its own id. Rows are skipped if the id is null, or if the vector is null, all zeros, or contains a null
    or non-finite value. Duplicate ids are deduplicated, keeping the vector that sorts first. Only vectors of
    the same dimension are compared. Other columns are ignored, and the result is empty if either input is.
    """
    prepare_workers(queries.sparkSession)
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_tile_rows, num_tile_columns = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def assign_tiles(vectors: DataFrame, **tile_exprs: str) -> DataFrame:
        deduplicated = vectors.groupBy("vec_id").agg(
            *alias_columns(embedding="min(embedding)")
        )
        return deduplicated.select(
            "*", *alias_columns(dimensions="size(embedding)", **tile_exprs)
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(query_block, candidate_block, k), TOP_K_ARROW_SCHEMA
        )

    hashed_block = "int(pmod(xxhash64(vec_id), {}))"
    all_blocks = "explode(sequence(0, {} - 1))"
    left = assign_tiles(
        queries,
        tile_row=hashed_block.format(num_tile_rows),
        tile_column=all_blocks.format(num_tile_columns),
    )
    right = assign_tiles(
        candidates,
        tile_row=all_blocks.format(num_tile_rows),
        tile_column=hashed_block.format(num_tile_columns),
    )
    tile_keys = ["dimensions", "tile_row", "tile_column"]
    tile_results = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search, TOP_K_SCHEMA)
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(lambda batches: _merge_top_k(batches, k), TOP_K_SCHEMA)
    ranked = merged.selectExpr(
        "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, found)"
    )
    return ranked.select(
        "query_id",
        *alias_columns(rank="place + 1", vec_id="found.vec_ids", score="found.scores"),
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors stored as int8 codes, with a scale, norm and quantisation error norm for each vector."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / INT8_MAX
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled)
        norms, errors = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(
            codes.astype(np.int8), scales, norms, errors + ROUNDING_TOLERANCE * norms
        )

    def score_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of every pair, using Cauchy-Schwarz."""
        estimates = np.zeros((len(self.codes), len(other.codes)))
        for start in range(0, self.codes.shape[1], MAX_EXACT_DIMENSIONS):
            dims = slice(start, start + MAX_EXACT_DIMENSIONS)
            estimates += (
                self.codes[:, dims].astype(np.float32)
                @ other.codes[:, dims].astype(np.float32).T
            )
        estimates *= np.outer(self.scales, other.scales)
        margins = np.column_stack([self.norms + self.errors, self.errors]) @ np.stack(
            [other.errors, other.norms]
        )
        return estimates - margins, estimates + margins


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("vec_id")
    flat_values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), flat_values.astype(np.float64).reshape(
        len(block), -1
    )


def _search_tile(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query in one tile."""
    if not len(query_block) or not len(candidate_block):
        return
    all_query_ids, all_queries = _unpack_block(query_block)
    candidate_ids, candidates = _unpack_block(candidate_block)
    quantised = QuantisedVectors.of(candidates)
    kth = min(k, len(candidate_ids))
    for start in range(0, len(all_queries), QUERY_BATCH_SIZE):
        query_ids, queries = (
            values[start : start + QUERY_BATCH_SIZE]
            for values in (all_query_ids, all_queries)
        )
        lower_bounds, upper_bounds = QuantisedVectors.of(queries).score_bounds(
            quantised
        )
        is_self_match = query_ids[:, None] == candidate_ids
        lower_bounds[is_self_match] = -np.inf
        lower_bounds.partition(-kth, axis=1)
        rows, columns = np.nonzero(
            (upper_bounds >= lower_bounds[:, [-kth]]) & ~is_self_match
        )

        scores = _compute_exact_scores(queries, rows, candidates, columns)
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_k = np.lexsort((columns, -scores, rows))[ranks < k]
        matched_rows, offsets = np.unique(rows[top_k], return_index=True)
        offsets = np.append(offsets, len(top_k))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (candidate_ids[columns[top_k]], scores[top_k])
        ]
        yield pa.record_batch(
            [query_ids[matched_rows], *list_arrays], TOP_K_ARROW_SCHEMA
        )


def _compute_exact_scores(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so that equal vectors get identical scores in every tile."""
    scores = np.empty(len(rows))
    batch_size = max(1, PRODUCTS_PER_BATCH // candidates.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            queries[rows[batch]] * candidates[columns[batch]], axis=1
        )[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge a stream of per-tile results using one size-``k`` heap at a time. Input must be sorted by query."""
    tile_results = (row for batch in batches for row in batch.to_pylist())
    merged = (
        _select_top_k(query_id, group, k)
        for query_id, group in groupby(tile_results, itemgetter("query_id"))
    )
    for rows in batched(merged, QUERY_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(rows, TOP_K_ARROW_SCHEMA)


def _select_top_k(query_id: int, tile_results: Iterator[dict], k: int) -> dict:
    heap: list[tuple[float, int]] = []
    for result in tile_results:
        for score, vec_id in zip(result["scores"], result["vec_ids"], strict=True):
            if len(heap) < k:
                heapq.heappush(heap, (score, -vec_id))
            elif (score, -vec_id) > heap[0]:
                heapq.heapreplace(heap, (score, -vec_id))
            else:
                break
    scores, negated_ids = zip(*sorted(heap, reverse=True), strict=True)
    return {
        "query_id": query_id,
        "vec_ids": [-negated_id for negated_id in negated_ids],
        "scores": scores,
    }
