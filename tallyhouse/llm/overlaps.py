"""Link similar sets within one bounded block using exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINKS_SCHEMA = "node BINARY, component BINARY"
COLUMNS_PER_BATCH = 4096


def find_spanning_links(block: pa.Table, threshold: float) -> pa.Table:
    """Return spanning forest edges that connect the ``component`` values of rows with similar ``shingles``."""
    rows, is_similar = _find_similar_sets(block["shingles"].combine_chunks(), threshold)
    components = pc.dictionary_encode(block["component"].combine_chunks())
    labels = components.indices.to_numpy()[rows]
    edges = []
    for row, is_neighbour in enumerate(is_similar):
        labels_to_merge = labels[is_neighbour & (labels != labels[row])]
        if len(labels_to_merge):
            edges += [(label, labels[row]) for label in np.unique(labels_to_merge)]
            labels[np.isin(labels, labels_to_merge)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [components.dictionary.take(indices) for indices in endpoints],
        ["node", "component"],
    )


def _find_similar_sets(
    sets: pa.ListArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the candidate sets and a boolean matrix marking their similar pairs.

    A set is a candidate if enough of its elements occur in other sets for it to reach the threshold.
    """
    sizes = sets.value_lengths().to_numpy()
    set_ids = pc.list_parent_indices(sets).to_numpy()
    element_ids = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    is_shared_element = np.bincount(element_ids) > 1
    is_shared_entry = is_shared_element[element_ids]
    is_candidate = (
        np.bincount(set_ids[is_shared_entry], minlength=len(sets)) / sizes >= threshold
    )

    # Compute intersection sizes by multiplying the incidence matrix by its transpose, one batch of columns at a time.
    keep_mask = is_shared_entry & is_candidate[set_ids]
    rows = (is_candidate.cumsum() - 1)[set_ids[keep_mask]]
    columns = (is_shared_element.cumsum() - 1)[element_ids[keep_mask]]
    sizes = sizes[is_candidate]
    num_columns = int(columns.max(initial=-1)) + 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, num_columns, COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sizes), min(COLUMNS_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    return (
        np.flatnonzero(is_candidate),
        intersections / (sizes[:, None] + sizes - intersections) >= threshold,
    )
