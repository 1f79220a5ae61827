"""Mix data sources to target weights, using pivotal sampling to round each document's copy count.

All documents in a source have the same expected number of copies. Rounding the fractions independently
would miss the target by many documents. The pivotal method (Deville and Tillé, 1998) instead randomly
transfers inclusion probability between two documents until one reaches 0 or 1, preserving both
expectations and their combined word count. Sampling runs as a tree reduction: each node resolves all but
one of its documents and passes that one to its parent. A source of any size can therefore be distributed
across tasks and still be within half a document of its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
)

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.columns import WORD_PATTERN, join_lookup, sanitized_text
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.operators.joins import fits_broadcast, join_dimension
from tallyhouse.operators.sieves import (
    MIGHT_CONTAIN_COLUMN,
    build_bloom_filter,
    probe_bloom_filter,
)
from tallyhouse.operators.windows import SortedGroups, sum_before
from tallyhouse.sources.scratch import materialize

# Weights by source, or a sequence of weights assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 8192
# Row limit for the broadcast table of modal copy counts. All documents from smaller sources go through the lookup join.
MAX_LISTED_SOURCES = 10_000


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.

    The word budget is ``fraction`` of the total word count and is split across sources by weight. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    A source with no weight or no words gets a target of 0. A null source is treated like any other, and a
    null text has size 0.

    Rows with the same id and source, including nulls, count as one document with their sizes summed. The
    plan depends only on the rows and the seed, not on row order or partitioning. Documents are never
    truncated. Other columns are ignored, and empty input gives an empty plan.
    """
    prepare_workers(docs.sparkSession)
    row_sizes = docs.select(
        "doc_id",
        "source",
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).alias("size"),
    )
    doc_sizes = row_sizes.groupBy("doc_id", "source").agg(
        *alias_columns(size="sum(size)")
    )
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = materialize(
        doc_sizes.select("doc_id", "size", *alias_columns(origin="struct(source)")),
        "sizes",
    )
    sources = materialize(
        doc_sizes.groupBy("origin").agg(
            *alias_columns(source_size="sum(size)", units="count(*)")
        ),
        "sources",
    )
    num_sources, max_source_docs, total_words = sources.selectExpr(
        "count(*)", "max(units)", "sum(source_size)"
    ).first()
    targets = _allocate_targets(
        _with_weights(sources, weights, num_sources),
        fraction * (total_words or 0),
        max_copies,
        num_sources,
    )

    rate = "coalesce(try_divide(target, source_size), 0)"
    leaf_id = f"pmod(xxhash64({seed}, doc_id), ceil(units / {fan_in}))"
    pending = join_dimension(doc_sizes, targets, "origin").select(
        *doc_sizes.columns,
        "source_size",
        "target",
        *alias_columns(whole=f"floor({rate})", chance=f"{rate} % 1", node=leaf_id),
    )
    sampled = _sample_hierarchically(pending, max_source_docs or 0, fan_in, seed)
    return sampled.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        *alias_columns(copies="int(whole + round(chance))"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row, unchanged, according to its copy count in the plan.

    Most documents in a source have the same copy count. If the plan is too large to broadcast,
    only the texts of the remaining documents are shuffled for the join.
    """
    copy_counts = plan.where("copies > 0").select(
        "copies", *alias_columns(key="struct(doc_id, source)")
    )
    rows = docs.select(struct("*").alias("row"))
    join_key = struct("row.doc_id", "row.source")
    if fits_broadcast(copy_counts):
        selected = join_lookup(rows, join_key, copy_counts, "inner")
    else:
        keys = rows.select(join_key.alias("key"))
        modal_rows, other_rows = _split_by_modal_copies(
            rows, join_dimension(keys, copy_counts, "key")
        )
        selected = union_all(
            [
                modal_rows.where("copies > 0"),
                join_lookup(other_rows, join_key, copy_counts, "inner", skew_from=keys),
            ]
        )
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _split_by_modal_copies(
    rows: DataFrame, copy_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those guaranteed to have their source's most common ``copies`` value and the rest."""
    hashes = alias_columns(
        document="xxhash64(key.doc_id, key.source)", origin="xxhash64(key.source)"
    )
    copy_counts = materialize(
        copy_counts.select(*hashes, *alias_columns(copies="coalesce(copies, 0)")),
        "copies",
    )
    sources = copy_counts.groupBy("origin").agg(
        *alias_columns(copies="mode(copies)", documents="count(*)")
    )
    largest_sources = (
        sources.orderBy(desc("documents")).limit(MAX_LISTED_SOURCES).drop("documents")
    )
    modal_copies = broadcast(materialize(largest_sources, "copies"))

    unmatched_docs = copy_counts.join(
        modal_copies, ["origin", "copies"], "left_anti"
    ).select("document")
    probed = probe_bloom_filter(
        rows, build_bloom_filter(unmatched_docs), ["xxhash64(row.doc_id, row.source)"]
    )
    modal_rows = probed.where(f"NOT {MIGHT_CONTAIN_COLUMN}").join(
        modal_copies, expr("xxhash64(row.source) = origin")
    )
    return modal_rows.select("row", "copies"), probed.where(
        MIGHT_CONTAIN_COLUMN
    ).select("row")


def pivotal_sample(
    sizes: Sequence[int], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round inclusion probabilities to 0 or 1, leaving at most one fractional.

    Preserves each expectation and the size-weighted sum of the probabilities.
    """
    probs, pivot = list(probs), None
    for i, (size, draw) in enumerate(zip(sizes, draws, strict=True)):
        if not size or probs[i] in (0, 1):
            probs[i] = float(draw < probs[i])
            continue
        if pivot is not None:
            # The pivot document gets either the maximum or the minimum mass that is feasible for the pair.
            pivot_mass = sizes[pivot] * probs[pivot]
            total_mass = sizes[pivot] * probs[pivot] + size * probs[i]
            max_mass = min(sizes[pivot], total_mass)
            min_mass = max(0.0, total_mass - size)
            winner, loser = (
                (pivot, i)
                if draw * (max_mass - min_mass) < pivot_mass - min_mass
                else (i, pivot)
            )
            probs[winner] = min(1.0, total_mass / sizes[winner])
            probs[loser] = min(1.0, max(0.0, total_mass - sizes[winner]) / sizes[loser])
        pivot = next(
            (j for j in (pivot, i) if j is not None and 0 < probs[j] < 1), None
        )
    return probs


def _with_weights(sources: DataFrame, weights: Weights, num_sources: int) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_table = literal_table(
            sources.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
        weights_by_origin = weight_table.select(
            "weight", *alias_columns(origin="struct(source)")
        )
        return sources.join(weights_by_origin, "origin", "left").fillna(0, "weight")
    ranked = (
        _sort_sources(sources, ["origin.source IS NULL", "origin"], num_sources)
        .with_columns(place=sum_before("1"))
        .rows
    )
    weight = lit(list(map(float, values)))[col("place") % len(values)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(
    sources: DataFrame, budget: float, max_copies: int, num_sources: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``level`` words per unit of weight, up to capacity.

    Sources saturate in order of size divided by weight. Each source yields a candidate level by assuming
    that exactly the preceding sources are saturated. No candidate exceeds the true level, and the one at
    the true cutoff equals it, so the level is the maximum candidate.
    """
    capacity = f"if(weight > 0, {max_copies}D * source_size, 0)"
    sorted_sources = _sort_sources(
        sources, ["try_divide(source_size, weight)", "origin"], num_sources
    )
    prefix_sums = sorted_sources.with_columns(
        full_words=sum_before(capacity), full_weight=sum_before("weight")
    ).rows
    remaining_weight = sources.selectExpr("sum(weight)").scalar() - col("full_weight")
    levels = prefix_sums.where("weight > 0").select(
        try_divide(budget - col("full_words"), remaining_weight).alias("level")
    )
    level = levels.selectExpr("coalesce(max(level), 0)").first()[0]
    target = least(expr(capacity), col("weight") * level)
    return materialize(
        sources.select("origin", "source_size", "units", target.alias("target")),
        "targets",
    )


def _sort_sources(
    sources: DataFrame, order_by: list[str], num_sources: int
) -> SortedGroups:
    """Sort all sources as a single group, which is partitioned across tasks if it is large."""
    return SortedGroups.of(
        sources.withColumn("everything", lit(0)), "everything", order_by, num_sources
    )


def _sample_hierarchically(
    pending: DataFrame, max_source_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling level by level until at most one document per source has a fractional ``chance``."""

    def sample_node(node: pa.Table) -> pa.Table:
        # Process large documents first so that the unresolved one tends to be small.
        node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
        probs = pivotal_sample(
            *(node[name].to_numpy().tolist() for name in ("size", "chance", "draw"))
        )
        return node.drop_columns(["chance", "draw"]).append_column(
            "chance", pa.array(np.array(probs))
        )

    resolved_levels = []
    while True:
        draw = f"pmod(xxhash64({seed}, {len(resolved_levels)}, doc_id, origin), {2**53}) / {2**53}"
        nodes = pending.select("*", *alias_columns(draw=draw)).groupBy("origin", "node")
        sampled = materialize(
            nodes.applyInArrow(sample_node, pending.schema.toNullable()), "pivots"
        )
        if max_source_docs <= fan_in ** (len(resolved_levels) + 1):
            return union_all([*resolved_levels, sampled])
        resolved_levels.append(sampled.where("chance IN (0, 1)"))
        pending = sampled.where("chance NOT IN (0, 1)").withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
