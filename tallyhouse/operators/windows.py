"""Window functions over groups that may be too large for one task.

A regular window sends a whole group to one task. Here the rows are range-partitioned into evenly
sized slices and the window is evaluated within each slice. Values that cross slice boundaries
are derived from one summary row per slice and group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.joins import get_hot_key_threshold, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for a window function that can be applied to rows and to slice summaries."""

    value: str
    window: str
    summary: str
    combined: str


def previous(value: str) -> WindowFunction:
    """Define a ``lag`` of ``value``, which must be non-null. The result is null for a group's first row."""
    return WindowFunction(
        value, "lag({}) OVER ({})", "max_by({}, struct({}))", "coalesce({}, {})"
    )


def following(value: str) -> WindowFunction:
    """Define a ``lead`` of ``value``, which must be non-null. The result is null for a group's last row."""
    return WindowFunction(
        value, "lead({}) OVER ({})", "min_by({}, struct({}))", "coalesce({}, {})"
    )


def sum_before(value: str) -> WindowFunction:
    """Define a running sum of ``value`` that excludes the current row. The result is 0 for a group's first row."""
    window = "sum({}) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return WindowFunction(value, window, "sum({})", "coalesce({}, 0) + coalesce({}, 0)")


@dataclass(frozen=True)
class SortedGroups:
    """Rows grouped by the non-null column ``key`` and sorted by the SQL expressions ``order``, nulls first.

    ``rows`` has an extra ``_slice`` column. It is null when no group is large enough to split,
    in which case the optimizer prunes the summaries and leaves a regular window.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, order: Sequence[str], largest_group: int
    ) -> SortedGroups:
        """Wrap ``rows``, slicing them if the estimated row count ``largest_group`` exceeds the hot key threshold."""
        if largest_group <= get_hot_key_threshold(rows):
            return cls(rows.selectExpr("*", "CAST(NULL AS INT) AS _slice"), key, order)
        # The source partition id breaks ties, so runs of identical rows are split too. Such rows compress so well
        # that adaptive query execution would coalesce their partitions unless the partition count is explicit.
        with_origin = rows.selectExpr("*", "spark_partition_id() AS _origin")
        range_partitioned = with_origin.repartitionByRange(
            get_shuffle_partitions(rows), key, *map(expr, order), "_origin"
        )
        # Range bounds are sampled, so materialize the slices to keep them identical for every consumer.
        sliced = range_partitioned.selectExpr(
            *rows.columns, "spark_partition_id() AS _slice"
        )
        return cls(materialize(sliced, "slices"), key, order)

    def where(self, condition: str) -> SortedGroups:
        """Filter rows by a SQL condition, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **functions: WindowFunction) -> SortedGroups:
        """Add one column per window function, computed as if over each whole group."""
        order_by = ", ".join(self.order)
        within_slice = f"PARTITION BY _slice, {self.key} ORDER BY {order_by}"
        across_slices = f"PARTITION BY {self.key} ORDER BY _slice"
        summary_exprs = {}
        boundary_exprs = {}
        local_exprs = {}
        combined_exprs = {}
        for name, function in functions.items():
            summary_exprs[name] = function.summary.format(function.value, order_by)
            boundary_exprs[f"_carried_{name}"] = function.window.format(
                name, across_slices
            )
            local_exprs[name] = function.window.format(function.value, within_slice)
            combined_exprs[name] = function.combined.format(name, f"_carried_{name}")

        # Only a slice's first and last groups can span other slices, so this has at most two rows per slice.
        boundary_values = (
            self.rows.where("_slice IS NOT NULL")
            .groupBy("_slice", self.key)
            .agg(*alias_columns(**summary_exprs))
            .select("_slice", self.key, *alias_columns(**boundary_exprs))
            .where(" OR ".join(f"{name} IS NOT NULL" for name in boundary_exprs))
        )
        joined = self.rows.select("*", *alias_columns(**local_exprs)).join(
            broadcast(boundary_values), ["_slice", self.key], "left"
        )
        return replace(
            self,
            rows=joined.select(*self.rows.columns, *alias_columns(**combined_exprs)),
        )
